"""Token ids from a vocabulary file of the `tokenizers` library."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from clearbook.llm.arrays import from_list_array, to_list_array
from clearbook.llm.word_cache import WordCache
from clearbook.llm.words import text_slices

# How a word-end BPE vocabulary prepares text. The shortcuts below are exact for these steps only.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# Those steps do nothing to such a word but lower-case it.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDS_PER_CALL = 128


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Where a vocabulary file lies: in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, file_name)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = []
    for part in list(text_slices(texts)) or [slice(0, 0)]:
        encodings = tokenizer.encode_batch_fast(
            texts[part].to_pylist(), add_special_tokens=False
        )
        parts.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(parts)


def _supports_word_level_encoding(settings: dict) -> bool:
    """Whether no token spans white space, or a letter and a following comma or full stop."""
    return (
        settings["normalizer"] == _WORD_NORMALIZER
        and settings["pre_tokenizer"] == _WORD_SPLITTER
        and bool(settings["model"].get("end_of_word_suffix"))
        and not settings["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and not set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in settings["added_tokens"]
        )
    )


class _WordEncoder:
    """Gives the same ids as the tokenizer, but hands it each different word only once."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._tokenizer = tokenizer
        self._for_plain_words = Tokenizer(tokenizer.model)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), tokenizer.pre_tokenizer[1]]
        )
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, number in model["vocab"].items():
            self._ends_word[number] = token.endswith(model["end_of_word_suffix"])

    def __call__(self, words: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        lowered = pc.utf8_lower(words.filter(plain))
        calls = np.append(np.arange(0, len(lowered), _WORDS_PER_CALL), len(lowered))
        joined = pc.binary_join(to_list_array(calls, lowered), " ")
        ids = from_list_array(_encode_texts(self._for_plain_words, joined))[1]
        plain_ids = to_list_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )
        other_ids = _encode_texts(self._tokenizer, words.filter(~plain))
        places = np.where(plain, plain.cumsum(), len(lowered) + (~plain).cumsum()) - 1
        return pa.concat_arrays([plain_ids, other_ids]).take(places)


def build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from whole texts to their ids, given the content of a vocabulary file.

    No special token is added, and any truncation or padding that the file asks for is turned off.
    """
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    settings = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_word_level_encoding(settings):
        return lambda texts: _encode_texts(tokenizer, texts)
    cache = WordCache(_WordEncoder(tokenizer, settings["model"]))

    def encode(texts: pa.Array) -> pa.ListArray:
        spaced = pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
        return cache.encode(pc.ascii_split_whitespace(spaced))

    return encode
