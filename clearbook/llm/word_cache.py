"""Cache token ids so each distinct word is tokenized once per task instead of once per occurrence."""

from collections.abc import Callable

import pyarrow as pa

from clearbook.llm.arrays import offsets_from_counts, from_list_array, to_list_array

# Bytes of text tokenized per batch. Kept large because every batch rehashes the cached words.
BATCH_BYTES = 1 << 21
# Memory limit for the cached words and their token ids.
MAX_CACHE_BYTES = 24 << 20
_NEW_WORDS_PER_BATCH = 1 << 15


class WordCache:
    """Memoises a function that maps an array of words to one list of token ids per word."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten().cast(pa.string())]
        )
        dict_encoded = dict_encoded.dictionary_encode()
        words = dict_encoded.dictionary
        new_ids = [
            self._encode_words(words[start : start + _NEW_WORDS_PER_BATCH])
            for start in range(num_cached, len(words), _NEW_WORDS_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        word_offsets, flat_ids = from_list_array(
            ids.take(dict_encoded.indices[num_cached:])
        )
        # Frequent words tend to appear early, so evict the newer half of the cache.
        while words.nbytes + ids.nbytes > MAX_CACHE_BYTES:
            words, ids = words[: len(words) // 2], ids[: len(ids) // 2]
        self._words, self._ids = words, ids
        return to_list_array(
            word_offsets[offsets_from_counts(word_lists.value_lengths().to_numpy())],
            flat_ids,
        )
