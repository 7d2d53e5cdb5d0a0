"""Fact-to-lookup joins that handle large lookup tables and skewed join keys."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, isnotnull, lit, sequence

from clearbook.functions.text import is_one_of
from clearbook.operators.broadcast import broadcast_threshold, fits_broadcast
from clearbook.operators.skew import (
    HotKeys,
    find_hot_keys,
    salt_bucket_count,
    salt_column,
)
from clearbook.scratch import materialize_small, reused

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "broadcast", "merge", "salted", "split")
# Broadcasting a key list avoids shuffling an entire stored table, so it may exceed the session's
# broadcast threshold by this factor.
KEY_BROADCAST_FACTOR = 8


@dataclass(frozen=True)
class LookupJoin:
    """An inner or left join on `key`. Every strategy returns the same rows as a plain join.

    - `auto`: `broadcast` if the lookup is within the session's threshold, otherwise `salted`.
    - `broadcast`: for a small lookup; the facts are not shuffled. Falls back to `salted` if the
      lookup is too large.
    - `merge`: a sort-merge join, for a large lookup. Skew is left to adaptive query execution.
    - `salted`: spreads each hot key over salt buckets and replicates only the lookup rows of hot
      keys. The bucket count depends on the key's share of rows unless `pieces` overrides it.
    - `split`: uses a broadcast join for hot keys and a sort-merge join for all others.

    Without hot keys, `salted` and `split` fall back to `merge`. Hot key detection scans the key
    column once, however many strategies are run. If `facts` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution, such as its source table, as `keys_like`.
    """

    facts: DataFrame
    lookup: DataFrame
    key: str
    how: str = "inner"
    keys_like: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left"):
            raise ValueError(f"A lookup join is 'inner' or 'left', not {self.how!r}.")

    @cached_property
    def hot_keys(self) -> HotKeys:
        """The hot values of the join key."""
        return find_hot_keys(
            self.facts if self.keys_like is None else self.keys_like, self.key
        )

    def resolve(self, strategy: str) -> str:
        """Resolve the requested strategy to the one that will run, applying any fallbacks."""
        if strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown join strategy {strategy!r}; choose one of {STRATEGIES}."
            )
        if strategy in ("auto", "broadcast"):
            if (
                _is_broadcastable(self.lookup)
                if strategy == "auto"
                else fits_broadcast(self.lookup)
            ):
                return "broadcast"
            log.info("The lookup table on %s is too large to broadcast", self.key)
            strategy = "salted"
        return strategy if strategy == "merge" or self.hot_keys else "merge"

    def run(self, strategy: str, pieces: int | None = None) -> DataFrame:
        """Join the facts to the lookup using `strategy`."""
        facts = self.facts
        lookup = self.lookup
        key = self.key
        how = self.how
        strategy = self.resolve(strategy)
        if strategy in ("broadcast", "merge"):
            return facts.join(lookup.hint(strategy), key, how)
        if strategy == "split":
            return _split_join(facts, lookup, key, how, self.hot_keys)
        hot_keys = dict.fromkeys(self.hot_keys, pieces) if pieces else self.hot_keys
        return _salted_join(facts, lookup, key, how, hot_keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    strategy: str = "auto",
    keys_like: DataFrame | None = None,
    pieces: int | None = None,
) -> DataFrame:
    """Run a `LookupJoin` with the given strategy."""
    return LookupJoin(facts, lookup, key, how, keys_like).run(strategy, pieces)


def _is_broadcastable(lookup: DataFrame) -> bool:
    return fits_broadcast(lookup, broadcast_threshold(lookup.sparkSession))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: HotKeys
) -> DataFrame:
    all_salts = explode(sequence(lit(0), salt_bucket_count(key, hot_keys) - 1))
    replicated_lookup = lookup.withColumn("_salt", all_salts)
    salted_facts = facts.withColumn("_salt", salt_column(facts, key, hot_keys))
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _split_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: HotKeys
) -> DataFrame:
    is_hot = is_one_of(key, hot_keys)
    hot_df = lookup_join(
        facts.filter(is_hot),
        materialize_small(lookup.filter(is_hot)),
        key,
        how,
        "broadcast",
    )
    return hot_df.unionByName(
        lookup_join(facts.filter(~is_hot), lookup, key, how, "merge")
    )


@contextmanager
def narrowed_lookup(
    lookup: DataFrame, batch: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Yield a large lookup filtered to the keys of a small batch, for use within a `with` block.

    A stream that joined the full lookup would shuffle it on every trigger, whereas filtering by
    the batch's keys only scans it. A lookup small enough to broadcast is yielded unchanged.
    """
    if _is_broadcastable(lookup):
        yield lookup
        return
    with (
        reused(batch),
        reused(batch.select(key).distinct(), eager=True) as keys,
        reused(semi_join_keys(lookup, keys), eager=True) as filtered_lookup,
    ):
        yield filtered_lookup


def left_join_customers(
    transactions: DataFrame,
    customers: DataFrame,
    strategy: str = "auto",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join transactions to customers and add a non-null `is_mapped` flag.

    A separate match flag is needed because a known customer may have a null name or province.
    """
    flagged = customers.withColumn("is_mapped", lit(True))
    joined = lookup_join(
        transactions, flagged, "customer_id", "left", strategy, keys_like
    )
    return joined.withColumn("is_mapped", isnotnull("is_mapped"))


def get_unmatched_transactions(
    transactions: DataFrame, customers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return transactions with a null or unknown customer id. Handles skewed ids."""
    joined = left_join_customers(
        transactions, customers.select("customer_id"), keys_like=keys_like
    )
    return joined.filter(~col("is_mapped")).select(*transactions.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on `keys`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to the keys used to filter a large table, if they are small enough."""
    fits = fits_broadcast(
        keys, KEY_BROADCAST_FACTOR * broadcast_threshold(keys.sparkSession)
    )
    return broadcast(keys) if fits else keys


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match `keys`, a DataFrame of key columns. Null-safe."""
    return null_safe_join(df, broadcast_keys_if_small(keys), keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`, the complement of `semi_join_keys`."""
    return null_safe_join(df, broadcast_keys_if_small(keys), keys.columns, "left_anti")
