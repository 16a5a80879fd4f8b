"""Skew-tolerant many-to-one joins against lookup tables with at most one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
# In a shuffle join, a key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 1_000_000

_SAMPLES_PER_SALT = 100
# Any key beyond this limit holds less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_BLOOM_FILTER_WORDS = 2**22


def is_broadcastable(n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    facts_bytes: int | None = None,
) -> DataFrame:
    """Join `lookup_df` to `rows`, broadcasting it if small and salting hot keys otherwise.

    `facts_bytes` is a caller-guaranteed upper bound on the size of `lookup_df`. If it is omitted
    or exceeds the broadcast threshold, `lookup_df` is materialized to measure its size.
    """
    if facts_bytes is None or not is_broadcastable(facts_bytes):
        materialized = materialize(lookup_df)
        lookup_df = materialized.rows
        facts_bytes = materialized.n_bytes
    return join_with_known_size(rows, lookup_df, keys, how, facts_bytes)


def join_with_known_size(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    facts_bytes: int,
) -> DataFrame:
    """Like `lookup_join`, but use `facts_bytes` as the size of `lookup_df` without measuring it."""
    if is_broadcastable(facts_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(
        rows,
        lookup_df,
        keys,
        how,
        [] if rows.isStreaming else find_hot_keys(rows, keys),
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: Sequence[Row],
) -> DataFrame:
    """Sort-merge join regardless of size, salting the `hot` keys returned by `find_hot_keys`."""
    if not hot:
        return rows.join(lookup_df.hint("merge"), list(keys), how)

    hot_keys_df = F.broadcast(
        create_local_df(rows.sparkSession, hot, "__hash bigint, __salts bigint")
    )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    n_salts = F.coalesce("__salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == F.col("__hash"), "left")
        return joined_df.select(*df.columns, salt.alias("__salt"))

    # Derive the salt from the row content so it is deterministic across task retries.
    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "__salt"], how).drop(
        "__salt"
    )


def broadcast_join_daily(
    rows: DataFrame, lookup_df: DataFrame, *keys: str
) -> DataFrame:
    """Left-join a lookup with one small row per delivery. The day count bounds the broadcast."""
    lookup_cols = lookup_df.drop(*keys).columns
    return rows.join(F.broadcast(lookup_df), list(keys), "left").select(
        *rows.columns, *lookup_cols
    )


class BloomFilter:
    """A Bloom filter over the keys of up to `max_rows` rows, for prefiltering without a shuffle.

    Each key sets three bits of one word, and the words are broadcast. The word count is capped, so
    the false positive rate rises beyond about 30 million keys. There are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], max_rows: int):
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        self._word = F.expr(
            f"pmod({key_hash}, {min(max_rows // 2 + 1, _BLOOM_FILTER_WORDS)})"
        )
        bit_positions = (
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52)
        )
        self._bits = F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        words_df = keys_df.groupBy(self._word.alias("__word")).agg(
            F.bit_or(self._bits).alias("__bits")
        )
        self._words = F.broadcast(words_df)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter (null keys included), plus any false positives."""
        return self._join(rows, "left_semi")

    def held_back(self, rows: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, the exact complement of `passed`."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        all_bits_set = F.col("__bits").bitwiseAND(self._bits) == self._bits
        return rows.join(
            self._words, (self._word == F.col("__word")) & all_bits_set, how
        )


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each group's sum of `value` as `name`, without shuffling a whole group to one task."""
    totals_df = rows.groupBy(*keys).agg(F.sum(value).alias(name))
    return lookup_join(rows, totals_df, keys, "inner")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return the hashes and salt counts of the most frequent keys, estimated from a sample."""
    fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
    return (
        rows.sample(fraction, seed=1)
        .groupBy(F.xxhash64(*keys))
        .agg(F.ceil(F.count("*") / (fraction * ROWS_PER_SALT)).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
        .orderBy(F.desc("n_salts"))
        .take(_MAX_HOT_KEYS)
    )
