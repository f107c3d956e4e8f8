"""Join helpers that handle data skew or reduce shuffle volume."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

# The largest IN list that is still cheap to apply as a scan filter.
_MAX_LISTED_VALUES = 1000

# Spark broadcasts up to this many keys, which is cheaper than building a Bloom filter.
FEW_KEYS = 100_000

# The Bloom filter's false positive rate is about 1%, and rises once it reaches its 32 MiB cap.
_KEYS_PER_WORD, _BITS_PER_KEY = 5, 4
_MOST_WORDS, _BLOCK_WORDS = 2**22, 2**12


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key, where a window would not scale.

    Spark broadcasts the summary if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, unless the join shares its shuffle with an upstream or
    downstream aggregate on the same keys. Adding a hash to the join keys forces a separate shuffle.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (rows, summary)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_for_join(df: DataFrame, wanted: DataFrame, join_key: str) -> DataFrame:
    """Filter stored rows before a join on `join_key` to enable file skipping and bucket pruning.

    Uses an IN list of the values in `wanted`, or their min/max range if there are too many. Every
    row that can match is kept, so the join result is unchanged.
    """
    wanted_keys = wanted.select(join_key)
    limit = _MAX_LISTED_VALUES + 1
    # Avoid a shuffle: unless they contain duplicates, the first values show if there are too many.
    values = [row[0] for row in wanted_keys.take(limit)]
    if len(set(values)) < len(values) == limit:
        values = [row[0] for row in wanted_keys.distinct().take(limit)]
    if len(values) < limit:
        return df.filter(F.col(join_key).isin(values))
    return df.filter(
        F.col(join_key).between(*wanted.agg(F.min(join_key), F.max(join_key)).first())
    )


def with_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an exact semi-join, shuffling only Bloom filter matches if `wanted` is large."""
    distinct_keys = wanted.select(*keys).distinct()
    if (is_candidate := build_bloom_filter_if_large(wanted, keys)) is not None:
        rows = rows.filter(is_candidate)
        distinct_keys = distinct_keys.hint("merge")
    return rows.join(distinct_keys, list(keys), "left_semi").select(*rows.columns)


def without_keys(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact anti-join, shuffling only Bloom filter matches if `unwanted` is large.

    Using the Bloom filter costs a second scan of `rows`.
    """
    distinct_keys = unwanted.select(*keys).distinct()
    if (is_candidate := build_bloom_filter_if_large(unwanted, keys)) is None:
        return rows.join(distinct_keys, list(keys), "left_anti").select(*rows.columns)
    false_positives = rows.filter(is_candidate).join(
        distinct_keys.hint("merge"), list(keys), "left_anti"
    )
    return rows.filter(~is_candidate).unionByName(false_positives)


def build_bloom_filter_if_large(
    wanted: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Return a Bloom filter predicate for the keys in `wanted`, or None if it has few rows.

    Each key sets bits in a single 64-bit word. The predicate is never null, and has no false
    negatives and few false positives. Tested rows need key columns with the same names and types.
    `wanted` is counted eagerly.
    """
    count = wanted.count()
    if count <= FEW_KEYS:
        return None
    return build_bloom_filter(wanted, keys, count)


def build_bloom_filter(wanted: DataFrame, keys: Sequence[str], count: int) -> Column:
    """Build the `build_bloom_filter_if_large` predicate unconditionally, sized for `count` keys."""
    key_hash = F.xxhash64(*keys)
    return _in_bloom_filter(key_hash, wanted.select(key_hash.alias("digest")), count)


def may_be_duplicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches all rows with duplicate keys, with few false positives.

    It depends only on the keys and is never null. The key hashes are shuffled and counted eagerly.
    """
    key_hash = F.xxhash64(*keys)
    hash_counts = rows.groupBy(key_hash.alias("digest")).count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("digest")
    )
    return _in_bloom_filter(key_hash, duplicate_hashes, duplicate_hashes.count())


def _in_bloom_filter(key_hash: Column, hashes: DataFrame, count: int) -> Column:
    num_words = min(count // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def word_index(digest: Column) -> Column:
        return F.shiftrightunsigned(digest, 6 * _BITS_PER_KEY) % num_words

    def bit_mask(digest: Column, index: int) -> Column:
        bit_position = F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    def key_mask(digest: Column) -> Column:
        masks = (bit_mask(digest, index) for index in range(_BITS_PER_KEY))
        return functools.reduce(lambda a, b: a.bitwiseOR(b), masks)

    def collect_sorted_bits(sort_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, "bits")))["bits"]

    words = (
        hashes.select(
            word_index(F.col("digest")).alias("word"),
            key_mask(F.col("digest")).alias("bits"),
        )
        .union(hashes.sparkSession.range(num_words).select("id", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / _BLOCK_WORDS).alias("block"))
        .agg(collect_sorted_bits("word").alias("bits"))
        .agg(F.flatten(collect_sorted_bits("block")))
    )
    unset_bits = F.bitwise_not(F.get(words.scalar(), word_index(key_hash).cast("int")))
    return unset_bits.bitwiseAND(key_mask(key_hash)) == 0
