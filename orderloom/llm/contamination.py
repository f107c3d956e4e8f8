"""Detect benchmark contamination in training documents with a prefix-filtered Spark SQL set join.

A benchmark window is a set of word shingles, all of which must occur in a matching document. The
prefix filter therefore needs only one shingle per window, and uses the rarest. A match on that
shingle gives the window's candidate position in the document. Length and position filters prune
candidates that do not fit, and the rest are verified word by word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import get_document_texts
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize

# List each separator: Java regex checks literal characters with a bit set, but ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHINGLE_WORDS = 3
# Probe documents in overlapping segments to avoid copying a long text into every per-word row.
_SEGMENT_WORDS = 512
# Maximum number of 64-bit masks in the prefix bitmap filter, regardless of benchmark size. Only
# the masks are broadcast.
_FILTER_SLOTS = 2**20


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is `window_size` consecutive words of an item, or the whole item if it is shorter.

    Returns per `doc_id`: `n_words`, `n_hit` (words covered by a matching window), `item_ids` (the
    sorted distinct ids of matched items) and `contaminated` (`n_hit` is positive and at least
    `min_percent` of `n_words`). Null text has no words in either input. Items with a null id count
    toward `n_hit` but are not listed. Documents are deduplicated as in `deduplicate_by_doc_id`.
    """
    texts = get_document_texts(docs)
    windows = materialize(_build_benchmark_windows(benchmark, window_size))
    prefixes = materialize(_select_rarest_shingles(windows))
    matches = materialize(_find_window_occurrences(texts, prefixes, window_size))
    discard(prefixes)

    covered_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hit_counts = (
        matches.select("doc_id", covered_positions).distinct().groupBy("doc_id").count()
    )
    matched_items = (
        join_summary(matches.select("doc_id", "window").distinct(), windows, ["window"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("count", F.lit(0))
    return (
        texts.select(
            "doc_id",
            F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        )
        .join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _extract_words(text_column: str) -> Column:
    lowercased = F.translate(text_column, _UPPER_CASE, _UPPER_CASE.lower())
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _slice_words(step: int, size: int) -> Column:
    """Return slices of `words` with stride `step`, stopping at the first that reaches the end."""
    max_start = F.greatest(F.size("words") - size + step, F.lit(1))
    starts = F.sequence(F.lit(1), max_start, F.lit(step))
    return F.transform(starts, lambda start: F.slice("words", start, size))


def _hash_shingle(words_column: str, start: Column, width: Column) -> Column:
    offsets = range(_SHINGLE_WORDS)
    return F.xxhash64(
        *(
            F.when(width > offset, F.get(words_column, start + offset))
            for offset in offsets
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select("item_id", _extract_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    return items.select(
        "item_id", F.explode(_slice_words(1, window_size)).alias("window")
    ).distinct()


def _select_rarest_shingles(windows: DataFrame) -> DataFrame:
    """Return each distinct `window` with its rarest `shingle` by item count, `width` and `offset`.

    Ties go to the shingle with the most characters, which is least likely to occur in other text.
    """
    offset, width = F.col("offset"), F.col("width")
    shingles = (
        windows.withColumn("width", F.least(F.size("window"), F.lit(_SHINGLE_WORDS)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - width)))
        .withColumn("shingle", _hash_shingle("window", offset, width))
    )
    item_counts = shingles.groupBy("shingle").agg(
        F.count_distinct("item_id").alias("items")
    )
    char_count = F.length(F.array_join(F.slice("window", offset + 1, width), ""))
    rarest = F.min(F.struct("items", -char_count, "shingle", "offset"))
    return (
        join_summary(shingles, item_counts, ["shingle"])
        .groupBy("window", "width")
        .agg(rarest.alias("rarest"))
        .select("window", "width", "rarest.shingle", "rarest.offset")
    )


def _find_window_occurrences(
    texts: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Return the `doc_id`, `start` and `length` of every occurrence of each `window`."""
    shingle_start = F.col("place")
    width = F.col("width")
    shingle = F.col("shingle")
    slot = F.pmod(F.shiftright(shingle, 6), F.lit(_FILTER_SLOTS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )
    masks = prefixes.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("mask"))
    (widths,) = prefixes.agg(F.collect_set("width")).first()

    segments = _slice_words(_SEGMENT_WORDS, _SEGMENT_WORDS + window_size - 1)
    lookback = F.least(shingle_start, window_size - width)
    probes = (
        texts.select("doc_id", _extract_words("text").alias("words"))
        .select("doc_id", F.posexplode(segments).alias("segment", "words"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .filter(F.size("words") >= width)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - width)))
        .withColumn("shingle", _hash_shingle("words", shingle_start, width))
        .join(
            F.broadcast(masks),
            (slot == F.col("slot")) & (F.col("mask").bitwiseAND(bit) != 0),
        )
        .select(
            "doc_id",
            "shingle",
            (F.col("segment") * _SEGMENT_WORDS + shingle_start).alias("position"),
            lookback.alias("before"),
            F.slice(
                "words", shingle_start - lookback + 1, lookback + window_size
            ).alias("around"),
        )
    )
    context_offset = F.col("before") - F.col("offset")
    length = F.size("window")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("around"))
    return (
        probes.join(prefixes, "shingle")
        .filter(
            F.when(
                in_bounds,
                F.slice("around", context_offset + 1, length) == F.col("window"),
            )
        )
        .select(
            "doc_id",
            "window",
            (F.col("position") - F.col("offset")).alias("start"),
            length.alias("length"),
        )
    )
