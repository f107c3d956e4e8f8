"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and consumes the full output of the previous stage. All
but the last preserve the columns of `docs`, including extra columns with any name. From the second
stage on, rows are deduplicated as described in `deduplicate_by_doc_id`. Null or empty text passes
every filter and is packed as a single EOS token. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.contamination import compute_benchmark_overlap
from orderloom.llm.corpus import get_document_texts, deduplicate_by_doc_id
from orderloom.llm.near_duplicates import find_near_duplicate_groups
from orderloom.llm.queries import (
    packing_report,
    read_table,
    train_default_toxicity_model,
)
from orderloom.llm.repeated_lines import find_repeated_line_runs, remove_line_runs
from orderloom.llm.toxicity import TOXICITY_THRESHOLD, toxicity
from orderloom.sources.scratch import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold, using a model trained on the labels in `sf_dir`."""
    return docs.filter(
        toxicity("text", train_default_toxicity_model(spark, sf_dir))["score"]
        < TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    `n_chars` is recomputed for documents whose text changed.
    """
    dedup_cols = F.inline(F.array(remove_line_runs("row.text", "runs")))
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    return (
        _rows(docs)
        .join(find_repeated_line_runs(get_document_texts(docs)), "doc_id", "left")
        .select("row", dedup_cols)
        .filter(is_unchanged | (F.col("n_removed") < F.col("n_lines")))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (similarity threshold 0.8)."""
    return _without(docs, find_near_duplicate_groups(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark in `sf_dir`."""
    overlap_df = compute_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, overlap_df.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _rows(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and nest all columns in a `row` struct to avoid name collisions."""
    return deduplicate_by_doc_id(docs).select("doc_id", F.struct("*").alias("row"))


def _without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_df.select("doc_id"))
    return _rows(docs).join(excluded_ids, "doc_id", "left_anti").select("row.*")
