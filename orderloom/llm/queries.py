"""Predefined report queries for each operator, as functions of `(spark, data_dir)`.

The data directory contains `documents`, `labels`, `benchmark` and `pages` as `<table>.parquet`.
Reports replace long texts and lists with digests, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.contamination import compute_benchmark_overlap
from orderloom.llm.html_text import extract_visible_text
from orderloom.llm.language_model import score_documents, train_language_model
from orderloom.llm.near_duplicates import find_near_duplicate_groups
from orderloom.llm.packing import pack_pieces, tokenize_into_pieces
from orderloom.llm.quality import score_text_quality, train_line_labeller
from orderloom.llm.repeated_lines import remove_repeated_lines
from orderloom.llm.secret_scan import (
    NOVEL,
    SECRET_PATTERNS,
    find_common_identifiers,
    find_secret_spans,
)
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    toxicity,
    train_toxicity,
)
from orderloom.sources.tables import table_path

TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, by the CRC-32 of its string `doc_id` mod `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted label, and toxic spans as `start:end`."""
    prediction = toxicity("text", train_default_toxicity_model(spark, data_dir))
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    return scored_df.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_structs(F.col("verdict.spans"), "start", "end").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as `kind:start:end`, with counts and a digest of pattern matches.

    Each span covers the full match, so an assignment's span starts at the name being assigned.
    """
    docs = read_table(spark, data_dir, "documents")
    secrets_df = docs.select(
        "doc_id",
        find_secret_spans("text", find_common_identifiers(docs)).alias("spans"),
    )

    def expand_to_full_match(span: Column) -> Column:
        rank = F.array_position(F.lit([*SECRET_PATTERNS, NOVEL]), span["kind"]).alias(
            "rank"
        )
        kind, end = (span[name].alias(name) for name in ("kind", "end"))
        return F.struct(span["match_start"].alias("start"), rank, kind, end)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    findings_df = secrets_df.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_to_full_match))
    )
    pattern_spans = F.filter("spans", lambda span: span["kind"] != NOVEL)
    return findings_df.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(_format_structs(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(NOVEL),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    return packing_report(read_table(spark, data_dir, "documents"), tokenizer_file)


def packing_report(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC-32 checksum."""
    pieces_df = tokenize_into_pieces(docs, tokenizer_file or default_tokenizer())
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as 35-word repeats and a digest of the rest."""
    cleaned_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    # Match every whitespace run except a single space, which needs no replacement.
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at 0.85 similarity and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = pages_df.select(
        "page_id", "url", extract_visible_text("html").alias("page")
    )
    return extracted_df.select("page_id", "url", "page.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, content share, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    labeller = train_line_labeller(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", score_text_quality("text", labeller).alias("verdict")
    )
    return scored_df.select("doc_id", "verdict.*", is_held_out.alias("held_out")).drop(
        "content"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines and runs of lines removed."""
    cleaned_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.withColumn("runs", _format_structs(F.col("runs"), "start", "end"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format a struct array as a string, joining fields with colons and structs with commas."""
    entries = F.transform(
        structs, lambda struct: F.concat_ws(":", *(struct[name] for name in fields))
    )
    return F.array_join(entries, ",")
