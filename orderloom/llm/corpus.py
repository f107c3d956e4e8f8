"""Deduplicate documents and fit classifiers on bounded samples."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tasks import sanitize_text
from orderloom.sources.scratch import ship_package_to_executors

Model = TypeVar("Model")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically
    greatest text is kept, with ties going to the greatest of the other columns. Only the ids are
    shuffled unless duplicates exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and sanitized `text` of each document, deduplicated by id."""
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return deduplicate_by_doc_id(texts)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    fit: Callable[[pa.Array, pa.Array], Model],
    max_documents: int,
    max_bytes: int,
) -> Model:
    """Call `fit(texts, labels)` in a single task on a bounded sample of the labelled documents.

    Sampling uses a hash of `doc_id`, so it is independent of row order and partitioning. The sample
    holds at most `max_documents` untruncated texts totalling at most `max_bytes`. Null labels are
    ignored, and the maximum label is used if a document has several.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", F.col(label_column).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(*sample_order))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.max("text")).alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(F.col("bytes_so_far") <= max_bytes)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            combined = pa.concat_batches(batches)
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(combined["text"], combined["label"]))]}
            )

    ship_package_to_executors(docs.sparkSession)
    model_rows = sample.mapInArrow(fit_partition, "model binary").collect()
    if not model_rows:
        return fit(pa.array([], pa.string()), pa.array([], pa.int32()))
    return pickle.loads(model_rows[0].model)
