"""Applying each micro-batch of a stream to stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.views import committing
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.snapshots import Draft

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Writes one micro-batch into a draft. The last argument identifies the stream across restarts.
BatchWriter = Callable[[Draft, DataFrame, str], object]


def start_stream(
    stream_df: DataFrame,
    location: str,
    name: str,
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that writes each micro-batch as one commit at `location`.

    With an `interval` such as '1 minute', the query runs until stopped. Otherwise it processes the
    available data and terminates. The checkpoint is stored alongside the tables, under `name`.

    Each commit records its batch id, which makes writes idempotent. After a crash between that
    commit and Spark's checkpoint commit, Spark replays the micro-batch and the write is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        if stream_id is None:
            raise RuntimeError(
                "Streams need PySpark's pinned threads; unset PYSPARK_PIN_THREAD"
            )
        draft = Draft(spark, location)
        if draft.stream_progress.get(stream_id, -1) >= batch_id:
            # Force evaluation: stateful operators only save state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), committing(draft):
            write_batch(draft, batch_df, stream_id)
            draft.stream_progress[stream_id] = batch_id

    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{location}/_streams/{name}")
        .trigger(**trigger_options(interval))
        .start()
    )


def trigger_options(interval: str | None) -> dict[str, str | bool]:
    """Return trigger options: `processingTime` if `interval` is set, otherwise `availableNow`."""
    return {"processingTime": interval} if interval else {"availableNow": True}
