"""Merge-on-read upserts for large Parquet tables, avoiding a full rewrite on every load.

A table consists of a base and an append-only change log. Readers resolve each key from its latest
change, falling back to the base, so a small load writes only its own rows. Once the change log
grows large, it is compacted into a new base. Compaction never changes what readers see.

The base of a `bucketed` table is hash-partitioned and sorted by its key. Reads and compactions then
avoid shuffling it, and a lookup of a few keys scans only a few of its files.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.bucket_merge import (
    MOST_PACKED_BUCKETS,
    get_latest_records_bucketed,
)
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize, get_materialized_size
from orderloom.sources.snapshots import Draft, Snapshot

# Compact when the change log exceeds this fraction of the base, for a write amplification of about
# 3x. A change log of a few megabytes is cheaper to merge on read than to compact.
MERGE_SHARE = 0.5
MERGE_LEAST_BYTES = 4 * 2**20

# A small table gets up to one bucket per shuffle partition, depending on its size. One task sorts
# each bucket, whose rows take about 16x their on-disk size in memory. A sort that exceeds the
# task's share of the heap spills every row to disk.
SORT_BYTES = 2**27
LEAST_BUCKET_BYTES = 2**19
MOST_BUCKET_BYTES = SORT_BYTES // 16


@dataclass(frozen=True)
class KeyedTable:
    """A stored table's definition. Keys are never null, and may repeat unless `unique` is set."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    unique: bool = True
    bucketed: bool = False

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist."""
        base_df = snapshot.read(self.name, self.schema)
        if self._changes not in snapshot:
            return base_df
        changes_df = snapshot.read(self._changes)
        pending_bytes = snapshot.size(self._changes)
        if snapshot.datasets[self.name].buckets and pending_bytes > MERGE_LEAST_BYTES:
            # Compaction bounds the changed keys per bucket, so hash join to avoid sorting the base.
            changes_df = changes_df.hint("shuffle_hash")
        return self._without(base_df, changes_df).union(self._changed_rows(snapshot))

    def rows_on_file(self, snapshot: Snapshot) -> DataFrame:
        """Return all stored rows without a join. The result may include superseded rows."""
        base_df = snapshot.read(self.name, self.schema)
        if self._changes not in snapshot:
            return base_df
        return base_df.union(self._rows_in(snapshot.read(self._changes)))

    def last_change(self, snapshot: Snapshot) -> int:
        """Return the number of the commit that last changed the table's rows."""
        return max(snapshot.last_change(self.name), snapshot.last_change(self._changes))

    def adopt(self, draft: Draft, path: str) -> None:
        """Register existing Parquet data as the table's full contents, without copying it."""
        draft.adopt(self.name, path, self.schema)
        draft.forget(self._changes)

    def overwrite(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        draft.forget(self._changes)
        if not self.bucketed:
            return draft.write(self.name, df.to(self.schema))
        materialized_df = materialize(df.to(self.schema))
        buckets = self._buckets(draft, get_materialized_size(materialized_df))
        repartitioned_df = materialized_df.repartition(buckets, *self.key)
        written_df = draft.rewrite(
            self.name, repartitioned_df, draft.commit_no, self.key, buckets
        )
        discard(materialized_df)
        return written_df

    def replace(
        self, draft: Draft, updates_df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `updates_df`, replacing all rows with matching keys, and read the updates back.

        Stored rows matching `keys` are also deleted, even if they have no replacement.
        """
        if self.name not in draft:
            return self.overwrite(draft, updates_df)
        if draft.last_change(self._changes) == draft.commit_no:
            raise ValueError(f"{self.name} takes only one set of changes per commit")

        changes_df = updates_df.to(self.schema).withColumn("_key_only", F.lit(False))
        if keys is not None:
            tombstones_df = keys.select(*self.key, F.lit(True).alias("_key_only"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn(
            "_commit_no", F.lit(draft.commit_no).cast("bigint")
        )
        written_df = draft.append(self._changes, changes_df)
        if self._is_merge_due(draft):
            self.merge(draft)
        return self._rows_in(written_df)

    def merge(self, draft: Draft, updates_df: DataFrame | None = None) -> None:
        """Compact the table into one Parquet folder, which readers can scan without a join.

        If given, `updates_df` is upserted in the same pass. It is materialized once, and its size
        counts towards the number of buckets.
        """
        if self.name not in draft:
            if updates_df is not None:
                self.overwrite(draft, updates_df)
            return
        current_buckets = draft.datasets[self.name].buckets
        base_bytes, pending_bytes = draft.size(self.name), draft.size(self._changes)
        if updates_df is not None:
            updates_df = materialize(updates_df.to(self.schema))
            pending_bytes += get_materialized_size(updates_df)
        buckets = max(current_buckets, self._buckets(draft, base_bytes + pending_bytes))
        if (
            updates_df is None
            and buckets == current_buckets
            and self._changes not in draft
        ):
            return

        def repartition_by_key(df: DataFrame) -> DataFrame:
            return df.repartition(buckets, *self.key) if buckets else df

        def apply_changes(
            base_df: DataFrame, keys: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            if buckets != current_buckets:
                # Co-partition the keys with the rebucketed base to avoid shuffling it again.
                join_strategy = (
                    "shuffle_hash"
                    if pending_bytes <= MERGE_SHARE * base_bytes
                    else "merge"
                )
                keys = (
                    repartition_by_key(keys.select(*self.key))
                    .distinct()
                    .hint(join_strategy)
                )
            return self._without(base_df, keys).union(repartition_by_key(new_df))

        if current_buckets < buckets <= MOST_PACKED_BUCKETS:
            merged_df = self._in_new_buckets(draft, updates_df, buckets)
        else:
            merged_df = draft.read(self.name)
            if buckets != current_buckets:
                merged_df = repartition_by_key(merged_df)
            if self._changes in draft:
                merged_df = apply_changes(
                    merged_df, draft.read(self._changes), self._changed_rows(draft)
                )
            if updates_df is not None:
                merged_df = apply_changes(merged_df, updates_df, updates_df)
        last_modified_commit = (
            self.last_change(draft) if updates_df is None else draft.commit_no
        )
        draft.rewrite(self.name, merged_df, last_modified_commit, self.key, buckets)
        draft.forget(self._changes)
        if updates_df is not None:
            discard(updates_df)

    def _in_new_buckets(
        self, draft: Draft, updates_df: DataFrame | None, buckets: int
    ) -> DataFrame:
        """Merge and rebucket the base, changes and updates in one shuffle of compressed blocks."""
        versions_df = self._as_changes(draft.read(self.name), 0)
        if self._changes in draft:
            versions_df = versions_df.unionByName(draft.read(self._changes))
        if updates_df is not None:
            # The updates also take precedence over changes made earlier in this commit.
            versions_df = versions_df.unionByName(
                self._as_changes(updates_df, draft.commit_no + 1)
            )
        return self._rows_in(
            get_latest_records_bucketed(versions_df, self.key, "_commit_no", buckets)
        )

    def _as_changes(self, df: DataFrame, commit_no: int) -> DataFrame:
        metadata_columns = {
            "_key_only": F.lit(False),
            "_commit_no": F.lit(commit_no).cast("bigint"),
        }
        return df.withColumns(metadata_columns)

    def _is_merge_due(self, draft: Draft) -> bool:
        pending_bytes = draft.size(self._changes)
        if self.bucketed and not draft.datasets[self.name].buckets:
            # An external, unbucketed base stays in place for at most one small load.
            return (
                pending_bytes > MERGE_LEAST_BYTES or len(draft.paths(self._changes)) > 1
            )
        return pending_bytes > max(
            MERGE_SHARE * draft.size(self.name), MERGE_LEAST_BYTES
        )

    def _buckets(self, draft: Draft, size: int) -> int:
        """Choose a power-of-two bucket count, so a table is rebucketed only when it doubles."""
        if not self.bucketed:
            return 0
        shuffle_partitions = int(draft.spark.conf.get("spark.sql.shuffle.partitions"))
        min_buckets = max(
            size / MOST_BUCKET_BYTES,
            min(size / LEAST_BUCKET_BYTES, shuffle_partitions),
            1,
        )
        return 2 ** math.ceil(math.log2(min_buckets))

    def _without(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(*self.key)
        if self.unique:
            unchanged_df = df.join(changed_keys_df, list(self.key), "left_anti")
        else:
            unchanged_df = join_summary(
                df, changed_keys_df.distinct(), self.key, "left_anti"
            )
        return unchanged_df.select(*self.schema.names)

    def _changed_rows(self, snapshot: Snapshot) -> DataFrame:
        changes_df = snapshot.read(self._changes)
        if len(snapshot.paths(self._changes)) > 1:
            changes_df = self._newest(changes_df, snapshot.size(self._changes))
        return self._rows_in(changes_df)

    def _newest(self, changes_df: DataFrame, size: int) -> DataFrame:
        if self.unique and size > MERGE_LEAST_BYTES:
            # With many keys and few rows per key, a window needs one shuffle; the join needs three.
            latest_commit = F.max("_commit_no").over(Window.partitionBy(*self.key))
            return changes_df.withColumn("_last", latest_commit).filter(
                F.col("_commit_no") == F.col("_last")
            )
        latest_commits_df = changes_df.groupBy(*self.key).agg(
            F.max("_commit_no").alias("_commit_no")
        )
        return join_summary(
            changes_df, latest_commits_df, latest_commits_df.columns, "left_semi"
        )

    def _rows_in(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col("_key_only")).select(*self.schema.names)
