"""Atomic commits across multiple Parquet datasets.

Data is always written to new folders. Each commit then adds a small, numbered manifest listing the
folders of every dataset, and readers use the latest manifest. Readers therefore never see partial
output, failed jobs need no cleanup, and nothing is overwritten or deleted:

    <location>/_commits/000/000/002.json
    <location>/<dataset>/<commit>-<random>/part-*

A location supports one writer at a time. On a commit number conflict, the writer fails without
changing any dataset and can be retried.
"""

import itertools
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.bucketing import COMPRESSION, read_bucketed, write_bucketed
from orderloom.sources.filesystem import SharedPath, resolve_output_location

# Once appends bring a dataset to this many folders, the smaller half is compacted into one.
MAX_FOLDERS = 32

_DATA_FOLDER = re.compile(r"/(?P<commit_no>[0-9]+)-[0-9a-f]{12}$")


@dataclass(frozen=True)
class Dataset:
    """A manifest entry: the commit that last changed the rows, and each folder's size in bytes."""

    commit_no: int
    folders: dict[str, int] = field(default_factory=dict)
    schema: str = ""
    buckets: int = 0
    bucket_key: Sequence[str] = ()


class Snapshot:
    """The datasets at a location as of its latest commit, isolated from subsequent commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = resolve_output_location(spark, location)
        manifest_path = next(
            _iter_manifests(SharedPath(spark, f"{self.location}/_commits")), None
        )
        manifest = json.loads(manifest_path.read_text()) if manifest_path else {}
        self.commit_no: int = manifest.get("commit_no", 0)
        self.datasets = {
            name: Dataset(**entry)
            for name, entry in manifest.get("datasets", {}).items()
        }
        self.stream_progress: dict[str, int] = manifest.get("stream_progress", {})

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def read(self, name: str, schema_if_absent: StructType | None = None) -> DataFrame:
        """Read a dataset. A missing one reads as empty if a schema is given, or else raises."""
        if name not in self and schema_if_absent is not None:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in schema_if_absent
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self._read(name, self._dataset(name).folders)

    def paths(self, name: str) -> list[str]:
        """Return the dataset's folder paths, for use by external readers."""
        return [self._resolve(folder) for folder in self._dataset(name).folders]

    def size(self, name: str) -> int:
        """Return the dataset's size in bytes, or 0 if it is missing."""
        return sum(self.datasets[name].folders.values()) if name in self else 0

    def last_change(self, name: str) -> int:
        """Return the number of the commit that last changed the dataset, or 0 if it is missing."""
        return self.datasets[name].commit_no if name in self else 0

    def _dataset(self, name: str) -> Dataset:
        if name not in self:
            raise FileNotFoundError(
                f"No dataset {name} has been committed at {self.location}"
            )
        return self.datasets[name]

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        dataset = self._dataset(name)
        paths = [self._resolve(folder) for folder in folders]
        if dataset.buckets:
            layout = (dataset.schema, dataset.bucket_key, dataset.buckets)
            return read_bucketed(self.spark, paths[0], *layout)
        return self.spark.read.schema(dataset.schema).parquet(*paths)

    def _resolve(self, folder: str) -> str:
        """Return a folder's full path.

        Managed folders are relative so that the location can be moved. External ones are full URIs.
        """
        return folder if ":" in folder else f"{self.location}/{folder}"


class Draft(Snapshot):
    """A write transaction that commits when its `with` block exits without an exception.

    It reads its own writes and carries unmodified datasets over to the new commit.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.commit_no += 1

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        if exc_type is None:
            manifest = {
                "commit_no": self.commit_no,
                "datasets": {
                    name: asdict(dataset) for name, dataset in self.datasets.items()
                },
                "stream_progress": self.stream_progress,
            }
            relative_path = f"{self.commit_no:011,}.json".replace(",", "/")
            manifest_path = SharedPath(
                self.spark, f"{self.location}/_commits/{relative_path}"
            )
            manifest_path.create(json.dumps(manifest, indent=2).encode())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the dataset with `df` and return the rows read back from storage."""
        return self._add_folder(name, df, Dataset(self.commit_no))

    def append(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Append `df` to the dataset and return only the new rows, read back from storage.

        Files are sorted by `order`, so that filters on those columns can skip most files.
        """
        folders = self.datasets[name].folders if name in self else {}
        if len(folders) >= MAX_FOLDERS:
            small_folders = sorted(folders, key=folders.get)[: MAX_FOLDERS // 2]
            large_folders = {
                folder: size
                for folder, size in folders.items()
                if folder not in small_folders
            }
            compacted_df = self._read(name, small_folders)
            compacted_df = (
                compacted_df.orderBy(*order)
                if order
                else compacted_df.hint("rebalance")
            )
            self._add_folder(name, compacted_df, Dataset(self.commit_no, large_folders))
            folders = self.datasets[name].folders
        df = df.orderBy(*order) if order else df
        return self._add_folder(name, df, Dataset(self.commit_no, folders))

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        last_modified_commit: int,
        key: Sequence[str],
        buckets: int,
    ) -> DataFrame:
        """Like `write`, but record `last_modified_commit` and bucket by `key` if `buckets` > 0."""
        return self._add_folder(
            name, df, Dataset(last_modified_commit, buckets=buckets, bucket_key=key)
        )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as the dataset, in place. They must not be modified."""
        source = SharedPath(self.spark, path)
        self.datasets[name] = Dataset(
            self.commit_no, {str(source): source.size()}, schema.toDDL()
        )

    def forget(self, name: str) -> None:
        """Drop a dataset as of this commit. Its files are retained for active readers."""
        self.datasets.pop(name, None)

    def _add_folder(self, name: str, df: DataFrame, dataset: Dataset) -> DataFrame:
        folder = f"{name}/{self.commit_no}-{uuid.uuid4().hex[:12]}"
        path = self._resolve(folder)
        if dataset.buckets:
            write_bucketed(df, path, dataset.bucket_key, dataset.buckets)
        else:
            df.write.parquet(path, compression=COMPRESSION)
        folders = {**dataset.folders, folder: SharedPath(self.spark, path).size()}
        schema = df.schema.toNullable().toDDL()
        self.datasets[name] = replace(dataset, folders=folders, schema=schema)
        return self._read(name, [folder])


def publish_dataset(location: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one dataset in a new commit and return its rows read back from storage."""
    with Draft(df.sparkSession, location) as draft:
        return draft.write(name, df)


def find_unreferenced_paths(
    spark: SparkSession, location: str, kept_commits: int
) -> list[str]:
    """List manifests and folders unreferenced by the retained commits, for the caller to delete.

    The folders hold superseded data or output of failed jobs. A running job's folders are excluded.
    """
    if kept_commits < 1:
        raise ValueError("At least the newest commit must be kept")
    root = SharedPath(spark, location)
    manifest_paths = _iter_manifests(root / "_commits")
    retained_manifests = [
        json.loads(file.read_text())
        for file in itertools.islice(manifest_paths, kept_commits)
    ]
    datasets = [
        dataset
        for manifest in retained_manifests
        for dataset in manifest["datasets"].values()
    ]
    referenced_paths = {
        f"{root}/{folder}" for dataset in datasets for folder in dataset["folders"]
    }
    latest_commit_no = retained_manifests[0]["commit_no"] if retained_manifests else 0
    return sorted(map(str, manifest_paths)) + [
        path
        for path in map(str, root.matches("*/*-*"))
        if (folder_match := _DATA_FOLDER.search(path))
        and int(folder_match["commit_no"]) <= latest_commit_no
        and path not in referenced_paths
    ]


def _iter_manifests(commits_dir: SharedPath) -> Iterator[SharedPath]:
    """Yield manifest paths, latest first.

    Each folder has at most 1,000 entries, so finding the latest manifest takes constant time.
    """
    for millions_dir in commits_dir.matches("[0-9]*", descending=True):
        for thousands_dir in millions_dir.matches("[0-9]*", descending=True):
            yield from thousands_dir.matches("*.json", descending=True)
