"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import contextlib
import io
import tempfile
import threading
import weakref
import zipfile
from collections.abc import Iterator
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: weakref.WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)
_contexts_with_library = weakref.WeakSet()
# Each session's original shuffle cleanup setting, with one entry per active override.
_folders_to_clean_up: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_lock = threading.Lock()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access, and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    return str(_create_temp_folder(spark, label))


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Required for long-running applications. DataFrames built in the block must not be used after it.
    """
    with contextlib.ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to the shared folder and return them read back from storage.

    This truncates the lineage and lets several steps reuse one computation. It also gives Spark
    accurate size statistics, so a later join broadcasts the result only if it really is small.
    Upstream shuffle files are deleted immediately, since nothing can read them again.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, "rows")
    with freeing_shuffles(spark):
        rows.write.mode("append").parquet(str(folder))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _materialized_folders[materialized_df] = folder
    return materialized_df


def get_materialized_size(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`."""
    return _materialized_folders[materialized_df].size()


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete results of `materialize` early. Dependent DataFrames must not be evaluated again."""
    for df in materialized_dfs:
        _materialized_folders.pop(df).remove()


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as that action completes."""
    with _lock:
        saved_values = _folders_to_clean_up.setdefault(spark, [])
        saved_values.append(
            saved_values[0]
            if saved_values
            else spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            original_value = saved_values.pop()
            if not saved_values:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _lock:
        if spark.sparkContext in _contexts_with_library:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files("orderloom"), "orderloom"
            ):
                archive.writestr(name, source)
        zip_path = (
            TemporaryFolder(spark, _get_checkpoint_dir(spark), "orderloom")
            / "orderloom-code.zip"
        )
        zip_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _contexts_with_library.add(spark.sparkContext)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"orderloom-{label}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(str(TemporaryFolder(spark, tempfile.gettempdir(), "orderloom")))
    return sc.getCheckpointDir()
