"""File operations missing from the DataFrame API, using Hadoop on the driver and Arrow in tasks."""

import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}\\"
_COPY_BUFFER_BYTES = 2**20


class SharedPath:
    """A path on whichever file system Spark resolves it to: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        path = str(path)
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._spark = spark
        if re.match(r"[^/]*:(?!/)", path):
            # Hadoop would parse the text before a colon in a relative path as a URI scheme.
            path = f"{self._hadoop('fs.FileSystem').get(hadoop_conf).getWorkingDirectory()}/{path}"
        unqualified_path = self._hadoop("fs.Path")(path)
        self._system = unqualified_path.getFileSystem(hadoop_conf)
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a percent-encoded URI."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self, pattern: str, descending: bool = False) -> Iterator["SharedPath"]:
        """Yield the paths under the folder that match a glob pattern, in lexicographic order."""
        statuses = self._system.globStatus((self / pattern)._path) or ()
        for status in reversed(statuses) if descending else statuses:
            yield SharedPath(self._spark, status.getPath().toString())

    def make_folder(self) -> "SharedPath":
        """Create the folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_path = SharedPath(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def join(self, parts: Iterable["SharedPath"]) -> "SharedPath":
        """Concatenate `parts` into this new file, streaming them through a small buffer."""
        target = self._system.create(self._path, False)
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        try:
            for part in parts:
                source = part._system.open(part._path)
                try:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)
                finally:
                    source.close()
        finally:
            target.close()
        return self

    def publish_as(self, target: "SharedPath") -> None:
        """Rename the file to `target`, overwriting it. Readers never see partial content."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_args = self._system.getUri(), self._system.getConf()
            file_context = self._hadoop("fs.FileContext").getFileContext(*context_args)
            file_context.rename(self._path, target._path, options)

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")


class TemporaryFolder(SharedPath):
    """A uniquely named folder that is deleted on process exit unless it was removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def resolve_output_location(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path, rejecting any that Spark would read as a glob."""
    if set(str(path)) & set(_GLOB_CHARACTERS):
        raise ValueError(f"Spark would read the location {path} as a pattern")
    return str(SharedPath(spark, path))


def resolve_arrow_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `SharedPath` string to an Arrow file system and path, for use inside a task."""
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), fs_path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(fs_path)}")
