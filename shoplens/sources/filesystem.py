"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import io
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+));", re.S
)


class FileEntry(NamedTuple):
    path: str
    is_file: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and its ``FileSystem``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's immediate children, sorted by name.

    Returns a single entry if ``path`` is a file, and an empty list if it does not exist.
    """
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    statuses = filesystem.listStatus(hadoop_path)
    # Parse the array's string form, fetched in one Py4J call, to avoid several calls per file.
    matches = _FILE_STATUS_PATTERN.findall(
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
    )
    if len(matches) == len(statuses):
        return sorted(
            FileEntry(path, bool(size), int(size or 0)) for path, size in matches
        )
    return sorted(
        FileEntry(s.getPath().toString(), s.isFile(), s.getLen()) for s in statuses
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


@contextmanager
def _translate_java_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as exc:
        raise OSError(exc.java_exception.toString()) from exc


class HadoopFile(io.RawIOBase):
    """A seekable binary file object, intended for small reads such as a Parquet footer."""

    def __init__(self, spark: SparkSession, file: FileEntry):
        hadoop_path, filesystem = _resolve_hadoop_path(spark, file.path)
        with _translate_java_errors():
            self._stream = filesystem.open(hadoop_path)
        self._size = file.size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base_offsets = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._size,
        }
        self._position = base_offsets[whence] + offset
        return self._position

    def readinto(self, buffer: bytearray) -> int:
        with _translate_java_errors():
            self._stream.seek(self._position)
            content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def __exit__(self, *_) -> None:
        self._stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    (src_path, src_fs), (dst_path, dst_fs) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(src_fs, src_path, dst_fs, dst_path, False, False, dst_fs.getConf())


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


@contextmanager
def new_folder(
    spark: SparkSession, parent: str, prefix: str, suffix: str
) -> Iterator[str]:
    """Yield a unique subdirectory name, and delete that subdirectory if the block raises."""
    name = f"{prefix}-{uuid.uuid4().hex[:12]}-{suffix}"
    try:
        yield name
    except BaseException:
        hadoop_path, filesystem = _resolve_hadoop_path(spark, f"{parent}/{name}")
        filesystem.delete(hadoop_path, True)
        raise


def write_and_maybe_commit(
    spark: SparkSession, path: str, write_fn: Callable[[str], bool]
) -> bool:
    """Call ``write_fn`` with a staging path, and rename that to ``path`` if it returns True."""
    target, filesystem = _resolve_hadoop_path(spark, path)
    if filesystem.exists(target):
        raise FileExistsError(f"{path} exists already.")
    staging_path = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex[:12]}"
    staging, _ = _resolve_hadoop_path(spark, staging_path)
    try:
        should_commit = write_fn(staging_path)
        if should_commit and not filesystem.rename(staging, target):
            raise OSError(f"Could not rename {staging_path} to {path}.")
        return should_commit
    finally:
        filesystem.delete(staging, True)


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory that is deleted on application exit, and return its path."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
