"""File system utilities for directories and small files on any storage accessible to Spark."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors and configure it for ``DataFrame.checkpoint``.

    It must be set explicitly on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared directory."""
    return output_dir or new_scratch_path(spark, "output")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new path in the shared directory and delete it on exit."""
    folder = new_scratch_path(spark, prefix)
    try:
        yield folder
    finally:
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, as Spark readers and writers resolve it."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file at or under ``paths`` without opening any."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _get_filesystem_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, file: str, text: str) -> None:
    create_file_atomically(spark, file, text.encode("utf-8"))


def create_file_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, path = _get_filesystem_and_path(spark, file)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{file.rpartition('/')[0]}/{unique_name('_draft')}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file} was created by another writer.")


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, new_location)
    if fs.exists(dst):
        raise FileExistsError(f"{new_location} exists already.")
    if not fs.rename(src, dst):
        raise OSError(f"{location} could not be renamed to {new_location}.")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
