"""Hadoop file system utilities, including the idempotent write that makes jobs safe to restart."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.concurrency import WaitForTurn, at_once

# An empty Parquet file contains only its schema.
_MAX_EMPTY_FILE_BYTES = 4096

# Writes a DataFrame to a new folder, partitioned by the given columns.
Saver = Callable[[DataFrame, str, Sequence[str]], None]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, skipping those hidden from Spark, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file or folder. The target must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(
            f"could not move {source} to {target}; is another job writing there?"
        )


def _new_staging_path(path: str) -> str:
    parent, slash, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_attempt-{uuid.uuid4().hex}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write."""
    staging_path = _new_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, staging_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, so readers never see a partial write."""
    write_bytes(spark, path, text.encode())


def new_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the ``with`` block exits."""
    folder = new_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_parquet(
    spark: SparkSession, columns: str, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read Parquet files. With no paths, return an empty DataFrame that Catalyst prunes from joins and unions."""
    if not paths:
        return spark.sql(
            f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{columns}>>)) LIMIT 0"
        )
    return spark.read.schema(columns).options(**options).parquet(*paths)


@contextmanager
def hidden_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to ``path``, hidden from readers. Anything left there is deleted on exit."""
    staging_dir = _new_staging_path(path)
    try:
        yield f"{staging_dir}/rows"
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def save_parquet(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write the rows as Parquet. This is the default :data:`Saver`."""
    rows.write.partitionBy(*partition_by).parquet(folder)


def write_once(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sidecar_files: Mapping[str, str] | None = None,
    even_if_empty: bool = False,
    save: Saver = save_parquet,
    turn: WaitForTurn = at_once,
) -> bool:
    """Write a Parquet folder idempotently and return whether it exists afterwards.

    Nothing is committed if the folder already exists, or if ``rows`` is empty and ``even_if_empty`` is false.

    Data is written to a hidden staging folder and committed by a rename once ``turn`` returns. Readers therefore
    never see partial output, and a restarted job skips completed writes. ``sidecar_files`` maps names to the
    contents of small text files that are committed together with the data.
    """
    spark = rows.sparkSession
    if exists(spark, folder):
        return True
    with hidden_beside(spark, folder) as staging_path:
        save(rows, staging_path, partition_by)
        may_be_empty = size_in_bytes(spark, staging_path) < _MAX_EMPTY_FILE_BYTES
        if (
            not even_if_empty
            and may_be_empty
            and spark.read.schema(rows.schema).parquet(staging_path).isEmpty()
        ):
            return False
        for name, text in (sidecar_files or {}).items():
            write_text(spark, f"{staging_path}/{name}", text)
        turn()
        rename(spark, staging_path, folder)
        return True
