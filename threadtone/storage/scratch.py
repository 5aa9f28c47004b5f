"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from threadtone.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only local mode may do without, using a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadtone-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job with no configured output location."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Use this when partitioning and ordering must be preserved."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def _write_and_scan(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    # IDs and text have high cardinality, and attempting dictionary encoding takes a third of the write time.
    writer = rows.write.option("parquet.enable.dictionary", False).options(**options)
    writer.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to temporary Parquet files, kept until the application exits, and read them back.

    This truncates the lineage like :func:`checkpoint`. It also enables column pruning downstream and lets
    Spark plan joins from the actual file sizes.
    """
    spark = rows.sparkSession
    return _write_and_scan(
        rows, files.new_temporary_folder(spark, get_shared_dir(spark)), partition_by
    )


class Workspace:
    """Context manager that holds a computation's intermediate tables and deletes them on exit.

    Call :func:`materialize` on any result that must outlive the block. Inside the block, Spark also deletes the
    shuffle files of each completed write instead of keeping them until the next garbage collection.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> "Workspace":
        self._restores_cleanup = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        if self._restores_cleanup:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        self.release(*self._folders)

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` to an intermediate table with any extra Parquet options, and read it back."""
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(
                files.temporary_folder(self._spark, get_shared_dir(self._spark))
            )
            table = _write_and_scan(rows, folder, **options)
            self._folders[table] = cleanup.pop_all()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).close()

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the next iteration's state, then release the ``table`` it was computed from."""
        stored = self.store(rows)
        self.release(table)
        return stored
