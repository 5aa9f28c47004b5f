"""JDBC access to a relational database. Executors transfer the data, and the driver runs short SQL statements."""

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from threadtone.storage.files import read_parquet
from threadtone.storage.scratch import is_local_mode

SETTINGS_PREFIX = "spark.threadtone.jdbc."

_DEFAULT_OPTIONS = {"batchsize": "10000", "numPartitions": "8"}
# Prevents concurrent steps from creating the same table twice or seeing a partially created one.
_CREATION_LOCK = threading.RLock()


@dataclass(frozen=True)
class Connection:
    """A database connection defined by Spark JDBC options. ``numPartitions`` caps the concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Build a connection from ``spark.threadtone.jdbc.url``, ``.user``, ``.password`` and any other options.

        In local mode the URL is optional and defaults to a new embedded in-memory database.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            options["url"] = _embedded_url(spark)
        return cls(spark, {**_DEFAULT_OPTIONS, **options})

    @property
    def max_connections(self) -> int:
        """The maximum number of concurrent write tasks."""
        return int({**_DEFAULT_OPTIONS, **self.options}["numPartitions"])

    def has_transactions(self) -> bool:
        """Return whether each task commits its rows atomically in a transaction."""
        with closing(self._connect()) as connection:
            return (
                self.options.get("isolationLevel") != "NONE"
                and connection.getMetaData().supportsTransactions()
            )

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        with _CREATION_LOCK, closing(self._connect()) as connection:
            namespace = (connection.getCatalog(), connection.getSchema())
            metadata = connection.getMetaData()
            return any(
                metadata.getTables(*namespace, candidate, None).next()
                for candidate in (name, name.upper())
            )

    def create_if_missing(
        self, name: str, schema_ddl: str, *statements: str, **options: str
    ) -> None:
        """If the table does not exist, create it from a Spark DDL schema and then run ``statements``."""
        with _CREATION_LOCK:
            if not self.exists(name):
                self.write(read_parquet(self.spark, schema_ddl, []), name, **options)
                for statement in statements:
                    self.execute(statement)

    def scan(self, name: str, **options) -> DataFrame:
        """Read a table as a DataFrame."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, **options, dbtable=name)
            .load()
        )

    def write(self, df: DataFrame, name: str, **options: str) -> None:
        """Append rows to a table from the executors, creating the table if it does not exist."""
        df.write.format("jdbc").options(
            **{**self.options, **options}, dbtable=name
        ).mode("append").save()

    def execute(self, sql: str, *params: str) -> int:
        """Execute a statement with string bind parameters and return the number of affected rows."""
        with self._prepared(sql, params) as statement:
            return statement.executeUpdate()

    def fetch(self, sql: str, *params: str) -> list[list[str]]:
        """Run a query and return its rows as lists of strings. Intended for small result sets."""
        with self._prepared(sql, params) as statement:
            result_set, rows = statement.executeQuery(), []
            column_count = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append(
                    [result_set.getString(index + 1) for index in range(column_count)]
                )
            return rows

    @contextmanager
    def staging_table(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield its name, and drop it when the ``with`` block exits."""
        name = f"staging_{uuid.uuid4().hex[:20]}"
        try:
            self.write(df, name)
            yield name
        finally:
            if self.exists(name):
                self.execute(f"DROP TABLE {name}")

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the table rows that match a row of ``keys_df`` on all of its columns."""
        if keys_df.isEmpty():
            return
        db_columns = {column.lower(): column for column in self.scan(name).columns}
        with self.staging_table(keys_df) as staging:
            predicates = (
                f"{self._comparable(staging, column, dtype)} = {self._comparable(name, db_columns[column], dtype)}"
                for column, dtype in keys_df.dtypes
            )
            self.execute(
                f"DELETE FROM {name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {' AND '.join(predicates)})"
            )

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect().quoteIdentifier(column)

    def _comparable(self, table: str, column: str, dtype: str) -> str:
        """Return a qualified column reference, cast to VARCHAR if it is a CLOB, since CLOBs cannot be compared."""
        string_type = getattr(
            self.spark._jvm, "org.apache.spark.sql.types.DataTypes"
        ).StringType
        jdbc_type = self._dialect().getJDBCType(string_type)
        qualified_name = f"{table}.{self.quoted(column)}"
        is_clob = (
            jdbc_type.isDefined() and jdbc_type.get().databaseTypeDefinition() == "CLOB"
        )
        return (
            f"CAST({qualified_name} AS VARCHAR(32000))"
            if dtype == "string" and is_clob
            else qualified_name
        )

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.options["url"]
        )

    @contextmanager
    def _prepared(self, sql: str, params: Sequence[str]) -> Iterator:
        with closing(self._connect()) as connection:
            statement = connection.prepareStatement(sql)
            for index, param in enumerate(params, 1):
                statement.setString(index, param)
            yield statement

    def _connect(self):
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        for name in self.options.keys() - {"url", *_DEFAULT_OPTIONS}:
            properties.setProperty(name, self.options[name])
        return getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.options["url"], properties
        )


def _embedded_url(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:warehouse-{uuid.uuid4().hex};create=true"
