"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampNTZType

from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import is_local

URL_SETTING = "spark.tillhouse.database.url"
CONNECTIONS_SETTING = "spark.tillhouse.database.connections"

BATCH_ROWS = 10_000
ROW_ID = "_row_id"

_MAX_WRITE_ATTEMPTS = 3

log = logging.getLogger(__name__)


class Database:
    """A JDBC database, accessed by at most `connections` concurrent tasks.

    Rows are written to a staging table, then copied to the target in a single statement. A unique
    index on the staging table's `_row_id` stops a retried task from duplicating rows committed by a
    failed attempt. Timestamps are read and written as strings, because JDBC would otherwise shift
    them by the JVM time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 8,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self._properties = {"preferTimestampNTZ": "true", **(properties or {})}

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the session's settings.

        If none is configured, local mode falls back to an embedded in-memory database visible only
        to its own process. On a cluster this raises instead, as executors could not connect to it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url, int(spark.conf.get(CONNECTIONS_SETTING, "8")))
        if not is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise write a log file into the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, "jdbc:derby:memory:tillhouse;create=true", connections=2)

    def replace(self, table: str, df: DataFrame) -> None:
        """Recreate the table from `df`. The existing table is unchanged until all rows are staged."""
        with self._loading(table, df):
            df.limit(0).write.jdbc(self.url, table, "overwrite", self._properties)

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append `df` to a table, creating the table if it does not exist."""
        with self._loading(table, df):
            df.limit(0).write.jdbc(self.url, table, "append", self._properties)

    def read(self, table: str) -> DataFrame:
        """Read a full table with one partition per connection. Externally written tables are supported.

        The read is range-partitioned on the first integer column. If there is none, rows are partitioned
        by the total length of their string columns, modulo the number of connections.
        """
        schema = self._query(f"SELECT * FROM {table}").schema
        ts_cols = _columns_of_type(schema, TimestampNTZType)
        exprs = (
            _time_as_text(self._quoted(name)) if name in ts_cols else self._quoted(name)
            for name in schema.names
        )
        subquery = f"(SELECT {', '.join(exprs)} FROM {table}) whole"
        reader = self.spark.read.option("fetchsize", BATCH_ROWS)
        if int_cols := _columns_of_type(schema, IntegralType):
            column = self._quoted(int_cols[0])
            low, high = self._query(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            ).first()
            df = reader.jdbc(
                self.url,
                subquery,
                int_cols[0],
                low or 0,
                high or 0,
                self.connections,
                properties=self._properties,
            )
        else:
            lengths = [
                f"COALESCE(LENGTH({self._quoted(name)}), 0)"
                for name in _columns_of_type(schema, StringType)
            ]
            predicates = [
                f"MOD({' + '.join(lengths) or 0}, {self.connections}) = {n}"
                for n in range(self.connections)
            ]
            df = reader.jdbc(
                self.url, subquery, predicates=predicates, properties=self._properties
            )
        return df.withColumns(
            {name: col(name).cast("timestamp_ntz") for name in ts_cols}
        )

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return self._query(f"SELECT COUNT(*) AS counted FROM {table}").first()[0]

    @contextmanager
    def _loading(self, table: str, df: DataFrame) -> Iterator[None]:
        """Write `df` to a staging table on entry and copy it into `table` on successful exit."""
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        ts_cols = _columns_of_type(df.schema, TimestampNTZType)
        with scratch_scope(self.spark):
            string_ts_df = df.withColumns(
                {name: col(name).cast("string") for name in ts_cols}
            )
            numbered_df = number_rows(string_ts_df, ROW_ID, order_by=[])
            opts = (
                {
                    "createTableColumnTypes": ", ".join(
                        f"`{name}` VARCHAR(32)" for name in ts_cols
                    )
                }
                if ts_cols
                else {}
            )
            numbered_df.limit(0).write.options(**opts).jdbc(
                self.url, staging, "error", self._properties
            )
            try:
                index_name = f"{staging.replace('.', '_')}{ROW_ID}"
                self._execute(
                    f"CREATE UNIQUE INDEX {index_name} ON {staging} ({self._quoted(ROW_ID)})"
                )
                self._insert_once(staging, numbered_df)
                yield
                columns = {name: self._quoted(name) for name in df.columns}
                exprs = (
                    self._text_as_time(quoted) if name in ts_cols else quoted
                    for name, quoted in columns.items()
                )
                self._execute(
                    f"INSERT INTO {table} ({', '.join(columns.values())}) SELECT {', '.join(exprs)} FROM {staging}"
                )
            finally:
                self._execute(f"DROP TABLE {staging}")

    def _insert_once(self, table: str, numbered_df: DataFrame) -> None:
        pending_df = numbered_df
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            try:
                return self._insert(table, pending_df)
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
            log.warning(
                "Writing to %s failed part way; writing the missing rows again", table
            )
            pending_df = materialize(
                numbered_df.join(self.read(table).select(ROW_ID), ROW_ID, "left_anti")
            )

    def _insert(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=self.connections)
        writer.jdbc(self.url, table, "append", self._properties)

    def _query(self, statement: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({statement}) asked", properties=self._properties
        )

    def _text_as_time(self, column: str) -> str:
        # Derby's CAST uses the JVM calendar, whereas its TIMESTAMP() function does not.
        return (
            f"TIMESTAMP({column})"
            if self.url.startswith("jdbc:derby:")
            else f"CAST({column} AS TIMESTAMP)"
        )

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()


def _columns_of_type(schema: StructType, data_type: type) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, data_type)]


def _time_as_text(column: str) -> str:
    """Return a SQL expression that formats a timestamp column as a string.

    Date, time and fractional seconds are cast separately, as a single cast may shift values in a DST gap.
    """
    date = f"CAST(CAST({column} AS DATE) AS CHAR(10))"
    time = f"CAST(CAST({column} AS TIME) AS CHAR(8))"
    return f"{date} || ' ' || {time} || SUBSTR(CAST({column} AS VARCHAR(32)), 20) AS {column}"
