"""JDBC access to relational database tables."""

import json
import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from clickledger.session import cached
from clickledger.sources.versioned import ConcurrentWriteError, Progress

logger = logging.getLogger(__name__)

# Environment variables that keep credentials out of locations and command lines.
CREDENTIAL_ENV_VARS = {
    "user": "CLICKLEDGER_DB_USER",
    "password": "CLICKLEDGER_DB_PASSWORD",
}
STAGING_ATTEMPTS = 3

# Strings default to the database's unbounded text type. `sources` is short and used in filters.
_VARCHAR_COLUMN_TYPES = {"sources": "VARCHAR(255)"}
# Spark's default MySQL types would lose fractional seconds and compare strings case-insensitively.
_MYSQL_TYPES = {
    "DATETIME": "DATETIME(6)",
    "TIMESTAMP": "TIMESTAMP(6) NULL",
    "LONGTEXT": "LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
}

# The SQLSTATE class that databases return for a missing table.
_SQLSTATE_NO_SUCH_TABLE = "42"
# The SQLSTATE that Derby returns after successfully dropping a database.
_SQLSTATE_DERBY_DROPPED = "08006"


def is_database(location: str) -> bool:
    """Return whether `location` is a JDBC location (`jdbc:...#table`)."""
    return location.startswith("jdbc:")


class DatabaseTable:
    """A database table with atomic appends, like a `VersionedTable`.

    `location` has the form `<JDBC URL>#<table>`. `options` are passed to Spark's JDBC source, and
    `max_connections` limits how many tasks access the database concurrently. Reads are
    range-partitioned on the integer or date column `split_by`, which is indexed if this object
    creates the table. By default, reads use any such column that is the leading column of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
        split_by: str | None = None,
    ):
        url, _, self.name = location.rpartition("#")
        if not url or not self.name:
            raise ValueError("a database location needs the form jdbc:...#table")
        self.spark = spark
        self._connections = max_connections
        self._split_by = split_by
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._ledger = f"{self.name}_progress"
        self._progress: Progress | None = None
        credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        self._options = {
            "url": url,
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **credentials,
            **(options or {}),
        }

    @property
    def exists(self) -> bool:
        """Whether the table exists in the database."""
        return self._has_table(self.name)

    @property
    def progress(self) -> Progress:
        """Writer progress, loaded lazily from the progress table and cached."""
        if self._progress is None:
            has_progress_table = self._has_table(self._ledger)
            entries = (
                self._reader().load(dbtable=self._ledger).collect()
                if has_progress_table
                else []
            )
            self._progress = {key: json.loads(state) for key, state in entries}
        return self._progress

    def refresh(self) -> None:
        """Invalidate the cached progress so it is reloaded on next access."""
        self._progress = None

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def definition(self, schema: StructType) -> str:
        """Return the CREATE TABLE column definitions for `schema`."""
        return ", ".join(
            f"{self.quoted(field.name)} {self._type_of(field)}" for field in schema
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self._reader().load(query=sql)

    def read(self) -> DataFrame:
        """Read the table with predicate pushdown and column pruning."""
        reader = self._reader().option("dbtable", self.name)
        schema = reader.load().schema
        if any(field.metadata.get("jdbcClientType") == "CLOB" for field in schema):
            # Disable predicate pushdown because the database cannot compare CLOB values.
            reader = reader.option("pushDownPredicate", False)
        if not (partition_column := self._split_by or self._indexed_column(schema)):
            return reader.load()
        quoted_column = self.quoted(partition_column)
        lower_bound, upper_bound = self.query(
            f"SELECT MIN({quoted_column}) AS low_end, MAX({quoted_column}) AS high_end FROM {self.name}"
        ).first()
        if lower_bound is None:
            return reader.load()
        return reader.load(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append `df` and save `progress` in one transaction. Return the appended row count."""
        expected_progress = self.progress
        if progress and not self._has_table(self._ledger):
            self._execute(
                f"CREATE TABLE {self._ledger}"
                " (entry VARCHAR(200) PRIMARY KEY, state VARCHAR(1000) NOT NULL)"
            )
        with self._staging(df) as (
            insert_sql,
            row_count,
        ), self._transaction() as connection:
            for key, state in (progress or {}).items():
                self._advance(connection, key, expected_progress.get(key), state)
            connection.createStatement().executeUpdate(insert_sql)
        return row_count

    @classmethod
    def replace_all(
        cls,
        spark: SparkSession,
        url: str,
        dfs_by_table: Mapping[str, DataFrame],
        split_by: str,
    ) -> None:
        """Overwrite multiple tables in the same database in a single transaction.

        Newly created tables are indexed on `split_by` if they have that column.
        """
        with ExitStack() as stack:
            statements = []
            for name, df in dfs_by_table.items():
                partition_column = split_by if split_by in df.columns else None
                table = cls(spark, f"{url}#{name}", split_by=partition_column)
                insert_sql, _ = stack.enter_context(table._staging(df))
                statements += [f"DELETE FROM {name}", insert_sql]
            table._execute(*statements)

    @contextmanager
    def _staging(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write `df` to a staging table; yield the target's INSERT statement and the row count.

        Spark commits each task separately, so tasks must not write directly to the target table.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(map(self.quoted, df.columns))
        if not self.exists:
            self._create(self.name, df.schema, index=self._split_by)
        try:
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            yield insert_sql, self._stage(df, staging_table)
        finally:
            self.refresh()
            if self._has_table(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Load the staging table, retrying on a row count mismatch.

        A task that is lost after committing writes duplicates when Spark reruns it.
        """
        with cached(df):
            expected = df.count()
            for _ in range(STAGING_ATTEMPTS):
                self._write(df, staging_table)
                actual = self.query(
                    f"SELECT COUNT(*) AS row_total FROM {staging_table}"
                ).first()[0]
                if actual == expected:
                    return expected
                logger.warning(
                    "%s holds %d rows in place of %d", staging_table, actual, expected
                )
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(f"could not store exactly {expected} rows for {self.name}")

    def _advance(
        self, connection, key: str, expected_state: object, new_state: object
    ) -> None:
        """Update a progress entry only if it still matches `expected_state` (compare-and-swap)."""
        if expected_state is None:
            sql = f"INSERT INTO {self._ledger} VALUES (?, ?)"
            values = (key, json.dumps(new_state))
        else:
            sql = f"UPDATE {self._ledger} SET state = ? WHERE entry = ? AND state = ?"
            values = (json.dumps(new_state), key, json.dumps(expected_state))
        statement = connection.prepareStatement(sql)
        for index, value in enumerate(values, start=1):
            statement.setString(index, value)
        if statement.executeUpdate() != 1:
            raise ConcurrentWriteError(f"{self.name} was loaded by another job")

    def _reader(self):
        return self.spark.read.format("jdbc").options(**self._options)

    def _write(self, df: DataFrame, table: str) -> None:
        self._create(table, df.schema)
        writer = df.write.format("jdbc").options(**self._options)
        writer.save(mode="append", dbtable=table, numPartitions=self._connections)

    def _create(self, table: str, schema: StructType, index: str | None = None) -> None:
        statements = [f"CREATE TABLE {table} ({self.definition(schema)})"]
        if index:
            index_name = f"{table.rpartition('.')[2]}_{index}"
            statements.append(
                f"CREATE INDEX {index_name} ON {table} ({self.quoted(index)})"
            )
        self._execute(*statements)

    def _type_of(self, field: StructField) -> str:
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        dtype = jvm_sql.types.DataType.fromJson(field.dataType.json())
        jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            dtype, self._dialect
        )
        type_name = _VARCHAR_COLUMN_TYPES.get(
            field.name, jdbc_type.databaseTypeDefinition()
        )
        is_mysql = self._options["url"].startswith("jdbc:mysql")
        return _MYSQL_TYPES.get(type_name, type_name) if is_mysql else type_name

    def _indexed_column(self, schema: StructType) -> str | None:
        leading_columns = set()
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            db_schema, _, table = stored_name.rpartition(".")
            index_info = metadata.getIndexInfo(
                connection.getCatalog(), db_schema or None, table, False, True
            )
            while index_info.next():
                if index_info.getInt("ORDINAL_POSITION") == 1:
                    leading_columns.add(index_info.getString("COLUMN_NAME"))
        candidates = (
            f.name for f in schema if isinstance(f.dataType, IntegralType | DateType)
        )
        return next((name for name in candidates if name in leading_columns), None)

    def _has_table(self, table: str) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not _sql_state(error).startswith(_SQLSTATE_NO_SUCH_TABLE):
                raise
            return False
        return True

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for sql in statements:
                connection.createStatement().execute(sql)

    @contextmanager
    def _transaction(self):
        """Yield a connection from the same factory Spark tasks use, and commit on success."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": self.name}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options.url())
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a temporary in-memory Derby database in the driver JVM.

    It opens no port, so it only works in local mode, where tasks run in the same JVM.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:clickledger{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if _sql_state(error) != _SQLSTATE_DERBY_DROPPED:
                raise


def _sql_state(error: Py4JJavaError) -> str:
    cause = error.java_exception
    return (cause.getSQLState() or "") if "getSQLState" in dir(cause) else ""
