"""Shared test helpers for building small tables and comparing results with DuckDB."""

import io
import json
import math
import os
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.sources.dataset import TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class Crash(BaseException):
    """Simulated process crash. Jobs must not catch it."""


def retry_on_crash(job: Callable[[], object]):
    """Run `job`, restarting it after each `Crash`, and return its result."""
    for _ in range(50):
        try:
            return job()
        except Crash:
            continue
        except StreamingQueryException as error:
            if "Crash" not in str(error):
                raise
    raise AssertionError("the job makes no progress")


def sample_data_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp. Shorthand like "24 10:30" is a day and time in March 2025."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-{text}")


def make_timeuuid(time: datetime, serial: int = 0, extra_ticks: int = 0) -> str:
    """Build a TimeUUID for `time`."""
    ticks = (time - datetime(1582, 10, 15)) // timedelta(
        microseconds=1
    ) * 10 + extra_ticks
    fields = (ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48, 0, 0, serial)
    return str(uuid.UUID(fields=fields, version=1))


def make_event(
    time: str | datetime | None,
    track: str | None = "click",
    serial: int = 0,
    **overrides,
):
    """Build a log row. Rows with the same `time` and `serial` count as duplicates."""
    created_at = parse_ts(time) if isinstance(time, str) else time
    written_at = overrides.pop("written_at", created_at)
    return {
        "create_time": make_timeuuid(created_at or written_at, serial),
        "created_at": created_at,
        "custom_track": track,
        "bid": 5,
        "job_id": 1,
        "publisher_id": 10,
        "campaign_id": 100,
        "group_id": 1000,
        "written_at": written_at,
        **overrides,
    }


def make_fact(day: str | None = "2025-02-25", **overrides):
    """Build a fact table row as the batch writer stores it."""
    return {
        "dates": day and date.fromisoformat(day),
        "hours": 9,
        "job_id": 1,
        "publisher_id": 10,
        "campaign_id": 100,
        "group_id": 1000,
        "bid_set": 5.0,
        "spend_hour": 10.0,
        "clicks": 2,
        "company_id": 7,
        "updated_at": parse_ts(f"{day or '2025-02-25'} 10:00"),
        "sources": "Cassandra",
        **overrides,
    }


def tracking_payload(row: dict, **changes) -> bytes:
    """Serialize a log row in the producer's JSON format."""
    fields = {
        name: row[name] for name in row if name not in ("create_time", "written_at")
    }
    fields["created_at"] = row["created_at"] and row["created_at"].isoformat(
        " ", "seconds"
    )
    return json.dumps(fields | changes).encode()


def connector_payload(row: dict, **changes) -> bytes:
    """Serialize a log row in the connector's JSON format."""
    fields = {name: row[name] for name in row if name != "written_at"}
    if row["created_at"]:
        fields["created_at"] = (
            row["created_at"] - parse_ts("1970-01-01")
        ) // timedelta(milliseconds=1)
    return json.dumps(fields | changes).encode()


def make_message(
    offset: int, payload: bytes | None, time: str | datetime = "25 12:00", partition=0
):
    """Build a topic message row."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": parse_ts(time) if isinstance(time, str) else time,
        "payload": payload,
    }


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of a dataset table. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from `rows` using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def add_file(folder: Path, table: str, rows: Iterable[dict]) -> str:
    """Append a Parquet file to a table in `folder` and return the table's location."""
    location = folder / f"{table}.parquet"
    location.mkdir(parents=True, exist_ok=True)
    part_number = len(list(location.iterdir()))
    pq.write_table(
        make_arrow_table(table, rows), location / f"part-{part_number:04d}.parquet"
    )
    return str(location)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given rows and return its path. Omitted tables are empty."""
    for table in TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in TABLES:
        location = Path(data_dir) / f"{table}.parquet"
        files = location / "*.parquet" if location.is_dir() else location
        connection.read_parquet(str(files)).create_view(table)
    return connection


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a dataset table without Spark."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_distinct_events(data_dir: str) -> dict[str, dict]:
    """Return the dataset's deduplicated log events, keyed by `create_time`."""
    return {row["create_time"]: row for row in read_table_rows(data_dir, "tracking")}


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan for `df`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, tolerating rounding error in floating-point sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as `sql` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result_df.collect(), expected.fetchall())


def _sort_key(row: tuple) -> list:
    exact = [value for value in row if not isinstance(value, float)]
    rounded = [
        round(value, 6) + 0.0 if isinstance(value, float) else None for value in row
    ]
    return [repr(exact), repr(rounded)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
