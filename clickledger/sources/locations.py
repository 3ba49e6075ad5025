"""Batch and streaming I/O for all supported locations, with schema validation on read.

A location is one of:

    /any/hadoop/path                       Parquet file or directory, or a `VersionedTable`
    jdbc:mysql://host/database#table       relational table
    cassandra://keyspace/table             wide-column table (needs the Cassandra connector)
    kafka://host:port,host:port/topic      message topic (needs Spark's Kafka package)

Cassandra and Kafka locations accept additional connector options as a query string.
"""

from collections.abc import Callable
from functools import partial
from hashlib import sha256
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, isnull, lit, timestamp_millis
from pyspark.sql.types import StructType

from clickledger.functions.times import as_utc
from clickledger.schemas import enforce_schema
from clickledger.session import materialized
from clickledger.sources.database import DatabaseTable, is_database
from clickledger.sources.files import Folder, escape_glob, modification_times
from clickledger.sources.merged import MergedTable
from clickledger.sources.versioned import REWRITTEN, VersionedTable

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Process large backlogs in micro-batches of about this size to limit reprocessing on restart.
BACKLOG_BATCH_BYTES = 64 * 1024**3
BACKLOG_BATCH_MESSAGES = 2_000_000_000

# (source, target) type pairs accepted from external stores because the cast is lossless.
_LOSSLESS_CASTS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
}


def is_kafka(location: str) -> bool:
    """Return whether `location` refers to a Kafka topic."""
    return location.startswith("kafka://")


def is_cassandra(location: str) -> bool:
    """Return whether `location` refers to a Cassandra table."""
    return location.startswith("cassandra://")


def kafka_options(location: str, topic_option: str) -> dict[str, str]:
    """Build Kafka options. `topic_option` is "subscribe" for readers and "topic" for writers."""
    url = urlsplit(location)
    options = {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.strip("/")}
    return options | dict(parse_qsl(url.query))


def cassandra_options(location: str) -> dict[str, str]:
    """Build Cassandra options. Hosts come from `spark.cassandra.connection.host`."""
    url = urlsplit(location)
    return {"keyspace": url.netloc, "table": url.path.strip("/")} | dict(
        parse_qsl(url.query)
    )


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from `location`, raising `SchemaError` on a schema mismatch."""
    if is_database(location):
        table = DatabaseTable(spark, location)
        return enforce_schema(_coerce_types(table.read(), schema), schema, table.name)
    if is_cassandra(location):
        df = spark.read.load(format=CASSANDRA_FORMAT, **cassandra_options(location))
        return enforce_schema(
            _coerce_types(df, schema), schema, location.partition("?")[0]
        )
    if is_kafka(location):
        return _as_messages(
            spark.read.load(format="kafka", **kafka_options(location, "subscribe"))
        )
    table = MergedTable(spark, location)
    df = table.read() if table.exists else spark.read.parquet(escape_glob(location))
    return enforce_schema(df, schema, location)


def make_table_reader(
    spark: SparkSession, location: str, schema: StructType
) -> Callable[[], DataFrame]:
    """Return a function that reloads the table on each call.

    For plain Parquet, the schema is validated only once, up front, since that triggers a Spark job.
    """
    read = partial(read_table, spark, location, schema)
    if not read().inputFiles() or VersionedTable(spark, location).exists:
        return read
    return lambda: spark.read.schema(schema).parquet(escape_glob(location))


def read_new_files(
    spark: SparkSession, location: str, schema: StructType, checkpoint: dict | None
) -> tuple[DataFrame, dict | None]:
    """Read the files added since `checkpoint` and return their rows with the next checkpoint.

    A checkpoint holds the latest modification time and a digest of the file listing up to that
    time. If a file at or before that time is added or removed, the whole table is read so that no
    rows are missed. Tables that are not read directly from files are always read in full.
    """
    df = read_table(spark, location, schema)
    try:
        modified_at = df.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return df, None
    file_mtimes = sorted(modification_times(spark, df.inputFiles()).items())

    def build_checkpoint(cutoff_ms: int) -> dict:
        listing = repr([entry for entry in file_mtimes if entry[1] <= cutoff_ms])
        return {"time": cutoff_ms, "digest": sha256(listing.encode()).hexdigest()}

    if checkpoint and checkpoint == build_checkpoint(checkpoint["time"]):
        df = df.filter(modified_at > timestamp_millis(lit(checkpoint["time"])))
    return df, build_checkpoint(max((mtime for _, mtime in file_mtimes), default=0))


def read_snapshot(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table snapshot, so every action sees the same rows despite concurrent writes.

    File-based DataFrames already have a fixed file list. Other sources are copied to scratch storage.
    """
    df = read_table(spark, location, schema)
    is_external = is_database(location) or is_cassandra(location) or is_kafka(location)
    return materialized(df, "snapshot") if is_external else df


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic or an append-only Parquet table from the beginning.

    `batch_size` limits each micro-batch, in messages for Kafka and in files otherwise. Merged,
    overwritten or compacted tables are rejected, even mid-stream, to avoid double-counting rows.
    """
    if is_kafka(location):
        options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(batch_size or BACKLOG_BATCH_MESSAGES),
            **kafka_options(location, "subscribe"),
        }
        return _as_messages(spark.readStream.load(format="kafka", **options))
    try:
        read_table(spark, location, schema)
    except AnalysisException as error:
        # An empty directory has no schema to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    error_message = f"{location} has been rewritten and cannot be read as a stream"
    table = MergedTable(spark, location)
    if table.was_rewritten or table.rule:
        raise ValueError(error_message)
    pattern = escape_glob(location)
    if Folder(spark, location).is_file():
        # The file source only accepts directories and globs, so wrap the file name in glob braces.
        parent, slash, name = pattern.rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(StructType([*schema]).add(REWRITTEN, "boolean"))
    if batch_size:
        reader = reader.option("maxFilesPerTrigger", batch_size)
    else:
        reader = reader.option("maxBytesPerTrigger", BACKLOG_BATCH_BYTES)
    assert_not_rewritten = assert_true(isnull(REWRITTEN), error_message).isNull()
    return (
        reader.parquet(pattern, recursiveFileLookup=True)
        .filter(assert_not_rewritten)
        .drop(REWRITTEN)
    )


def append_rows(df: DataFrame, location: str) -> None:
    """Append `df` to a Parquet, JDBC or Cassandra table."""
    if is_cassandra(location):
        df.write.save(
            format=CASSANDRA_FORMAT, mode="append", **cassandra_options(location)
        )
    else:
        table_cls = DatabaseTable if is_database(location) else VersionedTable
        table_cls(df.sparkSession, location).append(df)


def _coerce_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Widen numeric types and convert zoned timestamps to UTC for data from external stores."""
    source_types = dict(df.dtypes)
    casts = {}
    for field in schema:
        type_pair = (source_types.get(field.name), field.dataType.simpleString())
        if type_pair in _LOSSLESS_CASTS:
            casts[field.name] = col(field.name).cast(field.dataType)
        elif type_pair == ("timestamp", "timestamp_ntz"):
            casts[field.name] = as_utc(col(field.name))
    return df.withColumns(casts)


def _as_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        col("partition").cast("long").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        as_utc(col("timestamp")).alias("msg_time"),
        col("value").alias("payload"),
    )
