"""The data model: table schemas, shared column groups and input schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"

# Maps each funnel event type ("track") to the fact column that counts it.
TRACK_COUNTS = {
    CLICK: "clicks",
    CONVERSION: "conversion",
    QUALIFIED: "qualified_application",
    UNQUALIFIED: "disqualified_application",
}
TRACKS = tuple(TRACK_COUNTS)

# Values of the fact column `sources`, which identifies the source system of a load.
BATCH_SOURCE = "Cassandra"
STREAM_SOURCE = "Kafka"

# An ad is one job shown on one publisher.
AD_KEY = ("job_id", "publisher_id")
ID_COLUMNS = (*AD_KEY, "campaign_id", "group_id")
FACT_KEY = ("dates", "hours", *ID_COLUMNS)
MEASURES = ("spend_hour", *TRACK_COUNTS.values())
EVENT_KEY = ("create_time",)
EVENT_VALUE_COLUMNS = ("created_at", "custom_track", "bid", *ID_COLUMNS)
POSITION_COLUMNS = ("msg_partition", "msg_offset")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


EVENTS_SCHEMA = make_schema(
    create_time=TEXT,
    created_at=TIME,
    custom_track=TEXT,
    bid=INT,
    **dict.fromkeys(ID_COLUMNS, LONG),
)
# Events plus the source's write timestamp, needed only by jobs that depend on arrival order.
LOG_SCHEMA = StructType([*EVENTS_SCHEMA, StructField("written_at", TIME)])
TOPIC_SCHEMA = make_schema(
    msg_partition=LONG, msg_offset=LONG, msg_time=TIME, payload=BinaryType()
)
FACTS_SCHEMA = make_schema(
    dates=DATE,
    hours=INT,
    **dict.fromkeys(ID_COLUMNS, LONG),
    bid_set=DOUBLE,
    spend_hour=DOUBLE,
    **dict.fromkeys(TRACK_COUNTS.values(), LONG),
    company_id=LONG,
    updated_at=TIME,
    sources=TEXT,
)
JOBS_SCHEMA = make_schema(id=LONG, company_id=LONG, group_id=LONG, campaign_id=LONG)
PUBLISHERS_SCHEMA = make_schema(id=LONG, publisher_name=TEXT)
PROFILES_SCHEMA = make_schema(
    publisher_id=LONG,
    profile_name=TEXT,
    bid_low=INT,
    bid_high=INT,
    quality=TEXT,
    traffic=TEXT,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the `schema` columns from `df`, or raise `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(schema.names)
