"""JSON serialization and parsing for the two message formats.

*Tracking messages* come from the polling producer. They have no event key and encode the time as
a string with second precision. *Connector messages* come from change data capture. They have the
key `create_time` and encode the time as epoch milliseconds.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    from_json,
    instr,
    length,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructField, StructType

from clickledger.functions import json_tokens
from clickledger.functions.times import (
    MILLISECOND,
    epoch_steps,
    from_epoch_steps,
    parse_iso_timestamp,
    parse_timestamp,
    format_timestamp,
)
from clickledger.schemas import (
    DOUBLE,
    ID_COLUMNS,
    INT,
    LONG,
    TEXT,
    TOPIC_SCHEMA,
    make_schema,
)

# The fields of a tracking message, in serialization order.
TRACKING_FIELDS = make_schema(
    created_at=TEXT,
    job_id=LONG,
    custom_track=TEXT,
    bid=DOUBLE,
    campaign_id=LONG,
    group_id=LONG,
    publisher_id=LONG,
)
CONNECTOR_FIELDS = make_schema(
    create_time=TEXT,
    created_at=LONG,
    custom_track=TEXT,
    bid=INT,
    **dict.fromkeys(ID_COLUMNS, LONG)
)

# Values of the `status` column.
OK = "ok"
BAD_JSON = "bad_json"
BAD_FIELD = "bad_field"
BAD_CREATED_AT = "bad_created_at"
NO_KEY = "no_key"

# Matches strings that `from_json` may have coerced from a non-string JSON value.
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.0-9eE]++)\z)'


def tracking_payload() -> Column:
    """Serialize a log row as a JSON tracking message."""
    return _to_json_payload(TRACKING_FIELDS, format_timestamp(col("created_at")))


def connector_payload() -> Column:
    """Serialize a log row as a JSON connector message."""
    return _to_json_payload(
        CONNECTOR_FIELDS, epoch_steps(col("created_at"), MILLISECOND)
    )


def payload_text() -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(col("payload").cast("string"))


def parse_tracking(messages: DataFrame) -> DataFrame:
    """Add event columns and a `status` to tracking messages. Malformed payloads never raise."""
    parsed = parse_objects(messages, TRACKING_FIELDS, tolerated={"created_at"})
    timestamped = _with_columns_no_pushdown(
        parsed, created_at=parse_timestamp(col("created_at"))
    )
    return _reject_nulls(timestamped, "created_at", BAD_CREATED_AT)


def parse_connector(messages: DataFrame) -> DataFrame:
    """Add event columns and a `status` to connector messages. Malformed payloads never raise."""
    parsed = parse_objects(messages, CONNECTOR_FIELDS)
    timestamped = parsed.withColumn(
        "created_at", from_epoch_steps(col("created_at"), MILLISECOND)
    )
    return _reject_nulls(timestamped, "create_time", NO_KEY)


def valid_events(parsed: DataFrame) -> DataFrame:
    """Return the events from valid messages, with their topic position."""
    return parsed.filter(col("status") == OK).drop("payload", "status")


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their topic position, raw payload and `status`."""
    return parsed.filter(col("status") != OK).select(*TOPIC_SCHEMA.names, "status")


def clear_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Keep the raw payload only for dead letters, so a parsed batch is cheap to cache."""
    return parsed.withColumn("payload", when(col("status") != OK, col("payload")))


def with_recovered_time(messages: DataFrame) -> DataFrame:
    """Reparse tracking dead letters, accepting epoch milliseconds and ISO 8601 timestamps.

    `time_form` holds the timestamp format that matched, or null if the message was not recovered.
    """
    tokens = json_tokens.parse_json_tokens(payload_text(), ["created_at"])
    parsed = _with_columns_no_pushdown(
        parse_tracking(messages.select(TOPIC_SCHEMA.names)),
        time_token=when(
            col("status") == BAD_CREATED_AT,
            json_tokens.member_token(tokens, "created_at"),
        ),
    )
    millis = json_tokens.cast_token(col("time_token"), LONG)
    from_millis = when(millis >= 0, from_epoch_steps(millis, MILLISECOND))
    from_iso = parse_iso_timestamp(json_tokens.cast_token(col("time_token"), TEXT))
    fmt = when(from_millis.isNotNull(), "epoch_millis").when(
        from_iso.isNotNull(), "iso_text"
    )
    recovered = {"created_at": coalesce(from_millis, from_iso), "time_form": fmt}
    return parsed.withColumns(recovered).drop("time_token")


def parse_objects(
    messages: DataFrame, schema: StructType, tolerated: Collection[str] = ()
) -> DataFrame:
    """Parse each JSON `payload` into the `schema` columns and a `status`, in batch or streaming.

    A field with the wrong JSON type is null and, unless `tolerated`, sets the status 'bad_field'.
    A payload that is not one complete UTF-8 JSON object yields all nulls and 'bad_json'.

    A typed `from_json` is the fast path for nearly every message. Only those where it may have
    been too lenient are reparsed by token, which is exact but three times slower.
    """
    text, typed, is_fast_path, tokens = map(
        col, ("_text", "_typed", "_settled", "_tokens")
    )
    typed_schema = StructType(
        [*schema, StructField(json_tokens.CORRUPT_RECORD_COLUMN, TEXT)]
    )
    fast_path_checks = [
        typed[json_tokens.CORRUPT_RECORD_COLUMN].isNull(),
        # There can be no trailing content if the only closing brace is the last character.
        text.startswith("{") & (instr(text, "}") == length(text)),
        *(
            ~coalesce(typed[field.name], lit("")).rlike(_NON_STRING_JSON_PATTERN)
            for field in schema
            if field.dataType == TEXT
        ),
    ]
    staged = (
        messages.withColumn("_text", payload_text())
        .withColumn(
            "_typed", from_json(text, typed_schema, json_tokens.STRICT_JSON_OPTIONS)
        )
        .withColumn("_settled", text.isNotNull() & reduce(and_, fast_path_checks))
        .withColumn(
            "_tokens",
            when(~is_fast_path, json_tokens.parse_json_tokens(text, schema.names)),
        )
    )
    values, type_mismatches = {}, []
    for field in schema:
        token = json_tokens.member_token(tokens, field.name)
        strict_value = json_tokens.cast_token(token, field.dataType)
        values[field.name] = when(is_fast_path, typed[field.name]).otherwise(
            strict_value
        )
        if field.name not in tolerated:
            type_mismatches.append(token.isNotNull() & strict_value.isNull())
    status = (
        when(is_fast_path, OK)
        .when(tokens.isNull(), BAD_JSON)
        .when(reduce(or_, type_mismatches), BAD_FIELD)
        .otherwise(OK)
    )
    parsed = _with_columns_no_pushdown(staged, **values, status=status)
    return parsed.select(*messages.columns, *schema.names, "status")


def _to_json_payload(schema: StructType, created_at: Column) -> Column:
    columns = [
        created_at.alias(name) if name == "created_at" else name
        for name in schema.names
    ]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but stop predicate pushdown from duplicating the parsing expressions.

    Catalyst pushes a filter through a projection, but not through a generator.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_computed", explode_outer(array(computed)))
        .withColumns({name: col("_computed")[name] for name in columns})
        .drop("_computed")
    )


def _reject_nulls(parsed: DataFrame, column: str, reason: str) -> DataFrame:
    is_rejected = (col("status") == OK) & col(column).isNull()
    return parsed.withColumn(
        "status", when(is_rejected, reason).otherwise(col("status"))
    )
