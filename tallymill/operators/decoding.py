"""Convert between event JSON and typed columns, for both batch and streaming DataFrames."""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    exists,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_values,
    nullif,
    size,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from tallymill.functions import json_values as js
from tallymill.functions.amounts import is_finite, is_summable
from tallymill.functions.columns import with_columns_no_pushdown, make_struct
from tallymill.functions.times import (
    instant,
    parse_rfc3339,
    format_rfc3339,
    add_duration,
    utc,
)

# Sentinel that clients send for an unset time field; treated as a missing timestamp.
UNSET_TIME = utc(1, 1, 1)

# Maps the event's string columns to their JSON keys.
TEXT_FIELDS = {
    "tenant_id": "tenant_id",
    "event_id": "event_id",
    "event_type": "type",
    "resource_id": "resource_id",
}
REQUIRED_FIELDS = ["event_id", "tenant_id", "event_type"]
USAGE_COLUMNS = [
    "tenant_id",
    "event_id",
    "event_type",
    "quantity",
    "resource_id",
    "occurred_at",
]

_TAGS_TYPE = MapType(StringType(), StringType())
_EVENT_SCHEMA = StructType(
    [
        *[
            StructField(key, StringType())
            for key in [*TEXT_FIELDS.values(), "timestamp"]
        ],
        StructField("quantity", DoubleType()),
        StructField("metadata", _TAGS_TYPE),
    ]
)
_FIELD_VALIDATORS = {
    "quantity": is_finite,
    "timestamp": lambda text: parse_rfc3339(text).isNotNull(),
}


def decode_events(df: DataFrame, text: str) -> DataFrame:
    """Parse the JSON in column `text` and add `decoded`, the usage columns and `metadata`.

    Decoding succeeds if the first JSON value is null, or an object whose known fields all have the
    right type. Otherwise every added column except `decoded` is null. Missing fields and empty
    strings also become null. Field names are case-insensitive. Duplicate fields keep the last
    non-null value, except that `metadata` objects are merged and a null clears them.
    """
    event = col("_event")
    parsed = df.withColumn("_event", _parse_event(text))
    timestamped = parsed.withColumn("_time", parse_rfc3339(event["timestamp"]))
    is_valid = (
        (event.isNotNull() | js.starts_with_null(col(text)))
        & (is_finite(event["quantity"]) | event["quantity"].isNull())
        & (isnotnull("_time") | event["timestamp"].isNull())
    )

    fields = {name: _null_if(event[key], lit("")) for name, key in TEXT_FIELDS.items()}
    fields["quantity"] = event["quantity"]
    fields["occurred_at"] = _null_if(col("_time"), instant(UNSET_TIME))
    fields["metadata"] = _normalize_tags(event["metadata"])
    return with_columns_no_pushdown(
        timestamped.withColumn("decoded", is_valid),
        decoded="decoded",
        **{name: when(col("decoded"), value) for name, value in fields.items()},
    ).drop("_event", "_time")


@cache
def _parse_event(text: str) -> Column:
    """Build the parse expression. Cached, as building it is slower than parsing a small batch."""
    return js.parse_case_insensitive(col(text), _EVENT_SCHEMA, _FIELD_VALIDATORS)


def _null_if(value: Column, sentinel: Column) -> Column:
    return when(value != sentinel, value)


def _normalize_tags(metadata: Column) -> Column:
    """Deduplicate tag keys, replacing a null map with an empty one and null values with ''."""
    tags = js.deduplicate_map_keys(metadata)
    filled = transform_values(tags, lambda _, value: coalesce(value, lit("")))
    return (
        when(metadata.isNull(), empty_tags())
        .when(exists(map_values(metadata), lambda value: value.isNull()), filled)
        .otherwise(tags)
    )


def empty_tags() -> Column:
    return create_map().cast(_TAGS_TYPE)


def default_event_fields(
    events: DataFrame, ingest_time_col: str | None = None
) -> DataFrame:
    """Default decoded events' `quantity` to 0 and `occurred_at` to `ingest_time_col`, if given."""
    defaults = {"quantity": lit(0.0)}
    if ingest_time_col:
        defaults["occurred_at"] = col(ingest_time_col)
    is_decoded = col("decoded")
    return events.withColumns(
        {
            name: coalesce(name, when(is_decoded, value))
            for name, value in defaults.items()
        }
    )


def encode_event() -> Column:
    """Serialize an event to JSON for `decode_events`, omitting an empty resource ID or metadata."""
    event = make_struct(
        event_id="event_id",
        tenant_id="tenant_id",
        type="event_type",
        quantity="quantity",
        resource_id=nullif("resource_id", lit("")),
        timestamp=format_rfc3339("occurred_at"),
        metadata=when(size("metadata") > 0, col("metadata")),
    )
    return to_json(event, {"ignoreNullFields": "true"})


def _rejection_reason() -> Column:
    """Build the base CASE expression for a row's rejection reason, for callers to extend."""
    has_missing_field = greatest(*[col(name).isNull() for name in REQUIRED_FIELDS])
    return when(~col("decoded"), "invalid_body").when(
        has_missing_field, "missing_field"
    )


def decode_submissions(
    submissions: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Decode request bodies, default event time to ingestion time, and add `reason`.

    `reason` is null for a valid event, otherwise 'invalid_body', 'missing_field' or
    'future_timestamp'. Values are not trimmed, and neither quantities nor tenants are validated.

    A single far-future event makes all subsequent events late. `max_clock_lead` guards against
    this by limiting how far event time may be ahead of ingestion time.
    """
    events = default_event_fields(decode_events(submissions, "body"), "ingested_at")
    return _with_rejection_reason(
        events,
        _rejection_reason().when(_is_future_event(max_clock_lead), "future_timestamp"),
        "body",
    )


def _with_rejection_reason(events: DataFrame, reason: Column, text: str) -> DataFrame:
    """Add `reason`. Keep the raw payload only for rejected rows, as it dominates the row size."""
    validated = events.withColumn("reason", reason)
    return validated.withColumn(text, when(isnotnull("reason"), col(text)))


def _is_future_event(max_clock_lead: timedelta | None) -> Column:
    if max_clock_lead is None:
        return lit(False)
    return col("occurred_at") > add_duration("ingested_at", max_clock_lead)


def list_rule_violations(max_clock_lead: timedelta | None = None) -> Column:
    """Return an array of all rules that a `decode_submissions` row violates, not just the first."""
    rules = [
        when(isnull(name), f"missing_{TEXT_FIELDS[name]}") for name in REQUIRED_FIELDS
    ]
    rules.append(when(_is_future_event(max_clock_lead), "future_timestamp"))
    violations = array_compact(array(*rules))
    return when(col("decoded"), violations).otherwise(array(lit("invalid_body")))


def decode_log(
    records: DataFrame, for_metering: bool = False, is_storable: Column | None = None
) -> DataFrame:
    """Decode the committed log records and add `reason`, which is null for a valid event.

    Other producers share the log, so bad records are expected and never fail a job. A missing
    timestamp gets no default here. `for_metering` also rejects quantities too large to sum, and
    `is_storable` rejects events whose key the target table cannot store.
    """
    reason = _rejection_reason().when(isnull("occurred_at"), "missing_timestamp")
    if for_metering:
        reason = reason.when(~is_summable("quantity"), "absurd_quantity")
    if is_storable is not None:
        reason = reason.when(~is_storable, "unstorable_key")
    events = default_event_fields(
        decode_events(records.where("committed"), "record_value")
    )
    return _with_rejection_reason(events, reason, "record_value")


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection `reason`."""
    return df.where(isnull("reason")).drop("reason")


def set_aside(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return df.where(isnotnull("reason"))
