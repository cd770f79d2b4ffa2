"""Ingest quality reports on invalid payloads, excessive retries and reused event ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tallymill.functions.amounts import QUANTITY_TOTAL_TYPE, to_decimal_quantity
from tallymill.functions.times import utc_date
from tallymill.operators.decoding import (
    REQUIRED_FIELDS,
    decode_events,
    default_event_fields,
)
from tallymill.operators.retries import accept_new_events, id_hash
from tallymill.operators.windows import filter_meterable
from tallymill.schemas import EVENT_KEY
from tallymill.scratch import materialize


def count_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per tenant and ingest date, grouping null tenant ids under ''."""
    outcome = col("outcome")
    counts = outcomes.groupBy(
        coalesce("tenant_id", lit("")).alias("tenant_id"),
        utc_date("ingested_at").alias("ingest_date"),
    ).agg(
        count("*").alias("submitted"),
        count_if(outcome == "accepted").alias("accepted"),
        count_if(outcome == "duplicate").alias("duplicates"),
        count_if(outcome == "missing_field").alias("missing_field"),
        count_if(outcome == "invalid_body").alias("invalid_body"),
    )
    return counts.withColumn("accepted_share", col("accepted") / col("submitted"))


def find_submissions_with_defaults(submissions: DataFrame) -> DataFrame:
    """Return accepted submissions missing a quantity or event time, with defaults applied."""
    flags = {
        "quantity_defaulted": isnull("quantity"),
        "time_defaulted": isnull("occurred_at"),
    }
    flagged = (
        decode_events(submissions, "body")
        .withColumns(flags)
        .dropna(subset=REQUIRED_FIELDS)
    )
    columns = ["seq", *EVENT_KEY, "quantity", "occurred_at", *flags]
    valid = default_event_fields(flagged, "ingested_at").select(*columns, "ingested_at")
    accepted = accept_new_events(materialize(valid), earlier_claims=None)
    return accepted.where("quantity_defaulted OR time_defaulted").select(*columns)


def count_retries_per_event(outcomes: DataFrame) -> DataFrame:
    """Return the retry count and last submission time for each accepted event."""
    return (
        outcomes.where(isnotnull("accepted_seq"))
        .groupBy(col("accepted_seq").alias("seq"), *EVENT_KEY)
        .agg(
            F.min("ingested_at").alias("accepted_at"),
            (count("*") - 1).alias("retries"),
            F.max("ingested_at").alias("last_sent_at"),
        )
    )


def find_retry_conflicts(outcomes: DataFrame) -> DataFrame:
    """Find dropped retries whose payload differs from the accepted event, indicating lost usage."""
    payload = struct("event_type", "quantity", "resource_id")
    originals = outcomes.where(col("outcome") == "accepted").select(
        col("seq").alias("accepted_seq"), payload.alias("original")
    )
    retries = outcomes.where(col("outcome") == "duplicate")
    comparison = retries.join(originals, "accepted_seq").select(
        "seq",
        "accepted_seq",
        *EVENT_KEY,
        (col("event_type") != col("original.event_type")).alias("type_differs"),
        (col("quantity") != col("original.quantity")).alias("quantity_differs"),
        (~equal_null("resource_id", "original.resource_id")).alias("resource_differs"),
        "quantity",
        col("original.quantity").alias("accepted_quantity"),
    )
    return comparison.where("type_differs OR quantity_differs OR resource_differs")


def find_duplicate_events(logged_events: DataFrame) -> DataFrame:
    """Find event ids logged more than once and the extra usage beyond their first record."""
    duplicates = (
        filter_meterable(logged_events)
        .groupBy(id_hash(), *EVENT_KEY)
        .agg(
            count("*").alias("times_logged"),
            F.min(struct("logged_at", "seq", "quantity")).alias("first"),
            F.max("logged_at").alias("last_logged_at"),
            F.sum(to_decimal_quantity("quantity"))
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("total"),
        )
        .where("times_logged > 1")
    )
    return duplicates.select(
        *EVENT_KEY,
        "times_logged",
        col("first.seq").alias("first_seq"),
        col("first.logged_at").alias("first_logged_at"),
        "last_logged_at",
        (col("total") - to_decimal_quantity("first.quantity"))
        .cast("double")
        .alias("extra_quantity"),
    )
