"""Parse JSON pricing plan configs into a typed catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    forall,
    lead,
    lit,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallymill.functions import json_values as js
from tallymill.functions.amounts import is_finite
from tallymill.functions.columns import with_columns_no_pushdown, make_struct
from tallymill.functions.prices import PER_REQUEST, PLAN_TYPES, SEAT_BASED, TIERED
from tallymill.functions.times import DAY, ceil_time
from tallymill.operators.skew import first_per_key
from tallymill.schemas import PLAN_KEY, SERIES_KEY

_TIER_SCHEMA = StructType().add("up_to", "double").add("unit_price_cents", "long")
_CONFIG_SCHEMA = (
    StructType()
    .add("type", "string")
    .add("unit_price_cents", "long")
    .add("seat_price_cents", "long")
    .add("tiers", ArrayType(_TIER_SCHEMA))
)


def parse_plans(plans: DataFrame) -> DataFrame:
    """Replace `config` with `plan_type`, `price_cents`, `tiers` and `error`.

    `error` is 'bad_config' if any known field has the wrong type, even one that the plan does
    not use, and 'unknown_type' if the plan type is missing or unsupported. The other three columns
    are then null. A missing price defaults to 0. Call this before joining, so each plan is parsed
    only once.
    """
    config = col("_config")
    plan_type = col("plan_type")
    has_finite_tiers = forall(config["tiers"], lambda tier: is_finite(tier["up_to"]))
    matches_schema = config.isNotNull() | js.starts_with_null(col("config"))
    is_valid = col("_sound") & config["type"].isin(PLAN_TYPES)
    validated = (
        plans.withColumn("_config", js.parse_strict(col("config"), _CONFIG_SCHEMA))
        .withColumn("_sound", matches_schema & coalesce(has_finite_tiers, lit(True)))
        .withColumn("plan_type", when(is_valid, config["type"]))
    )
    tiers = transform(
        config["tiers"],
        lambda tier: make_struct(
            up_to=tier["up_to"], price_cents=_price_or_zero(tier["unit_price_cents"])
        ),
    )
    return with_columns_no_pushdown(
        validated,
        plan_type=plan_type,
        price_cents=when(
            plan_type == PER_REQUEST, _price_or_zero(config["unit_price_cents"])
        )
        .when(plan_type == SEAT_BASED, _price_or_zero(config["seat_price_cents"]))
        .when(plan_type == TIERED, 0),
        tiers=when(plan_type == TIERED, coalesce(tiers, array())),
        error=when(~col("_sound"), "bad_config").when(
            plan_type.isNull(), "unknown_type"
        ),
    ).drop("config", "_config", "_sound")


def _price_or_zero(cents: Column) -> Column:
    return coalesce(cents, lit(0))


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Explode the catalog to one row per tier. A plan without tiers gets one with `tier_no` 0."""
    return catalog.select("*", posexplode_outer("tiers").alias("place", "tier")).select(
        *PLAN_KEY,
        coalesce(col("place") + 1, lit(0)).alias("tier_no"),
        "plan_type",
        "tier.up_to",
        coalesce("tier.price_cents", "price_cents").alias("price_cents"),
        "error",
    )


def compute_plan_validity(plans: DataFrame) -> DataFrame:
    """Return the plan versions in effect at any midnight, valid from `term_start` to `term_end`.

    Each day uses the latest version effective at its start, so a version that takes effect during
    a day applies from the next one. The last version has a null `term_end`. Versions are
    deduplicated to at most one per day, however often a plan was edited.
    """
    versions = plans.withColumn("term_start", ceil_time("effective_at", DAY))
    latest_per_day = first_per_key(
        versions, [*SERIES_KEY, "term_start"], [desc("effective_at")]
    )
    window_spec = Window.partitionBy(*SERIES_KEY).orderBy("term_start")
    return latest_per_day.withColumn("term_end", lead("term_start").over(window_spec))
