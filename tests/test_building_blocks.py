"""Check time and amount functions, prefix scans and connected components against plain Python."""

import random
from decimal import Decimal
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallymill.functions import amounts, times
from tallymill.functions.times import DAY, Period, utc
from tallymill.operators import ordered
from tallymill.operators.components import connected_components
from tests.support import at, make_dataframe, collect_sorted_rows


def test_time_functions_use_utc_regardless_of_session_time_zone(strained_spark):
    iso_strings = [
        "1969-12-31T23:59:59.999999",
        "2023-09-30T15:30",
        "2024-02-29T23:59",
        "2024-03-01",
    ]
    timestamps = [at(text) for text in iso_strings]
    result_df = make_dataframe(
        strained_spark, "t timestamp", [(ts,) for ts in timestamps]
    ).select(
        times.add_duration("t", DAY),
        times.utc_date("t"),
        times.utc_hour("t"),
        times.month_start("t"),
    )
    assert collect_sorted_rows(result_df) == [
        (ts + DAY, ts.date(), ts.hour, utc(ts.year, ts.month)) for ts in timestamps
    ]


def test_period_boundaries():
    assert Period.month(2023, 12) == Period(utc(2023, 12), utc(2024, 1))
    assert Period.month_to_date(at("2024-02-01T01:00+02:00")).start == utc(2024, 1)
    assert Period(utc(2024, 1, 31, 5), utc(2024, 2, 2)).whole_days().start == utc(
        2024, 1, 31
    )
    assert Period(utc(2024, 1, 31), utc(2024, 3)).month_starts() == [
        utc(2024, 1),
        utc(2024, 2),
    ]
    assert times.month_before(utc(2024, 3, 31)) == utc(2024, 3)
    with pytest.raises(ValueError, match="before its start"):
        Period(utc(2024, 2), utc(2024, 1))


def test_quantity_sums_are_exact(spark):
    cases = {
        "tenths": ([0.1] * 10, 1.0),
        "halves": ([5e-10, 5e-10, 4e-10], 2e-9),
        "cancel": ([9e18, 1e-9, -9e18], 1e-9),
        "absurd": ([1e19, float("nan"), float("inf")], 0.0),
    }
    rows = [
        (name, quantity)
        for name, (quantities, _) in cases.items()
        for quantity in quantities
    ]
    sums_df = (
        make_dataframe(spark, "name string, q double", rows)
        .groupBy("name")
        .agg(amounts.exact_sum("q"))
    )
    assert dict(collect_sorted_rows(sums_df)) == {
        name: total for name, (_, total) in cases.items()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_cents_raises_only_when_final_total_overflows_int64(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    max_int64 = 2**63 - 1
    cents_df = make_dataframe(
        session, "cents bigint", [(max_int64,), (max_int64,), (-max_int64,)]
    )
    assert cents_df.agg(amounts.sum_cents("cents")).first()[0] == max_int64
    with pytest.raises(PySparkException, match="64 bits"):
        cents_df.where("cents > 0").agg(amounts.sum_cents("cents")).collect()


@pytest.mark.parametrize("group", [[], ["name"]])
def test_partitioned_prefix_scan_matches_sequential_scan(strained_spark, group):
    rng = random.Random(0)
    skewed_keys = ["hot"] * 20 + ["a", "b", "y", "z"]
    rows = [
        (rng.choice(skewed_keys), n, rng.randint(-99, 99))
        for n in rng.sample(range(999), 300)
    ]
    result_df = ordered.prefix_scan(
        make_dataframe(strained_spark, "name string, n bigint, v bigint", rows),
        group,
        ["n"],
        place=ordered.position(),
        so_far=ordered.running_sum(amounts.to_decimal_quantity(col("v") / 1e9)),
        total=ordered.group_sum("v"),
        highest=ordered.preceding_max("v"),
    )

    def group_key(row):
        return row[: len(group)]

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (group_key(row), row[1])), group_key
    ):
        group_rows = list(group_rows)
        values = [row[2] for row in group_rows]
        for index, (row, running_sum) in enumerate(
            zip(group_rows, accumulate(values), strict=True)
        ):
            preceding_max = max(values[:index], default=None)
            expected.append(
                (
                    *row,
                    index + 1,
                    Decimal(running_sum) / 10**9,
                    sum(values),
                    preceding_max,
                )
            )
    assert collect_sorted_rows(result_df) == sorted(expected)
    max_partition_size = (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < 0.4 * len(rows)


@pytest.mark.parametrize(
    "used, first", [([], 1), ([-5, 7], 8), ([3, 2**63 - 1], 2**44 + 1)]
)
def test_new_ids_do_not_collide_with_existing_ids(spark, used, first):
    existing_df = make_dataframe(spark, "id bigint", [(used_id,) for used_id in used])
    new_df = make_dataframe(spark, "name string", [("b",), ("a",)])
    result_df, ids = ordered.assign_unused_ids(new_df, existing_df, ["name"])
    assert collect_sorted_rows(result_df) == [
        ("a", first),
        ("b", first + 1),
    ] and ids == range(first, first + 2)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    star = [(50, leaf) for leaf in range(10, 50)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    expected = [(n, 1) for n in (2, 3)] + [(n, 10) for n in range(11, 51)]
    expected += [(n, 100) for n in range(101, 300)]
    assert (
        collect_sorted_rows(
            connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
        )
        == expected
    )
