"""Test skew-safe aggregates against their built-in Spark equivalents."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tillhouse.operators.calendar import aggregate_trailing_days
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.operators.running import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_aggregates_match_builtin_window(spark, groups):
    rng = Random(1)
    teams = ["hot"] * 5 + [None] * 2 + ["a", "b"]
    values = [None, *range(-5, 50)]
    rows = [
        (rng.choice(teams), position, rng.choice(values)) for position in range(300)
    ]
    rows = make_df(spark, "team string, place int, value long", rows)
    value = F.col("value")
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        with_running_aggregates(
            rows,
            groups,
            ["place"],
            total=sum_preceding(value),
            record=max_preceding(value),
        ),
        rows.select(
            "*",
            F.zeroifnull(F.sum(value).over(preceding_window)),
            F.max(value).over(preceding_window),
        ),
    )


def test_subtotals_match_builtin_cube(spark):
    rng, dimensions = Random(2), ("a", "b", "c")
    pools = [[None, 1, 2]] * 3 + [[None, *range(40)], [0, 0, 0, 1, 2, 3], [None, 1, 10]]
    rows = [tuple(map(rng.choice, pools)) for _ in range(200)]
    rows = make_df(spark, "a int, b int, c int, sale int, buyer int, amount long", rows)
    expected_df = rows.cube(*dimensions).agg(
        F.grouping_id(),
        F.sum("amount"),
        F.count_distinct("sale"),
        F.count_distinct("buyer"),
    )
    cube_df = cube_with_distinct_counts(
        rows, dimensions, {"sales": "sale", "buyers": "buyer"}, "amount"
    )
    assert_rows_equal(
        cube_df.select(*dimensions, "rolled_up", "amount", "sales", "buyers"),
        expected_df,
    )


def test_trailing_window_fills_date_gaps_and_stops_at_last_date(spark):
    days = [date(2024, 2, 27), date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    daily_df = make_df(spark, "day date, sold long", [(days[0], 1), (days[3], 10)])
    totals_df = aggregate_trailing_days(daily_df, "day", 1, F.sum("sold"))
    assert_rows_equal(totals_df, zip(days, [1, 1, None, 10]))
