"""Test the shared operators against native window functions and hand-written cases."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from pledgebook.operators import ordered
from pledgebook.operators.compare import (
    compare_sequences,
    find_row_differences,
    have_same_rows,
)
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.ordered import SLICE, GroupOrder, Reach
from pledgebook.operators.quotes import (
    get_recent_quotes,
    forward_fill_quotes,
    with_quote,
)
from pledgebook.sources.books import read_table
from pledgebook.sources.catalogue import FX_RATES
from tests.comparing import assert_same_rows, collect_by_key, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

WINDOW_FRAMES = {
    Reach.BEFORE: (Window.unboundedPreceding, -1),
    Reach.THROUGH: (Window.unboundedPreceding, 0),
    Reach.FROM: (0, Window.unboundedFollowing),
    Reach.AFTER: (1, Window.unboundedFollowing),
}


@pytest.fixture
def skewed(spark):
    """Return data with a null group key in two thirds of the rows and long runs of null values."""
    return spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 50, NULL) AS team",
        "id * 7919 % 900 AS turn",
        "if(turn BETWEEN 200 AND 700, NULL, id % 11 - 5) AS points",
    )


@pytest.mark.parametrize("group", [["team"], []], ids=["groups", "one group"])
def test_scans_match_native_window_functions(skewed, group):
    aggregates = {
        ordered.running_sum: F.sum,
        ordered.running_min: F.min,
        ordered.running_max: F.max,
    }
    scans, window_exprs = {}, {}
    for running_fn, agg_fn in aggregates.items():
        for frame, bounds in WINDOW_FRAMES.items():
            name = f"{running_fn.__name__}_{frame.name}"
            scans[name] = running_fn(col("points"), frame)
            window = Window.partitionBy(*group).orderBy("turn").rowsBetween(*bounds)
            window_exprs[name] = agg_fn("points").over(window)
    order = GroupOrder(group, ["turn"])
    sliced_df = order.slice(skewed)
    assert SLICE in sliced_df.columns
    assert_same_rows(
        order.scan(sliced_df, **scans).drop(SLICE), skewed.withColumns(window_exprs)
    )
    assert_same_rows(order.scan(skewed, **scans), skewed.withColumns(window_exprs))


def test_skewed_group_is_split_into_balanced_slices(skewed):
    slice_counts = (
        GroupOrder(["team"], ["turn"]).slice(skewed).groupBy(SLICE).count().collect()
    )
    assert len(slice_counts) == 4
    assert max(row["count"] for row in slice_counts) < 300


def test_lookup_join_matches_null_keys(spark):
    df = spark.sql("VALUES (1), (NULL), (2) AS t(key)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS t(key, name)")
    assert collect_sorted_rows(skewed_lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_rows_compare_as_multisets(spark):
    df = spark.sql("VALUES (1, NULL), (1, NULL), (2, 'b') AS t(id, text)")
    assert have_same_rows(df, df.orderBy(desc("id")))
    assert not have_same_rows(df, df.distinct())
    assert not have_same_rows(df, df.withColumn("id", col("id").cast("long")))
    assert collect_sorted_rows(find_row_differences(df, df.distinct())) == [
        (1, None, 2, 1)
    ]


def test_sequences_compare_by_position(spark):
    def make_sequence_df(words):
        rows = [
            (case, n, c) for case, word in words.items() for n, c in enumerate(word)
        ]
        return spark.createDataFrame(rows, "case string, n int, letter string")

    left_df = make_sequence_df(
        {"equal": "abc", "swapped": "abcd", "longer": "abb", "alone": "a"}
    )
    right_df = make_sequence_df({"equal": "abc", "swapped": "abdc", "longer": "ab"})
    comparison_df = compare_sequences(
        left_df, right_df.withColumn("n", col("n") * 10), ["case"], "n"
    )
    assert collect_sorted_rows(comparison_df) == [
        ("alone", 1, 0, False, 1),
        ("equal", 3, 3, True, None),
        ("longer", 3, 2, False, 3),
        ("swapped", 4, 4, True, 3),
    ]


def test_quotes_forward_fill_across_gaps_and_year_boundaries(spark, folder_of):
    quotes = [
        {"rate_date": "2020-12-30", "mxn_per_usd": 21.0, "published_at": None},
        {"rate_date": "2020-12-30", "mxn_per_usd": 19.0, "published_at": "2020-12-31"},
        {"rate_date": "2021-01-02", "mxn_per_usd": 0.0},
        {"rate_date": "2023-01-01", "mxn_per_usd": 18.0},
    ]
    fx_rates_df = read_table(spark, folder_of(quotes=quotes), FX_RATES)
    dates = [date(2020, 12, 29), date(2021, 1, 6), date(2021, 1, 7)]
    dates += [date(2022, 12, 31), date(2023, 1, 1)]
    dates_df = spark.range(1).select(explode(lit(dates)).alias("paid"))

    def collect_rates(calendar_df):
        return list(
            collect_by_key(
                with_quote(dates_df, "paid", calendar_df), "paid", "market_rate"
            ).values()
        )

    assert collect_rates(get_recent_quotes(fx_rates_df, 7)) == [
        None,
        19.0,
        None,
        None,
        18.0,
    ]
    assert collect_rates(forward_fill_quotes(fx_rates_df, dates[-1])) == [
        None,
        19.0,
        19.0,
        19.0,
        18.0,
    ]
