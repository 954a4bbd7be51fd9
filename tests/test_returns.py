"""Test the IRR solver against bisection on cash flows with extreme amounts and dates."""

import math
from random import Random

from pyspark.sql.functions import col
from pytest import approx

from pledgebook.functions.returns import (
    FACTOR_RANGE,
    annual_factor,
    collect_dated_flows,
)
from tests.comparing import collect_by_key


def compute_log_present_value(flows: dict[int, float], rate: float) -> float:
    log_pvs = [math.log(amount) - rate * days / 365 for days, amount in flows.items()]
    return max(log_pvs) + math.log(
        math.fsum(math.exp(log_pv - max(log_pvs)) for log_pv in log_pvs)
    )


def solve_irr_by_bisection(flows: dict[int, float], outlay: float) -> float | None:
    low, high = map(math.log, FACTOR_RANGE)
    if (
        not compute_log_present_value(flows, high)
        <= math.log(outlay)
        <= compute_log_present_value(flows, low)
    ):
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_log_present_value(flows, mid) > math.log(outlay)
            else (low, mid)
        )
    return math.exp(low)


def test_irr_solver_matches_bisection(spark):
    rng = Random(4)
    rows, expected = [], {}
    for case in range(3000):
        day_offsets = {
            int(10 ** rng.uniform(0, 6.4)) for _ in range(rng.choice((1, 2, 3, 30)))
        }
        flows = {offset: 10 ** rng.uniform(-2, 15) for offset in day_offsets}
        outlay = sum(flows.values()) * 10 ** rng.gauss(0, rng.choice((0.001, 0.3, 5)))
        expected[case] = solve_irr_by_bisection(flows, outlay)
        rows += [(case, outlay, offset, amount) for offset, amount in flows.items()]

    actual_df = (
        spark.createDataFrame(rows, "case int, outlay double, days int, amount double")
        .groupBy("case", "outlay")
        .agg(collect_dated_flows("days", "amount").alias("flows"))
        .select("case", annual_factor(col("flows"), col("outlay")).alias("factor"))
    )
    assert 500 < sum(factor is None for factor in expected.values()) < 2500
    assert collect_by_key(actual_df, "case", "factor") == {
        case: factor and approx(factor, rel=1e-10) for case, factor in expected.items()
    }
