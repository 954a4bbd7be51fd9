"""Internal rate of return (IRR) of dated cash flows, solved with native Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    exp,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from pledgebook.functions.money import zero_if_null

DAYS_PER_YEAR = 365

# An annual growth factor outside this range most likely indicates a data quality issue.
FACTOR_RANGE = (0.1, 11.0)

INITIAL_STEP = 1e-4
MAX_STEPS = 60
TOLERANCE = 1e-12


def collect_dated_flows(days_col: str, amount_col: str) -> Column:
    """Collect cash flows into a sorted array for `annual_factor`. Expects one row per day."""
    years = (col(days_col) / DAYS_PER_YEAR).alias("years")
    flow = struct(years, col(amount_col).cast("double").alias("amount"))
    return sort_array(collect_list(flow))


def annual_factor(flows: Column, outlay: Column) -> Column:
    """Return 1 + the annual IRR of the cash flows and outlay, or null if outside `FACTOR_RANGE`.

    All amounts and times must be positive. The log present value is then a decreasing, convex and
    nearly linear function of the log factor. The root is therefore unique, and the secant method
    converges from any two points below it, usually in six iterations. Iterations after convergence
    are no-ops. The initial guess assumes everything is paid at the amount-weighted mean time,
    which gives a lower bound on the rate by Jensen's inequality.
    """

    def secant_step(state: Column, _: Column) -> Column:
        rate, pivot = state["rate"], state["pivot"]

        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            return acc + flow["amount"] * exp(rate * (pivot - flow["years"]))

        def update_state(discounted_value: Column) -> Column:
            gap = log(discounted_value / outlay) - rate * pivot
            secant_delta = zero_if_null(
                try_divide(gap * state["step"], state["gap"] - gap)
            )
            step = when(state["gap"].isNull(), INITIAL_STEP).otherwise(secant_delta)
            return build_state(rate + step, step, gap)

        next_state = aggregate(flows, lit(0.0), add_discounted_flow, update_state)
        return when(F.abs(state["step"]) > TOLERANCE, next_state).otherwise(state)

    def build_state(rate: Column, step: Column, gap: Column) -> Column:
        # Discount to the first flow (the last if the rate is negative) to keep every factor <= 1.
        pivot = element_at(flows, when(rate < 0, -1).otherwise(1))["years"]
        fields = {"rate": rate, "pivot": pivot, "step": step, "gap": gap}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def extract_factor(state: Column) -> Column:
        min_rate, max_rate = map(math.log, FACTOR_RANGE)
        rate = state["rate"]
        return when(rate.between(min_rate - TOLERANCE, max_rate + TOLERANCE), exp(rate))

    total_paid = aggregate(flows["amount"], lit(0.0), lambda acc, amount: acc + amount)
    weighted_years = aggregate(
        flows, lit(0.0), lambda acc, x: acc + x["amount"] * x["years"]
    )
    guess = log(total_paid / outlay) * total_paid / weighted_years
    initial = build_state(
        guess - INITIAL_STEP, step=lit(1.0), gap=lit(None).cast("double")
    )
    return aggregate(
        sequence(lit(1), lit(MAX_STEPS)), initial, secant_step, extract_factor
    )
