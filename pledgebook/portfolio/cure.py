"""Propose unpledged leases to cure borrowing base deficiencies.

Funders are processed in descending order of deficiency. Each starts with all eligible unpledged
leases as candidates, then greedily drops those it does not need. The lessee limit makes a lease's
contribution depend on all the others, but only through the pool total and the largest lessees.
Only those are collected to the driver, so each lease's marginal loss is one column expression.
"""

import math
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    when,
)

from pledgebook.functions.money import TOTAL_TYPE, total
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.operators.ordered import GroupOrder, running_sum
from pledgebook.portfolio.availability import compare_with_drawings
from pledgebook.portfolio.certificate import (
    compute_borrowing_base,
    obligor,
    compute_share,
    classify_eligibility,
)
from pledgebook.portfolio.facilities import (
    LENDING_TERMS,
    SHARE_TYPE,
    Facility,
    with_lending_terms,
)
from pledgebook.portfolio.pool import build_aged_pool
from pledgebook.scratch import materialize
from pledgebook.sources.books import read_books, read_table
from pledgebook.sources.catalogue import DRAWINGS, FACILITIES, Table
from pledgebook.terms import DEFAULT_TERMS, ValuationTerms

OWN_BOOK = "Own Book"
CENT = Decimal("0.01")

PROPOSALS = Table(
    "proposals",
    {
        "lease_id": "bigint",
        "pledge_to": "string",
        "deficiency_before": "double",
        "deficiency_after": "double",
    },
)
_LOSS_ORDER = GroupOrder(["funder"], ["loss", "lease_id"])


@dataclass(frozen=True)
class _Pool:
    """A funder's eligible pledged and candidate leases, aggregated by obligor."""

    facility: Facility
    holdings: DataFrame
    eligible: Decimal
    largest: list[Decimal]

    @classmethod
    def of(
        cls, facility: Facility, pledged: DataFrame, candidates: DataFrame
    ) -> "_Pool":
        """Build the pool, collecting only its total and largest obligor exposures.

        Fewer than 1 / limit lessees can exceed the cap, or twice that once the cap is rounded.
        """
        by_obligor = pledged.unionByName(candidates).groupBy("obligor")
        holdings = by_obligor.agg(total("exposure").alias("held"))
        top_obligors = holdings.orderBy(desc("held")).take(
            math.ceil(2 / facility.lessee_limit) + 1
        )
        eligible_total = holdings.agg(total("held")).first()[0]
        return cls(
            facility, holdings, eligible_total, [row.held for row in top_obligors]
        )

    @property
    def borrowing_base(self) -> Decimal:
        cap = _round_to_cents(self.eligible * self.facility.lessee_limit)
        excess = (
            sum(max(exposure - cap, 0) for exposure in self.largest)
            if cap
            else self.eligible
        )
        return _round_to_cents((self.eligible - excess) * self.facility.advance_rate)

    def with_losses(self, candidates: DataFrame) -> DataFrame:
        """Add `loss`, the reduction in borrowing base from removing each lease individually."""
        remaining_total = lit(self.eligible) - col("exposure")
        cap = compute_share(
            remaining_total, lit(self.facility.lessee_limit).cast(SHARE_TYPE)
        )

        def excess_over_cap(exposure: Column) -> Column:
            return greatest(exposure - cap, lit(0))

        top_exposures = lit(self.largest).cast(f"array<{TOTAL_TYPE}>")
        excess_delta = excess_over_cap(expr("held - exposure")) - excess_over_cap(
            col("held")
        )
        excess = aggregate(
            top_exposures,
            excess_delta,
            lambda acc, exposure: acc + excess_over_cap(exposure),
        )
        net_pool = when(cap > 0, remaining_total - excess).otherwise(0)
        new_base = compute_share(
            net_pool, lit(self.facility.advance_rate).cast(SHARE_TYPE)
        )
        loss = lit(self.borrowing_base) - new_base
        return skewed_lookup_join(candidates, self.holdings, ["obligor"]).withColumn(
            "loss", loss
        )


def plan_cures(
    pool: DataFrame, facilities: DataFrame, drawings: DataFrame, terms: ValuationTerms
) -> DataFrame:
    """Return each unpledged lease in an aged pool with its proposed funder (`pledge_to`), if any.

    Every proposed lease is required, and no unassigned lease would reduce the deficiency of a
    funder it is eligible for.
    """
    columns = (
        "lease_id",
        "funder",
        "lease_name",
        "exposure",
        "days_past_due",
        "ltv",
        "life",
    )
    pool = materialize(pool.select(*columns, obligor().alias("obligor")), "pool")
    certificate = compute_borrowing_base(
        with_lending_terms(pool, facilities, terms.as_of)
    )
    positions = compare_with_drawings(certificate, drawings, terms)
    unpledged = pool.filter(coalesce("funder", lit(OWN_BOOK)) == OWN_BOOK)
    proposals = PROPOSALS.empty(pool.sparkSession)
    for position in _collect_curable_positions(
        with_lending_terms(positions, facilities, terms.as_of)
    ):
        facility = Facility(*(position[name] for name in LENDING_TERMS))
        pledged, candidates = (
            facility.imposed_on(leases)
            .filter(classify_eligibility() == "eligible")
            .select(
                lit(position.funder).alias("funder"), "lease_id", "obligor", "exposure"
            )
            for leases in (
                pool.filter(col("funder") == position.funder),
                unpledged.join(proposals, "lease_id", "left_anti"),
            )
        )
        required, new_base = _select_required_leases(
            facility, pledged, materialize(candidates, "offered"), position.drawn
        )
        funder_proposals = required.select(
            "lease_id",
            col("funder").alias("pledge_to"),
            lit(position.drawn - position.borrowing_base).alias("deficiency_before"),
            lit(max(position.drawn - new_base, 0)).alias("deficiency_after"),
        )
        proposals = proposals.union(PROPOSALS.cast(funder_proposals))
    return unpledged.selectExpr("lease_id", "double(exposure)").join(
        proposals, "lease_id", "left"
    )


def deficiency_cure_plan(
    spark: SparkSession, data_dir: str, terms: ValuationTerms = DEFAULT_TERMS
) -> DataFrame:
    """Propose which unpledged leases to pledge to funders with a borrowing base deficiency."""
    facilities, drawings = (
        read_table(spark, data_dir, table) for table in (FACILITIES, DRAWINGS)
    )
    return plan_cures(
        build_aged_pool(read_books(spark, data_dir), terms), facilities, drawings, terms
    )


def _collect_curable_positions(positions: DataFrame) -> list[Row]:
    """Collect deficient funders that lend against collateral (at most one row per agreement)."""
    return (
        positions.withColumn("lessee_limit", least("lessee_limit", lit(1)))
        .filter((col("funder") != OWN_BOOK) & expr("drawn > borrowing_base"))
        .filter("advance_rate > 0 AND lessee_limit > 0")
        .orderBy(expr("borrowing_base - drawn"), "funder")
        .collect()
    )


def _select_required_leases(
    facility: Facility, pledged: DataFrame, candidates: DataFrame, drawn: Decimal
) -> tuple[DataFrame, Decimal]:
    """Return a minimal candidate subset that cures as much as the full set, and its borrowing base.

    Each pass removes the lowest-loss leases whose cumulative loss fits within the headroom. The
    combined loss can exceed the sum of individual losses, so the batch is halved and retried if
    the base falls below the target. Removing only the first lease is always safe.
    """
    pool = _Pool.of(facility, pledged, candidates)
    target_base = min(drawn, pool.borrowing_base)
    while True:
        headroom = pool.borrowing_base - target_base
        removable = materialize(
            pool.with_losses(candidates).filter(col("loss") <= headroom), "spare"
        )
        if removable.isEmpty():
            return candidates, pool.borrowing_base
        ranked = _LOSS_ORDER.scan(
            _LOSS_ORDER.slice(removable),
            lost=running_sum(col("loss")),
            rank=running_sum(lit(1)),
        )
        num_to_remove = ranked.filter(col("lost") <= headroom).count()
        while True:
            to_remove = ranked.filter(col("rank") <= num_to_remove)
            remaining = materialize(
                candidates.join(to_remove, "lease_id", "left_anti"), "kept"
            )
            pool = _Pool.of(facility, pledged, remaining)
            if pool.borrowing_base >= target_base or num_to_remove == 1:
                break
            num_to_remove //= 2
        candidates = remaining


def _round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(CENT, ROUND_HALF_UP)
