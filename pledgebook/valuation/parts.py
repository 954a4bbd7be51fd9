"""Partition the lease schedules so that each partition can be valued independently by one task.

A partition holds whole leases, so the joins, the merging of duplicates and the per-lease
aggregations need only one shuffle of each table. Fleets (skewed leases) are the exception: their
cash flows are spread over all partitions, with duplicates co-located. Their VAT rows and invoices
are pre-aggregated and then routed to the partition of the matching cash flow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, when

from pledgebook.functions.money import TOTAL_TYPE
from pledgebook.operators import matching
from pledgebook.operators.joins import shuffle_join
from pledgebook.operators.lease_sizes import measure_lease_sizes
from pledgebook.operators.matching import CASHFLOW_KEY
from pledgebook.scratch import materialize
from pledgebook.sources.books import Books

# Partition id column. A join, aggregation or window whose keys include it needs no extra shuffle.
PART = "_part"

# Cash flows that match on all of these columns are duplicates. Only duplicates can share a line.
DUPLICATE_KEY_COLUMNS = (
    "lease_id",
    "dmonth",
    "ipmt",
    "ppmt",
    "pmt",
    "rv",
    "is_residualvalue",
    "ddate",
)


def residual_value() -> Column:
    """Return the residual value plus buyout due at the end of the term, or null if either is null.

    Adding a `TOTAL_TYPE` zero widens the result without rounding higher-scale amounts to cents.
    """
    return expr(f"residualval + buyout + CAST(0 AS {TOTAL_TYPE})")


class BookPartitions:
    """Partitioning scheme for the books. Constructing it counts the rows of each lease."""

    def __init__(self, books: Books):
        cashflows = matching.get_live_cashflows(books)
        self._vat = matching.get_vat_rows(books)
        self.sizes = measure_lease_sizes(
            cashflows, self._vat, matching.get_valid_invoices(books)
        )
        fleet_partition = when(
            self.sizes.is_fleet(), self._part_by(*DUPLICATE_KEY_COLUMNS)
        )
        self._cashflows = (
            cashflows.withColumn("rv", residual_value())
            .withColumn(PART, fleet_partition.otherwise(self._part_by("lease_id")))
            .drop("residualval", "buyout")
        )
        self._routes = None
        if self.sizes.fleets:
            routes = self._cashflows.filter(self.sizes.is_fleet()).select(
                *CASHFLOW_KEY, PART
            )
            self._routes = materialize(routes.distinct(), "fleet-routes")

    def deal(self, df: DataFrame, *sum_columns: str) -> DataFrame:
        """Co-partition rows with their cash flow and sum `sum_columns` by all other columns."""

        def aggregate(input_df: DataFrame) -> DataFrame:
            keys = (column for column in input_df.columns if column not in sum_columns)
            return input_df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in sum_columns)
            )

        assigned = df.filter(~self.sizes.is_fleet()).withColumn(
            PART, self._part_by("lease_id")
        )
        if self._routes is not None:
            fleet_totals = aggregate(df.filter(self.sizes.is_fleet()))
            assigned = assigned.unionByName(
                shuffle_join(fleet_totals, self._routes, CASHFLOW_KEY)
            )
        return aggregate(assigned.repartitionById(self.sizes.tasks, PART))

    def beside_cashflows(self, invoice_totals: DataFrame) -> DataFrame:
        """Left join the live cash flows to their VAT amounts and to `invoice_totals`.

        `invoice_totals` must come from `deal`. `vat_copies` is the number of VAT rows with the
        amount `financed_vat`.
        """
        join_keys = (*CASHFLOW_KEY, PART)
        vat = self._vat.selectExpr(
            *CASHFLOW_KEY, "vatkept AS financed_vat", "1L AS vat_copies"
        )
        cashflows = self._cashflows.repartitionById(self.sizes.tasks, PART)
        with_vat = shuffle_join(
            cashflows, self.deal(vat, "vat_copies"), join_keys, "left"
        )
        return (
            shuffle_join(with_vat, invoice_totals, join_keys, "left")
            .fillna({"vat_copies": 1})
            .withColumn("vatkept", expr("if(is_residualvalue = 1, 0, financed_vat)"))
        )

    def _part_by(self, *columns: str) -> Column:
        return pmod(F.hash(*columns), lit(self.sizes.tasks))
