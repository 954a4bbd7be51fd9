"""Filter out rows that a job does not need, using predicate pushdown where possible."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, shiftright

from pledgebook.sources.books import Books

# IDs are 8 bytes wide, so a hash table of this size takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

# To build a pushdown predicate, IDs are bucketed into zones and the zones are merged into ranges.
ZONE_BITS = 10
MAX_ZONES = 10_000
MAX_RANGES = 64


class IdFilter:
    """Filters rows by a semi join on a column of IDs. The ID count affects only the join strategy."""

    def __init__(self, ids: DataFrame):
        self._ids = ids.toDF("_wanted_id").filter("_wanted_id IS NOT NULL")
        self._size: int | None = None

    @property
    def is_small(self) -> bool:
        """Whether the ID set is small enough to broadcast."""
        if self._size is None:
            self._size = self._ids.count()
        return self._size <= MAX_BROADCAST_IDS

    def keep(self, rows: DataFrame, id_expr: str) -> DataFrame:
        """Return exactly the rows where the SQL expression `id_expr` matches one of the IDs."""
        if self.is_small:
            return rows.join(
                broadcast(self._ids), expr(f"{id_expr} = _wanted_id"), "semi"
            )
        # A null-safe join shares no shuffle with the `distinct`, so AQE can split a hot key.
        return rows.join(
            self._ids.distinct(), expr(f"{id_expr} <=> _wanted_id"), "semi"
        )

    def thin(self, rows: DataFrame, id_expr: str) -> DataFrame:
        """Apply `keep` only if it needs no shuffle, to prefilter rows that a later join drops."""
        return self.keep(rows, id_expr) if self.is_small else rows

    def seek(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Apply `keep` with data skipping, for a table clustered by `id_col`."""
        return self.keep(rows.filter(self.near(id_col)), id_col)

    def near(self, id_col: str) -> Column:
        """Build a range predicate covering all IDs, so a scan can skip pages that contain none."""
        if self._ranges is None:
            return lit(True)
        predicates = (
            f"({id_col} >= {low}L AND {id_col} <= {high}L)"
            for low, high in self._ranges
        )
        return expr(" OR ".join(predicates) or "false")

    @cached_property
    def _ranges(self) -> list[tuple[int, int]] | None:
        """Ranges covering the IDs, or None if they are too scattered for data skipping to help."""
        id_col = col("_wanted_id")
        agg_exprs = (
            F.min(id_col).alias("low"),
            F.max(id_col).alias("high"),
            count("*").alias("held"),
        )
        zone_stats_df = self._ids.groupBy(shiftright(id_col, ZONE_BITS)).agg(*agg_exprs)
        zones = zone_stats_df.orderBy("low").take(MAX_ZONES + 1)
        if len(zones) > MAX_ZONES:
            return None
        self._size = sum(zone.held for zone in zones)
        return _merge_ranges([(zone.low, zone.high) for zone in zones])


def _merge_ranges(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans into at most `MAX_RANGES` ranges, preserving only the widest gaps."""
    if not spans:
        return []
    gaps = {i: spans[i][0] - spans[i - 1][1] for i in range(1, len(spans))}
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
    boundaries = [
        0,
        *sorted(i for i in widest_gap_indices if gaps[i] >> ZONE_BITS),
        len(spans),
    ]
    return [(spans[start][0], spans[end - 1][1]) for start, end in pairwise(boundaries)]


def prefilter_books_by_leases(books: Books, lease_ids: DataFrame) -> Books:
    """Prefilter cash flows, VAT rows and invoices by lease. Rows of other leases may remain."""
    lease_filter = IdFilter(lease_ids)
    return books.replace(
        cashflows=lease_filter.thin(books.cashflows, "idlease"),
        vat=lease_filter.thin(books.vat, "idlease"),
        invoices=lease_filter.thin(books.invoices, "lease_id"),
    )


def filter_books_by_leases(books: Books, lease_ids: DataFrame) -> Books:
    """Filter to the given leases' cash flows and their VAT rows, invoices and payments."""
    return filter_books_by_cashflows(
        books, IdFilter(lease_ids).keep(books.cashflows, "idlease")
    )


def filter_books_by_cashflows(books: Books, cashflows: DataFrame) -> Books:
    """Filter to the given cash flows and their VAT rows (of any lease), invoices and payments."""
    cashflow_filter = IdFilter(cashflows.select("idtotalleasecf"))
    invoices_df = cashflow_filter.keep(books.invoices, "cashflow_id")
    return books.replace(
        cashflows=cashflows,
        vat=cashflow_filter.keep(books.vat, "idcf"),
        invoices=invoices_df,
        payments=IdFilter(invoices_df.select("id")).keep(books.payments, "invoice_id"),
    )
