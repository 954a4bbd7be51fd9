"""Lending terms for each funder's credit facility."""

from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

SHARE_TYPE = "decimal(9,6)"
LENDING_TERMS = {
    "max_days_past_due": "int",
    "max_ltv": "double",
    "max_life": "int",
    "lessee_limit": SHARE_TYPE,
    "advance_rate": SHARE_TYPE,
}
COVENANT_TRIGGERS = {
    "delinquency_ratio": "max_delinquency_ratio",
    "default_rate": "max_default_rate",
}


@dataclass(frozen=True)
class Facility:
    """A credit agreement's collateral limits and advance rate. A limit of None is not enforced.

    Attributes:
        max_days_past_due: Maximum days past due for a lease's oldest open instalment.
        max_ltv: Maximum loan-to-value ratio. Leases with a null LTV are ineligible.
        max_life_months: Maximum remaining term. Leases with a null remaining term are ineligible.
        lessee_limit: Maximum share of the eligible pool for a single lessee.
        advance_rate: Share of the net pool that can be borrowed.
    """

    max_days_past_due: int | None = 60
    max_ltv: float | None = 0.9
    max_life_months: int | None = 60
    lessee_limit: Decimal | None = Decimal("0.05")
    advance_rate: Decimal = Decimal("0.80")

    def __post_init__(self) -> None:
        for name in ("lessee_limit", "advance_rate"):
            if getattr(self, name) is not None and not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")

    def imposed_on(self, df: DataFrame) -> DataFrame:
        """Add this facility's `LENDING_TERMS` to `df` as literal columns."""
        terms = zip(LENDING_TERMS.items(), astuple(self), strict=True)
        return df.withColumns(
            {name: lit(value).cast(dtype) for (name, dtype), value in terms}
        )


def get_term_versions(facilities: DataFrame) -> DataFrame:
    """Return a `terms` struct per funder and `effective_from`, keeping the highest `terms_id`.

    Versions with a null funder or effective date are dropped.
    """
    lending_cols = (
        col(name).try_cast(dtype).alias(name) for name, dtype in LENDING_TERMS.items()
    )
    terms = max_by(
        struct(*lending_cols, *COVENANT_TRIGGERS.values()), "terms_id"
    ).alias("terms")
    valid_versions = facilities.dropna(subset=["funder", "effective_from"])
    return valid_versions.groupBy("funder", "effective_from").agg(terms)


def with_lending_terms(df: DataFrame, facilities: DataFrame, as_of: date) -> DataFrame:
    """Add the `LENDING_TERMS` in effect on `as_of` for each row's `funder`, or nulls if none."""
    versions_to_date = (
        get_term_versions(facilities)
        .filter(col("effective_from") <= as_of)
        .groupBy("funder")
    )
    latest_versions = versions_to_date.agg(
        max_by("terms", "effective_from").alias("terms")
    )
    terms = latest_versions.select(
        "funder", *(f"terms.{name}" for name in LENDING_TERMS)
    )
    return df.join(terms, "funder", "left")
