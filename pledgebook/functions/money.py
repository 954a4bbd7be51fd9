"""Monetary arithmetic. Amounts use decimals so that sums are exact regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

TOTAL_TYPE = "decimal(38,2)"

# Only this exact currency code is converted; any other value is treated as dollars.
PESO = "MXN"
DOLLAR = "USD"


def zero_if_null(amount: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def exact_cents(col_name: str) -> Column:
    """Cast a reported amount (a double rounded to cents) to decimal for exact summation."""
    return col(col_name).cast(TOTAL_TYPE)


def net_amount_owed() -> Column:
    """Sum a cash flow's rent, residual value and buyout, excluding VAT. Nulls count as 0."""
    return zero_if_null("pmt") + zero_if_null("residualval") + zero_if_null("buyout")


def principal_owed() -> Column:
    """Sum a cash flow's principal, residual value and buyout, excluding VAT. Nulls count as 0."""
    return zero_if_null("ppmt") + zero_if_null("residualval") + zero_if_null("buyout")


def vat_falling_due() -> Column:
    """Return the VAT due (`vatkept`), or 0 if it is null or the cash flow is a residual value."""
    return when(col("is_residualvalue") == 1, 0).otherwise(zero_if_null("vatkept"))


def net_amount() -> Column:
    """Return the payment amount net of VAT, or 0 if the amount is null."""
    return zero_if_null(col("amount") - zero_if_null("amount_vat"))


def is_peso() -> Column:
    """Return whether the row's `currency` is MXN and therefore needs conversion."""
    return col("currency") == PESO


def to_dollars(col_name: str, pesos_per_dollar: float | str) -> Column:
    """Convert an amount from the row's `currency` to dollars, rounded to cents.

    The exchange rate is a number or a column name. Converting at a rate of 0 returns null.
    """
    conversion_sql = (
        f"round(try_divide(double({col_name}), double({pesos_per_dollar})), 2)"
    )
    return expr(
        f"if(currency = '{PESO}', {conversion_sql}, double(round({col_name}, 2)))"
    )
