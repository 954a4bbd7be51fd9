"""Payment waterfall: the amounts still due on a cash flow after applying its payments.

These formulas produce the figures reported to funders, including known quirks. When a payment
does not cover the interest or the residual value, both its gross amount and its VAT are
subtracted, and an overpayment makes the principal due negative. The
`waterfall_formula_impact` audit quantifies the effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_VAT = "total_payment_vat"
_NET = "(total_payment - total_payment_vat)"
_GROSS_AND_VAT = "(total_payment + total_payment_vat)"


def remaining_dues() -> dict[str, Column]:
    """Return outstanding interest, principal, VAT and residual value, keyed by output column.

    Requires the schedule columns (`ipmt`, `ppmt`, `vatkept`, `rv`, `is_residualvalue`), the gross
    amount paid (`total_payment`) and its VAT portion (`total_payment_vat`).
    """
    applies_to_principal = (
        f"{_NET} > 0 AND is_residualvalue = 0 AND ({_NET} >= ipmt) IS NOT FALSE"
    )
    return {
        "ipmt_due": _remaining_charge("ipmt", cover=_NET, credit=_GROSS_AND_VAT),
        "ppmt_due": expr(f"if({applies_to_principal}, ppmt + ipmt - {_NET}, ppmt)"),
        "vat_due": _remaining_charge("vatkept", cover=_VAT, credit=_VAT),
        "rv_due": _remaining_charge("rv", cover=_NET, credit=_GROSS_AND_VAT),
    }


def _remaining_charge(charge: str, cover: str, credit: str) -> Column:
    """Return the outstanding balance of a charge.

    If `cover` is positive, the balance is 0 when `cover >= charge` and `charge - credit` when it
    is less. Otherwise, the full charge remains due.
    """
    return expr(
        f"if({cover} > 0, if({cover} >= {charge}, 0, {charge} - {credit}), {charge})"
    )
