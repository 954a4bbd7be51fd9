"""Parameters that control a valuation run."""

import hashlib
import math
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Default eligibility criteria for pledging a lease. A run can override them.
PLEDGEABLE_STATUSES = ("ACTIVE", "BOOKED", "CURRENT", "TERMINATED")
IGNORED_DETAILS = ("RESTRUCTURED", "SPECIAL CONDITIONS")
FIRST_CLOSING = date(2017, 12, 31)


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class ValuationTerms:
    """Validated parameters for one valuation run.

    Attributes:
        as_of: Inclusive cutoff for payment dates and eligible closing dates.
        run_rate: Exchange rate on that date, in pesos per dollar.
        statuses: Lease statuses to include, matched exactly.
        ignored_details: Status details to exclude. A null detail is always excluded.
        first_closing: Earliest eligible closing date.
        clock: Reference time for age and remaining life. It is fixed at construction, so all
            outputs of a run are consistent.
    """

    as_of: date
    run_rate: float
    statuses: tuple[str, ...] = PLEDGEABLE_STATUSES
    ignored_details: tuple[str, ...] = IGNORED_DETAILS
    first_closing: date = FIRST_CLOSING
    clock: date = field(default_factory=now)

    def __post_init__(self) -> None:
        for name in ("as_of", "first_closing", "clock"):
            if not isinstance(getattr(self, name), date):
                raise ValueError(f"{name} must be a date, not {getattr(self, name)!r}")
        if (
            not isinstance(self.run_rate, int | float)
            or not 0 < self.run_rate < math.inf
        ):
            raise ValueError(
                f"run_rate must be a number above 0, not {self.run_rate!r}"
            )
        for name in ("statuses", "ignored_details"):
            values = getattr(self, name)
            if not isinstance(values, tuple | list) or not all(
                isinstance(v, str) for v in values
            ):
                raise ValueError(f"{name} must be a list of texts, not {values!r}")
        if not self.statuses:
            raise ValueError("statuses must name at least one status")

    @property
    def fingerprint(self) -> str:
        """A short, stable hash of the terms that determine the output rows, excluding `clock`."""
        status_filters = sorted(set(self.statuses)), sorted(set(self.ignored_details))
        hash_inputs = (
            self.as_of,
            float(self.run_rate),
            self.first_closing,
            *status_filters,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


# The month-end reporting date used when the caller does not specify one.
DEFAULT_AS_OF = date(2023, 11, 30)
DEFAULT_TERMS = ValuationTerms(
    as_of=DEFAULT_AS_OF, run_rate=17.2333, clock=DEFAULT_AS_OF
)
