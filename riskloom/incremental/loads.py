"""Split a table into loads by row arrival time.

Rows may be added or corrected with any arrival time, so a load is never considered final.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.dates import utc_month, utc_quarter
from riskloom.sources.schemas import RECEIVED_AT

# Default boundary between old and new rows in the refresh jobs.
DEFAULT_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

# SQL expressions for each row's load name: by UTC calendar month, by UTC quarter, or one load for the whole table.
MONTHLY_LOADS = (
    f"concat({utc_month(RECEIVED_AT)}, '..', add_months({utc_month(RECEIVED_AT)}, 1))"
)
QUARTERLY_LOADS = f"concat({utc_quarter(RECEIVED_AT)}, '..', add_months({utc_quarter(RECEIVED_AT)}, 3))"
SINGLE_LOAD = "'..'"


class RowsRemovedError(RuntimeError):
    """Raised when an input is missing rows that a stored table was built from."""


def _format_cutoff(cutoff: datetime) -> str:
    return cutoff.astimezone(UTC).isoformat().removesuffix("T00:00:00+00:00")


@dataclass(frozen=True)
class Load:
    """The rows with an arrival time in ``[start, end)``. A bound of None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def named(cls, name: str) -> "Load":
        """Parse a load from its :attr:`name`."""
        bounds = name.split("..")
        return cls(
            *(
                datetime.fromisoformat(bound).replace(tzinfo=UTC) if bound else None
                for bound in bounds
            )
        )

    @property
    def name(self) -> str:
        """The ``start..end`` string that identifies the load in a store."""
        return "..".join(
            _format_cutoff(bound) if bound else "" for bound in (self.start, self.end)
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this load. The bounds are pushed down to the scan, so files of other loads are skipped."""
        if self.start is not None:
            df = df.where(col(RECEIVED_AT) >= self.start)
        if self.end is not None:
            df = df.where(col(RECEIVED_AT) < self.end)
        return df


def split_loads_at(*cutoffs: datetime) -> str:
    """Return a SQL expression for each row's load name, starting a new load at each of the ascending ``cutoffs``."""
    first_load, *later_loads = (
        Load(start, end) for start, end in pairwise([None, *cutoffs, None])
    )
    cases = (
        f"WHEN {RECEIVED_AT} >= TIMESTAMP'{load.start.astimezone(UTC)}' THEN '{load.name}'"
        for load in later_loads[::-1]
    )
    return f"CASE {' '.join(cases)} WHEN {RECEIVED_AT} IS NOT NULL THEN '{first_load.name}' END"
