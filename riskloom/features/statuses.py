"""Mappings from status strings to numeric weights. Matching is exact, and an unmapped status yields null."""

from collections.abc import Mapping
from dataclasses import dataclass

from riskloom.functions.literals import recode_values


@dataclass(frozen=True)
class StatusWeights:
    """The status-to-weight mapping for one column of a table."""

    table: str
    column: str
    weights: Mapping[str, int]

    @property
    def weight(self) -> str:
        """The SQL expression that maps a row's status to its weight, or to null if the status is unmapped."""
        return recode_values(self.column, self.weights)


# Statuses of an open contract that carry no risk signal.
_NEUTRAL_STATUS_WEIGHTS = dict.fromkeys(
    ("Active", "Approved", "Demand", "Sent proposal", "Signed"), 0
)

# Status of a credit with another lender.
CREDIT_ACTIVE_WEIGHTS = StatusWeights(
    "bureau", "credit_active", {"Closed": 10, "Sold": 1, "Active": -1, "Bad debt": -100}
)

# Monthly status of a bureau credit: closed (C), unknown (X), or the number of months past due.
BUREAU_BALANCE_WEIGHTS = StatusWeights(
    "bureau_balance", "status", {"C": -1, "X": 0} | {str(n): n for n in range(10)}
)

# Monthly status of a credit card and of a point-of-sale or cash loan. Paying off a loan is weighted positively.
CARD_STATUS_WEIGHTS = StatusWeights(
    "credit_card_balance",
    "name_contract_status",
    _NEUTRAL_STATUS_WEIGHTS | {"Completed": 0, "Refused": -1},
)
POS_STATUS_WEIGHTS = StatusWeights(
    "pos_cash_balance",
    "name_contract_status",
    _NEUTRAL_STATUS_WEIGHTS | {"Completed": 1, "Refused": -1},
)

# Binary label for whether a previous application was refused.
REFUSAL_WEIGHTS = StatusWeights(
    "previous_application",
    "name_contract_status",
    {"Approved": 0, "Canceled": 0, "Refused": 1, "Unused offer": 0},
)

ALL_STATUS_WEIGHTS = (
    CREDIT_ACTIVE_WEIGHTS,
    BUREAU_BALANCE_WEIGHTS,
    CARD_STATUS_WEIGHTS,
    POS_STATUS_WEIGHTS,
    REFUSAL_WEIGHTS,
)
