"""Declared schemas of the input tables.

Keys are hierarchical: an applicant has contracts with this lender and credits with other lenders, which in turn
have monthly balances or payments. Extra columns are allowed: an undeclared numeric column becomes a feature.
"""

from collections.abc import Iterable
from dataclasses import dataclass

APPLICANT_ID = "sk_id_curr"
CONTRACT_ID = "sk_id_prev"
CREDIT_ID = "sk_id_bureau"
LABEL = "target"
RECEIVED_AT = "received_at"

# Applicant IDs are unique only within one application table, so the composite key includes the population.
APPLICATION_KEY = ("population", APPLICANT_ID)


class SchemaError(ValueError):
    """Raised when an input does not match its declared columns or keys."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, in column order. All columns except the ``optional`` ones are required."""

    name: str
    types: dict[str, str]
    optional: tuple[str, ...] = (RECEIVED_AT,)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def match(self, columns: Iterable[str]) -> tuple[dict[str, str], list[str]]:
        """Validate column names case-insensitively; return the declared columns' types and the undeclared names."""
        names = [name.lower() for name in columns]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise SchemaError(
                f"{self.name} has these columns twice: {', '.join(duplicates)}"
            )
        if missing := [
            name
            for name in self.types
            if name not in names and name not in self.optional
        ]:
            raise SchemaError(f"{self.name} lacks these columns: {', '.join(missing)}")
        declared_types = {
            name: dtype for name, dtype in self.types.items() if name in names
        }
        return declared_types, [name for name in names if name not in declared_types]


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


# Measurements of the applicant's residential building, each reported as a mean, mode and median.
PROPERTY_MEASURES = (
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
)
PROPERTY_STATISTICS = tuple(
    f"{measure}_{stat}"
    for measure in PROPERTY_MEASURES
    for stat in ("avg", "mode", "medi")
)
DOCUMENT_FLAGS = tuple(f"flag_document_{number}" for number in range(2, 22))
EXTERNAL_RATINGS = tuple(f"ext_source_{number}" for number in (1, 2, 3))
SOCIAL_CIRCLE_COUNTS = tuple(
    f"{prefix}_{days}_cnt_social_circle"
    for days in (30, 60)
    for prefix in ("obs", "def")
)
ENQUIRY_COUNTS = tuple(
    f"amt_req_credit_bureau_{period}"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)

_APPLICATION_TYPES = {
    **_parse_ddl("""
        sk_id_curr bigint, target int, name_contract_type string, code_gender string, flag_own_car string,
        flag_own_realty string, cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
        amt_goods_price double, name_type_suite string, name_income_type string, name_education_type string,
        name_family_status string, name_housing_type string, days_birth int, days_employed int, own_car_age double,
        occupation_type string, cnt_fam_members double, weekday_appr_process_start string,
        hour_appr_process_start int, organization_type string, fondkapremont_mode string, housetype_mode string,
        totalarea_mode double, wallsmaterial_mode string, emergencystate_mode string, days_last_phone_change double
    """),
    **dict.fromkeys(
        EXTERNAL_RATINGS + PROPERTY_STATISTICS + SOCIAL_CIRCLE_COUNTS + ENQUIRY_COUNTS,
        "double",
    ),
    **dict.fromkeys(DOCUMENT_FLAGS, "int"),
    RECEIVED_AT: "timestamp",
}

_DECLARED_SCHEMAS = (
    TableSchema("application_train", _APPLICATION_TYPES),
    TableSchema(
        "application_test",
        {name: dtype for name, dtype in _APPLICATION_TYPES.items() if name != LABEL},
    ),
    TableSchema(
        "bureau",
        _parse_ddl("""
            sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string, days_credit int,
            credit_day_overdue int, days_credit_enddate double, days_enddate_fact double,
            amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double, amt_credit_sum_debt double,
            amt_credit_sum_limit double, amt_credit_sum_overdue double, credit_type string, days_credit_update int,
            amt_annuity double, received_at timestamp
        """),
    ),
    TableSchema(
        "bureau_balance",
        _parse_ddl(
            "sk_id_bureau bigint, months_balance int, status string, received_at timestamp"
        ),
    ),
    TableSchema(
        "previous_application",
        _parse_ddl("""
            sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
            amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
            weekday_appr_process_start string, hour_appr_process_start int, flag_last_appl_per_contract string,
            nflag_last_appl_in_day int, rate_down_payment double, rate_interest_primary double,
            rate_interest_privileged double, name_cash_loan_purpose string, name_contract_status string,
            days_decision int, name_payment_type string, code_reject_reason string, name_type_suite string,
            name_client_type string, name_goods_category string, name_portfolio string, name_product_type string,
            channel_type string, sellerplace_area int, name_seller_industry string, cnt_payment double,
            name_yield_group string, product_combination string, days_first_drawing double, days_first_due double,
            days_last_due_1st_version double, days_last_due double, days_termination double,
            nflag_insured_on_approval double, received_at timestamp
        """),
    ),
    TableSchema(
        "credit_card_balance",
        _parse_ddl("""
            sk_id_curr bigint, sk_id_prev bigint, months_balance int, amt_balance double,
            amt_credit_limit_actual double, amt_drawings_atm_current double, amt_drawings_current double,
            amt_drawings_other_current double, amt_drawings_pos_current double, amt_inst_min_regularity double,
            amt_payment_total_current double, cnt_drawings_atm_current double, cnt_drawings_current double,
            cnt_drawings_other_current double, cnt_drawings_pos_current double, cnt_instalment_mature_cum double,
            name_contract_status string, sk_dpd int, sk_dpd_def int, received_at timestamp
        """),
    ),
    TableSchema(
        "pos_cash_balance",
        _parse_ddl("""
            sk_id_curr bigint, sk_id_prev bigint, months_balance int, cnt_instalment double,
            cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int,
            received_at timestamp
        """),
    ),
    TableSchema(
        "installments_payments",
        _parse_ddl("""
            sk_id_curr bigint, sk_id_prev bigint, num_instalment_version int, num_instalment_number int,
            days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double,
            received_at timestamp
        """),
    ),
    TableSchema(
        "score_requests",
        _parse_ddl(
            "request_id bigint, requested_at timestamp, score_type string, applicant_ids array<string>"
        ),
    ),
    TableSchema(
        "payment_file_lines",
        _parse_ddl(
            "file_id bigint, line_no int, line_text string, received_at timestamp"
        ),
    ),
)
SCHEMAS = {schema.name: schema for schema in _DECLARED_SCHEMAS}

APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "credit_card_balance",
    "pos_cash_balance",
    "installments_payments",
)
MODEL_INPUTS = (*APPLICATION_TABLES.values(), "bureau_balance", *HISTORY_TABLES)
