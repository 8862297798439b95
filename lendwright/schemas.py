"""Column names, schemas and placeholder values shared by all jobs."""

DEFAULTED = "default"
PAID = "paid-in-full"
CURRENT = "current"

# Fallbacks that replace missing or invalid values during cleaning.
UNKNOWN_CODE = "Unknown"
UNKNOWN_BORROWER = "Unknown Borrower"
FALLBACK_PROGRAM = "7A"
FALLBACK_AMOUNT = 0.0
FALLBACK_TERM = 60

# Wildcard in filters, and the label for a rolled-up dimension in subtotals.
ALL = "All"

SEGMENT_KEYS = ("naics_sector", "state")

# Names of the eight loan columns in the raw file and in the cleaned table.
RAW_VALUE_COLUMNS = (
    "borrname",
    "program",
    "grossapproval",
    "naicscode",
    "borrstate",
    "terminmonths",
    "approvaldate",
    "loanstatus",
)
LOAN_VALUE_COLUMNS = (
    "borr_name",
    "program",
    "loan_amount",
    "naics_sector",
    "state",
    "term_months",
    "approval_date",
    "status",
)

# Additional raw columns, read only by the recovery, survival and lender jobs.
RAW_EXTRA_COLUMNS = (
    "statusdate",
    "chargeoffamount",
    "borrstreet",
    "borrcity",
    "bankname",
)


def _string_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


LOANS = (
    "loan_id bigint, borr_name string, program string, loan_amount double, naics_sector string, "
    "state string, term_months int, approval_date date, status string"
)
RAW_LOANS = (
    f"loan_id bigint, {_string_columns_ddl(RAW_VALUE_COLUMNS + RAW_EXTRA_COLUMNS)}"
)
LOAN_UPDATES = (
    "update_id bigint, loan_id bigint, as_of_date date, received_at timestamp_ntz, "
    f"{_string_columns_ddl(RAW_VALUE_COLUMNS)}"
)
APPLICATIONS = (
    "application_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
    "loan_amount double, term_months int, naics_sector string, state string"
)
MODEL_FILES = "model_version bigint, document string"
MODEL_DOCUMENT = (
    "intercept double, coef_dict map<string, double>, cat_cols array<string>, "
    "categories array<array<string>>, num_features array<string>, "
    "scaler_mean array<double>, scaler_scale array<double>"
)
INDUSTRY_NAMES = "naics_sector string, industry_name string"
SCORECARD_FILTERS = (
    "filter_id bigint, state_choice string, sector_choice string, action_choice string"
)
