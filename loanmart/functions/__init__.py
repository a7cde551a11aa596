"""Column-level functions: text parsing, delinquency measures, labels and calendars."""

from loanmart.functions.calendar import (
    date_token,
    month_floor,
    month_start_sequence,
    month_starts,
    months_between_starts,
    parse_date_argument,
)
from loanmart.functions.delinquency import (
    DPD_BUCKETS,
    days_past_due,
    dpd_bucket,
    first_missed_date,
    installments_missed,
)
from loanmart.functions.labels import default_flag, label_definition_column, label_definition_name
from loanmart.functions.parse import amount, iso_date, loose_date, whole_number

__all__ = [
    "DPD_BUCKETS",
    "amount",
    "date_token",
    "days_past_due",
    "default_flag",
    "dpd_bucket",
    "first_missed_date",
    "installments_missed",
    "iso_date",
    "label_definition_column",
    "label_definition_name",
    "loose_date",
    "month_floor",
    "month_start_sequence",
    "month_starts",
    "months_between_starts",
    "parse_date_argument",
    "whole_number",
]
