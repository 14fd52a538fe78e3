"""Column expressions used by the cleaning jobs, reports and checks."""

from creditlake.functions.text import (
    fill_default,
    format_phone,
    lower_case,
    street_address,
    title_case,
    zip_text,
)
from creditlake.functions.dates import (
    date_key,
    month_label,
    parse_date_key,
    parse_instant,
    real_date,
    utc_date,
)
from creditlake.functions.labels import measure_label, status_label, to_amount
from creditlake.functions.rules import digits_exactly, in_range

__all__ = [
    "date_key",
    "digits_exactly",
    "fill_default",
    "format_phone",
    "in_range",
    "lower_case",
    "measure_label",
    "month_label",
    "parse_date_key",
    "parse_instant",
    "real_date",
    "status_label",
    "street_address",
    "title_case",
    "to_amount",
    "utc_date",
    "zip_text",
]
