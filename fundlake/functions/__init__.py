"""Column expressions: parsing, calendar keys, text tests, money labels, aggregates."""

from fundlake.functions.aggregates import (
    compound_return,
    last_non_null,
    log_compound_return,
    safe_ratio,
    sum_or_zero,
    total_return,
)
from fundlake.functions.calendar import date_key, month_label, month_name, month_start
from fundlake.functions.money import format_brl, format_brl_compact, format_pct
from fundlake.functions.parsing import (
    parse_dmy_date,
    parse_dot_number,
    parse_iso_date,
    parse_ledger_amount,
    parse_report_number,
    parse_whole_number,
    session_date,
)
from fundlake.functions.text import city_label, is_cnpj_shaped, is_named_fund, strip_unicode

__all__ = [
    "city_label", "compound_return", "date_key", "format_brl", "format_brl_compact",
    "format_pct", "is_cnpj_shaped", "is_named_fund", "last_non_null", "log_compound_return",
    "month_label", "month_name", "month_start", "parse_dmy_date", "parse_dot_number",
    "parse_iso_date", "parse_ledger_amount", "parse_report_number", "parse_whole_number",
    "safe_ratio", "session_date", "strip_unicode", "sum_or_zero", "total_return",
]
