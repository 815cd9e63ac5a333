"""Column expressions built only from Spark's built-in functions."""
from smogline.functions.jsonvalue import (
    field,
    json_kind,
    lax_double,
    lax_long,
    parse_json,
    strict_string,
)
from smogline.functions.timeparse import lookback_cutoff, parse_instant, utc_date, utc_date_text

__all__ = [
    "field",
    "json_kind",
    "lax_double",
    "lax_long",
    "lookback_cutoff",
    "parse_instant",
    "parse_json",
    "strict_string",
    "utc_date",
    "utc_date_text",
]
