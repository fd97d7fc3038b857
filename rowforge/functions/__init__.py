"""Column-level functions: tokenizing, unit conversion, formatting, log parsing."""

from rowforge.functions.logs import ACCESS_LOG_FIELDS, parse_access_log
from rowforge.functions.measures import (
    format_measure,
    round_half_up_ratio,
    safe_ratio,
    tenths_c_to_f,
)
from rowforge.functions.text import (
    explode_tokens,
    head_and_count,
    regex_field,
    strip_non_ascii,
    tokenize,
)
from rowforge.functions.udf import apply_udf, broadcast_lookup, lookup_column

__all__ = [
    "ACCESS_LOG_FIELDS",
    "apply_udf",
    "broadcast_lookup",
    "explode_tokens",
    "lookup_column",
    "format_measure",
    "head_and_count",
    "regex_field",
    "round_half_up_ratio",
    "safe_ratio",
    "strip_non_ascii",
    "tenths_c_to_f",
    "tokenize",
]
