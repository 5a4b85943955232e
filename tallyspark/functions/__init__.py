"""Column expressions built only from Spark built-ins, so that every one of
them stays inside whole-stage code generation."""

from tallyspark.functions.text import (
    WORD_CHARS,
    fold_case,
    has_token,
    matches_word,
    tokenize,
    tokenize_then_fold,
)
from tallyspark.functions.logs import (
    log_day,
    log_hour_start,
    log_epoch_seconds,
    quoted_span,
    request_status,
    request_url,
    split_field,
    strip_query,
)
from tallyspark.functions.values import (
    ceil_label,
    four_digit_year,
    range_label,
    text_prefix,
    to_number,
    to_whole_number,
)

__all__ = [
    "WORD_CHARS",
    "fold_case",
    "has_token",
    "matches_word",
    "tokenize",
    "tokenize_then_fold",
    "log_day",
    "log_hour_start",
    "log_epoch_seconds",
    "quoted_span",
    "request_status",
    "request_url",
    "split_field",
    "strip_query",
    "ceil_label",
    "four_digit_year",
    "range_label",
    "text_prefix",
    "to_number",
    "to_whole_number",
]
