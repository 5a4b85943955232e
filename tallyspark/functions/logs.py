"""Parsing of web access-log lines in common or combined log format.

``IP - - [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD target PROTOCOL" status bytes``
and, in combined format, ``"referrer" "agent"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import _col

# Bracketed local time of a log line and its pattern, e.g. 10/Oct/2000:13:55:36 -0700.
_LOG_TIME = r"\[([^\]]*)\]"
_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def quoted_span(c: Column | str) -> Column:
    """Text between the first and the last double quote.

    NULL when the line holds fewer than two double quotes.  The match is
    greedy, so in combined format the span runs to the agent's closing quote.
    """
    line = _col(c)
    return F.when(line.rlike('(?s)"[^"]*"'), F.regexp_extract(line, r'(?s)^[^"]*"(.*)"', 1))


def split_field(c: Column | str, sep: str, index: int) -> Column:
    """Zero-based field of ``c`` split on the literal ``sep``; adjacent
    separators give empty fields and a missing field gives NULL."""
    import re

    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def strip_query(c: Column | str) -> Column:
    """Text before the first ``?``; nothing is decoded, fragments stay."""
    return F.substring_index(_col(c), "?", 1)


def request_url(c: Column | str) -> Column:
    """Request target of a log line without its query string, or NULL when the
    line holds no request (fewer than two quotes, or no second field).

    Without two quotes the extraction yields '' and so no second field, which
    saves the separate quote test of ``quoted_span`` on the hot path.
    """
    span = F.regexp_extract(_col(c), r'(?s)^[^"]*"(.*)"', 1)
    return strip_query(split_field(span, " ", 1))


def request_status(c: Column | str) -> Column:
    """HTTP status of a log line: the three digits after the closing quote of
    its first quoted field (the request), or NULL when there are none."""
    return F.regexp_extract(_col(c), r'^[^"]*"[^"]*"\s+([0-9]{3})(?:\s|$)', 1).try_cast("int")


def log_time(c: Column | str) -> Column:
    """The first bracketed time of the line that is written as a log time, its
    UTC offset applied, as a TIMESTAMP; NULL when absent or impossible."""
    stamp = F.regexp_extract(_col(c), r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]", 1)
    return F.try_to_timestamp(stamp, F.lit(_LOG_TIME_FORMAT))


def log_client(c: Column | str) -> Column:
    """The client of a log line: its text before the first space."""
    return F.substring_index(_col(c), " ", 1)


def log_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds of the first bracketed time of the line, its UTC offset
    applied; NULL when absent or malformed."""
    stamp = F.regexp_extract(_col(c), _LOG_TIME, 1)
    parsed = F.try_to_timestamp(stamp, F.lit(_LOG_TIME_FORMAT))
    return F.unix_seconds(parsed)


def log_day(c: Column | str) -> Column:
    """UTC calendar date of the request, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(log_epoch_seconds(c) / 86400).cast("int"))


def log_hour_start(c: Column | str) -> Column:
    """Start of the UTC hour of the request, as a TIMESTAMP."""
    secs = log_epoch_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
