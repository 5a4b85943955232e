"""Web access-log jobs: request URLs, their counts and rankings.

A line's target is taken from the text between its first and last double
quote: its second space-separated field, cut before the first ``?``.  Lines
without one (fewer than two quotes, or no second field) hold no request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logs import log_day, log_hour_start, request_status, request_url
from tallyspark.functions.text import matches_word
from tallyspark.operators.aggregate import count_by
from tallyspark.operators.approx import approx_distinct, heavy_hitters
from tallyspark.operators.shaping import drop_unparsed
from tallyspark.operators.topk import top_k, top_k_ascending, top_k_per_group
from tallyspark.plans.tables import table
from tallyspark.sources.delimited import write_csv
from tallyspark.sources.partials import write_partials
from tallyspark.sources.records import record_lines
from tallyspark.sources.text import read_lines, read_lines_with_folder, write_lines

TOP_K = 20
# Search pattern used by the table query over log lines.
LOG_PATTERN = "post|put"
# Collation standing in for a shell sort's locale order.
TIE_COLLATION = "UNICODE"


# --- jobs -------------------------------------------------------------------


def with_request_url(df: DataFrame, line: str = "line", url: str = "url", fold_case: bool = False) -> DataFrame:
    """Adds the request target of each line (NULL when there is none)."""
    target = request_url(line)
    if fold_case:
        target = F.lower(target)
    return df.withColumn(url, target)


def _target_counts(urls: DataFrame, keys: list[str], keep_unparsed: bool = False) -> DataFrame:
    """Lines per group of ``keys`` (the last being ``url``).

    Lines without a target form one NULL group per remaining key.  Unless it
    is kept, it is dropped after the aggregate by its count of targets, which
    is 0: a filter on an aggregate value stays above the aggregate, so the
    target is extracted once per line instead of once for a filter and again
    for the grouping.
    """
    if keep_unparsed:
        return count_by(urls, keys, "access_count")
    counts = urls.groupBy(*keys).agg(F.count("url").alias("access_count"))
    return counts.filter(F.col("access_count") > 0)


def url_counts(df: DataFrame, line: str = "line", fold_case: bool = False, keep_unparsed: bool = False) -> DataFrame:
    """``url, access_count`` for every target; repeated lines count each time.

    With ``keep_unparsed`` lines without a target form one NULL group.
    """
    urls = with_request_url(df.select(line), line, fold_case=fold_case)
    return _target_counts(urls, ["url"], keep_unparsed)


def url_counts_by_status(df: DataFrame, line: str = "line") -> DataFrame:
    """``url, status, access_count``: requests per target and HTTP status,
    so that failing requests can be told apart from served ones.  The status
    is NULL for lines with a target but no status after the request; lines
    without a target are left out, as in ``url_counts``."""
    urls = df.select(request_status(line).alias("status"), request_url(line).alias("url"))
    return _target_counts(urls, ["status", "url"]).select("url", "status", "access_count")


def error_share_per_server(df: DataFrame, line: str = "line") -> DataFrame:
    """``server, requests, errors, error_share``: per server the lines with an
    HTTP status, those with a client or server error (status 400 and up),
    and their share.  Lines without a status are not counted."""
    status = df.select("server", request_status(line).alias("status"))
    counts = status.groupBy("server").agg(
        F.count("status").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors")
    )
    share = F.when(F.col("requests") > 0, F.col("errors") / F.col("requests"))
    return counts.select("server", "requests", F.col("errors").cast("bigint"), share.alias("error_share"))


def top_urls(
    df: DataFrame, line: str = "line", k: int = TOP_K, fold_case: bool = False, keep_unparsed: bool = False
) -> DataFrame:
    """The k most requested URLs, largest count first, ties by URL."""
    return top_k(url_counts(df, line, fold_case, keep_unparsed), "url", "access_count", k)


def top_urls_ascending(df: DataFrame, line: str = "line", k: int = TOP_K) -> DataFrame:
    """The k most requested URLs listed smallest count first; at the cut the
    later URLs in byte order win."""
    return top_k_ascending(url_counts(df, line), "url", "access_count", k)


def top_urls_collation_ties(df: DataFrame, line: str = "line", k: int = TOP_K, collation: str = TIE_COLLATION) -> DataFrame:
    """The two-stage top k of lower-cased URLs as a sort-then-reduce job
    prints it: a locale-collated sort delivers the counts, a bounded list
    keeps the k largest with the later URLs winning ties, and the result is
    listed by ascending count, ties in collation order.

    The locale order is taken from Spark's ICU collations (``UNICODE`` is the
    root locale), which stands in for the operating system's sort order.
    """
    counts = url_counts(df, line, fold_case=True).withColumn("_order", F.collate("url", collation))
    best = counts.orderBy(F.col("access_count").desc(), F.col("_order").desc()).limit(k)
    return best.orderBy(F.col("access_count").asc(), F.col("_order").asc()).drop("_order").coalesce(1)


def extract_request_urls(df: DataFrame) -> DataFrame:
    """Every row with its request target (NULL when the line has none)."""
    return df.select("log_id", "server", "received_at", request_url("line").alias("url"))


def unparsed_lines(df: DataFrame) -> DataFrame:
    """Rows whose line holds no request target, unchanged."""
    return df.filter(request_url("line").isNull()).select("log_id", "server", "received_at", "line")


def top_urls_per_day(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k URLs of each UTC day of the request time in the line."""
    urls = df.select(log_day("line").alias("day"), request_url("line").alias("url"))
    counts = _target_counts(urls, ["day", "url"])
    return top_k_per_group(counts, "day", "url", "access_count", k)


def hourly_url_counts(df: DataFrame) -> DataFrame:
    """``hour_start, url, access_count`` per UTC hour of the request time: the
    batch form of the hourly stream, for backfills and for checking it."""
    urls = df.select(log_hour_start("line").alias("hour_start"), request_url("line").alias("url"))
    return _target_counts(urls, ["hour_start", "url"])


def top_urls_per_server(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k URLs of each server."""
    urls = df.select("server", request_url("line").alias("url"))
    counts = _target_counts(urls, ["server", "url"])
    return top_k_per_group(counts, "server", "url", "access_count", k)


def top_url_records(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top k URLs as tuple-style text lines such as ``('/a', 3)``."""
    return record_lines(top_urls(df, k=k), "url", "access_count")


def grep_lines(df: DataFrame, pattern: str, line: str = "line") -> DataFrame:
    """Rows whose line matches ``pattern`` between word boundaries, any case."""
    return df.filter(matches_word(line, pattern))


def approx_top_urls(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Heavy-hitter URLs with estimated counts, one pass in bounded memory;
    each estimate is within 0.05 % of the number of lines with a target."""
    return heavy_hitters(df.select(request_url("line").alias("url")), "url", k)


def approx_distinct_urls_per_server(df: DataFrame) -> DataFrame:
    """Estimated number of distinct targets per server (about 1 % error).
    Servers without any drop out after the aggregate, where the estimate is 0,
    so that the target is extracted once per line."""
    urls = df.select("server", request_url("line").alias("url"))
    return approx_distinct(urls, "url", group="server", out="distinct_urls").filter("distinct_urls > 0")


# --- table queries ----------------------------------------------------------


def top_urls_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs of the access_log table."""
    return top_urls(table(spark, base, "access_log"))


def top_urls_case_folded_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs with letter case ignored."""
    return top_urls(table(spark, base, "access_log"), fold_case=True)


def top_urls_keep_unparsed_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs with the lines without a request kept as a NULL URL."""
    return top_urls(table(spark, base, "access_log"), keep_unparsed=True)


def top_urls_collation_ties_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 lower-cased URLs, ascending, ties in locale collation order."""
    return top_urls_collation_ties(table(spark, base, "access_log"))


def top_urls_ascending_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs, smallest count first, later URL winning ties."""
    return top_urls_ascending(table(spark, base, "access_log"))


def url_counts_table(spark: SparkSession, base: str) -> DataFrame:
    """Request count of every URL of the access_log table."""
    return url_counts(table(spark, base, "access_log"))


def error_share_per_server_table(spark: SparkSession, base: str) -> DataFrame:
    """Share of error responses of every server of the access_log table."""
    return error_share_per_server(table(spark, base, "access_log"))


def url_counts_by_status_table(spark: SparkSession, base: str) -> DataFrame:
    """Request count of every URL and HTTP status of the access_log table."""
    return url_counts_by_status(table(spark, base, "access_log"))


def extract_request_urls_table(spark: SparkSession, base: str) -> DataFrame:
    """Every access_log row with its request URL."""
    return extract_request_urls(table(spark, base, "access_log"))


def unparsed_lines_table(spark: SparkSession, base: str) -> DataFrame:
    """The access_log rows that hold no request target."""
    return unparsed_lines(table(spark, base, "access_log"))


def top_urls_per_day_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs of each day of the access_log table."""
    return top_urls_per_day(table(spark, base, "access_log"))


def hourly_url_counts_table(spark: SparkSession, base: str) -> DataFrame:
    """Request count of every URL and UTC hour of the access_log table."""
    return hourly_url_counts(table(spark, base, "access_log"))


def top_urls_per_server_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs of each server of the access_log table."""
    return top_urls_per_server(table(spark, base, "access_log"))


def top_url_records_table(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 URLs of the access_log table as tuple-style lines."""
    return top_url_records(table(spark, base, "access_log"))


def grep_log_lines_table(spark: SparkSession, base: str) -> DataFrame:
    """Rows of access_log whose line mentions POST or PUT as a word."""
    return grep_lines(table(spark, base, "access_log"), LOG_PATTERN)


def approx_top_urls_table(spark: SparkSession, base: str) -> DataFrame:
    """Estimated top 20 URLs of the access_log table."""
    return approx_top_urls(table(spark, base, "access_log"))


def approx_distinct_urls_per_server_table(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct URLs per server of the access_log table."""
    return approx_distinct_urls_per_server(table(spark, base, "access_log"))


# --- file-to-file jobs ------------------------------------------------------


def run_top_urls(spark: SparkSession, input_path: str, output_path: str, k: int = TOP_K) -> None:
    """Reads raw log lines from text files and writes the top k URLs as CSV
    with a header, replacing earlier output."""
    lines = read_lines(spark, input_path).withColumnRenamed("value", "line")
    write_csv(top_urls(lines, k=k).coalesce(1), output_path, mode="overwrite")


def run_top_urls_ascending(spark: SparkSession, input_path: str, output_path: str, k: int = TOP_K) -> None:
    """Writes the ascending top k as header-less tab-separated url and count."""
    lines = read_lines(spark, input_path).withColumnRenamed("value", "line")
    write_partials(top_urls_ascending(lines, k=k), output_path, ["url", "access_count"])


def run_url_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Writes every URL count as header-less tab-separated partial counts."""
    lines = read_lines(spark, input_path).withColumnRenamed("value", "line")
    write_partials(url_counts(lines), output_path, ["url", "access_count"])


def run_top_url_records(spark: SparkSession, input_path: str, output_path: str, k: int = TOP_K) -> None:
    """Writes the top k URLs as tuple-style lines into one text file."""
    lines = read_lines(spark, input_path).withColumnRenamed("value", "line")
    write_lines(top_url_records(lines, k=k).coalesce(1), output_path, mode="overwrite")


def run_error_share(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads raw log files kept in one folder per server and writes each
    server's error share as CSV with a header, replacing earlier output."""
    lines = read_lines_with_folder(spark, input_path, "server")
    write_csv(error_share_per_server(lines), output_path, mode="overwrite")


def run_quarantine(spark: SparkSession, access_log: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Splits a log table into rows with a request URL and quarantined rows
    without one, each written to its own Parquet output."""
    with_url = access_log.withColumn("url", request_url("line"))
    drop_unparsed(with_url, "url").write.mode("overwrite").parquet(good_path)
    with_url.filter(F.col("url").isNull()).drop("url").write.mode("overwrite").parquet(quarantine_path)


# --- reference SQL ----------------------------------------------------------

# The request target of access_log.line, NULL when the line holds none.
_URL_SQL = """split_part(string_split(regexp_extract(line, '(?s)^[^"]*"(.*)"', 1), ' ')[2], '?', 1)"""

URL_COUNTS_SQL = f"""
SELECT url, count(*)::BIGINT AS access_count
FROM (SELECT {_URL_SQL} AS url FROM access_log)
WHERE url IS NOT NULL
GROUP BY url
"""

# The HTTP status after the request field, NULL when there is none.
_STATUS_SQL = """CAST(nullif(regexp_extract(line, '^[^"]*"[^"]*"\\s+([0-9]{3})(\\s|$)', 1), '') AS INTEGER)"""

URL_COUNTS_BY_STATUS_SQL = f"""
SELECT url, status, count(*)::BIGINT AS access_count
FROM (SELECT {_URL_SQL} AS url, {_STATUS_SQL} AS status FROM access_log)
WHERE url IS NOT NULL
GROUP BY url, status
"""

ERROR_SHARE_PER_SERVER_SQL = f"""
SELECT server, count(status)::BIGINT AS requests, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status >= 400) / count(status) END AS error_share
FROM (SELECT server, {_STATUS_SQL} AS status FROM access_log)
GROUP BY server
"""

TOP_URLS_SQL = URL_COUNTS_SQL + "ORDER BY access_count DESC, url ASC LIMIT 20"

TOP_URLS_CASE_FOLDED_SQL = f"""
SELECT url, count(*)::BIGINT AS access_count
FROM (SELECT lower({_URL_SQL}) AS url FROM access_log)
WHERE url IS NOT NULL
GROUP BY url
ORDER BY access_count DESC, url ASC LIMIT 20
"""

TOP_URLS_KEEP_UNPARSED_SQL = f"""
SELECT url, count(*)::BIGINT AS access_count
FROM (SELECT {_URL_SQL} AS url FROM access_log)
GROUP BY url
ORDER BY access_count DESC, url ASC NULLS FIRST LIMIT 20
"""

TOP_URLS_ASCENDING_SQL = f"""
SELECT url, access_count FROM ({URL_COUNTS_SQL} ORDER BY access_count DESC, url DESC LIMIT 20)
ORDER BY access_count ASC, url ASC
"""

EXTRACT_REQUEST_URLS_SQL = f"""
SELECT log_id, server, received_at, {_URL_SQL} AS url FROM access_log
"""

UNPARSED_LINES_SQL = f"""
SELECT log_id, server, received_at, line FROM access_log WHERE {_URL_SQL} IS NULL
"""

_DAY_SQL = """CAST(timezone('UTC', strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS DATE)"""

TOP_URLS_PER_DAY_SQL = f"""
SELECT day, url, access_count FROM (
  SELECT day, url, access_count,
         row_number() OVER (PARTITION BY day ORDER BY access_count DESC, url ASC) AS rn
  FROM (SELECT day, url, count(*)::BIGINT AS access_count
        FROM (SELECT {_DAY_SQL} AS day, {_URL_SQL} AS url FROM access_log)
        WHERE url IS NOT NULL GROUP BY day, url))
WHERE rn <= 20
"""

HOURLY_URL_COUNTS_SQL = f"""
SELECT hour_start, url, count(*)::BIGINT AS access_count FROM (
  SELECT date_trunc('hour', timezone('UTC', strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z'))) AS hour_start,
         {_URL_SQL} AS url
  FROM access_log)
WHERE url IS NOT NULL GROUP BY 1, 2
"""

TOP_URLS_PER_SERVER_SQL = f"""
SELECT server, url, access_count FROM (
  SELECT server, url, access_count,
         row_number() OVER (PARTITION BY server ORDER BY access_count DESC, url ASC) AS rn
  FROM (SELECT server, url, count(*)::BIGINT AS access_count
        FROM (SELECT server, {_URL_SQL} AS url FROM access_log)
        WHERE url IS NOT NULL GROUP BY server, url))
WHERE rn <= 20
"""

# Word boundaries written out, since the engines' \\b differ.
GREP_LOG_LINES_SQL = """
SELECT log_id, server, received_at, line FROM access_log
WHERE regexp_matches(line, '(?i)(^|[^\\p{L}\\p{N}_])(?:post|put)($|[^\\p{L}\\p{N}_])')
"""
