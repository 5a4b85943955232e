"""Traffic analyses over raw access-log lines: visits, daily totals, bytes,
referrers, and the typed table that other analyses can start from.

A line's answer is its first stretch of a double quote, a space, the status of
three digits, a space, and the bytes sent (digits, or ``-`` for none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.logs import log_client, log_time, request_url, split_field, strip_query
from tallyspark.operators.aggregate import count_by
from tallyspark.operators.topk import top_k, top_k_per_group
from tallyspark.plans.tables import table

TOP_K = 20
SILENCE = 1800  # seconds without a request that end a visit
BURST = 60  # seconds over which a client's requests are counted for its busiest moment
SPAN = 7200  # seconds of one client's lines that a task puts in order at once
NEXT_K = 5
ANSWER = r'" ([0-9]{3}) ([0-9]+|-)'
# A whole line, from client to agent; each quoted field is read as short as the rest allows.
LOG_LINE = (r'(?s)^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
            r'"(.*?)" ([0-9]{3}) ([0-9]+|-)(?: "(.*?)" "(.*)")?\z')


# --- jobs -------------------------------------------------------------------


def client_visits(df: DataFrame, line: str = "line", silence: int = SILENCE) -> DataFrame:
    """``client, visit_start, visit_end, requests``: each client's requests,
    divided where more than ``silence`` seconds pass without one.

    Lines of one client within one slot of ``silence`` seconds always belong
    to one visit.  They are first summed up as a piece of it, so a client with
    most of the lines is spread over all tasks and leaves at most one row per
    slot to be put in order.
    """
    rows = df.select(log_client(line).alias("client"), F.unix_seconds(log_time(line)).alias("at")).filter("at is not null")
    pieces = rows.groupBy("client", F.floor(F.col("at") / silence).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    order = Window.partitionBy("client").orderBy("slot")
    begins = (F.col("first") - F.lag("last").over(order) > silence).cast("int")
    numbered = pieces.withColumn("begins", begins).withColumn("visit", F.sum(F.coalesce("begins", F.lit(1))).over(order))
    visits = numbered.groupBy("client", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("requests"))
    return visits.select("client", F.timestamp_seconds("first").alias("visit_start"), F.timestamp_seconds("last").alias("visit_end"), "requests")


def daily_traffic(df: DataFrame, line: str = "line") -> DataFrame:
    """``day, requests, clients, bytes_sent, errors`` per UTC day, over the lines
    with an answer; lines without a valid time form a NULL day.

    Lines are first summed up per day and client, so the exact number of
    clients is a count of rows and even a single busy day is spread over tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(log_time(line)) / 86400).cast("int"))
    answer = F.regexp_extract(line, ANSWER, 0)
    rows = df.select(day.alias("day"), log_client(line).alias("client"), answer.alias("answer")).filter("answer <> ''")
    rows = rows.select("day", "client", split_field("answer", " ", 1).cast("int").alias("status"), split_field("answer", " ", 2).try_cast("bigint").alias("bytes"))
    per_client = rows.groupBy("day", "client").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.count_if(F.col("status") >= 400).alias("errors"))
    return per_client.groupBy("day").agg(F.sum("n").alias("requests"), F.count("*").alias("clients"),
                                         F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"), F.sum("errors").alias("errors"))


def bytes_per_url(df: DataFrame, line: str = "line") -> DataFrame:
    """``url, bytes_served`` for every request target, 0 where nothing was sent.
    Lines without a target are dropped after the sum, so that the target is
    extracted once per line."""
    sent = F.coalesce(F.regexp_extract(line, ANSWER, 2).try_cast("bigint"), F.lit(0))
    rows = df.select(request_url(line).alias("url"), sent.alias("bytes"))
    sums = rows.groupBy("url").agg(F.sum("bytes").alias("bytes_served"), F.count("url").alias("n"))
    return sums.filter("n > 0").drop("n")


def top_referrers(df: DataFrame, line: str = "line", k: int = TOP_K) -> DataFrame:
    """``referrer, n``: the k pages, without query string, that most requests
    came from, largest first, ties by name."""
    referrer = strip_query(F.regexp_extract(line, ANSWER + r' "([^"]*)"', 3))
    rows = df.select(referrer.alias("referrer")).filter(~F.col("referrer").isin("", "-"))
    return top_k(count_by(rows, "referrer", "n"), "referrer", "n", k)


def clean_access_log(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Typed requests, and the raw rows whose line doesn't follow the log
    format or names an impossible time.  Together they hold every row once."""
    fields = F.array(*(F.regexp_extract(line, LOG_LINE, i) for i in range(1, 8)))
    parsed = df.withColumn("_f", F.when(F.col(line).rlike(LOG_LINE), fields)).withColumn("_at", F.try_to_timestamp(F.get("_f", 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))

    def given(i: int):
        return F.when(~F.get("_f", i).isin("", "-"), F.get("_f", i))

    good = parsed.filter("_at is not null").select(
        "log_id", "server", F.get("_f", 0).alias("client"), F.col("_at").alias("requested_at"), F.get("_f", 2).alias("request"),
        strip_query(split_field(F.get("_f", 2), " ", 1)).alias("url"), F.get("_f", 3).cast("int").alias("status"),
        F.get("_f", 4).try_cast("bigint").alias("bytes"), given(5).alias("referrer"), given(6).alias("agent"))
    return good, parsed.filter("_at is null").drop("_f", "_at")


def _in_spans(rows: DataFrame, reach: int, span: int = SPAN) -> DataFrame:
    """``rows`` with the number of their ``span`` of time, so that a client with
    most of the lines is spread over tasks.  Rows that lie within ``reach``
    seconds of the end of the span before are in that one too, there with
    ``own`` false, so every own row meets all that follow it within ``reach``."""
    early = F.pmod("at", F.lit(span)) < reach
    both = rows.withColumn("back", F.explode(F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    return both.select(*rows.columns, (F.floor(F.col("at") / span) - F.col("back")).alias("span"), (F.col("back") == 0).alias("own"))


def request_bursts(df: DataFrame, line: str = "line", seconds: int = BURST) -> DataFrame:
    """``client, most_requests, burst_start``: the most lines of each client
    within any ``seconds`` seconds, and the earliest line that begins such a
    stretch.  Rows with one ``log_id`` are copies of a line and count once."""
    rows = df.select("log_id", log_client(line).alias("client"), F.unix_seconds(log_time(line)).alias("at")).distinct()
    per_second = rows.groupBy("client", "at").agg(F.count("*").alias("n")).filter("at is not null")
    ahead = Window.partitionBy("client", "span").orderBy("at").rangeBetween(0, seconds - 1)
    sums = _in_spans(per_second, seconds - 1).withColumn("n", F.sum("n").over(ahead)).filter("own")
    best = sums.groupBy("client").agg(F.max(F.struct("n", -F.col("at"))).alias("best"))
    return best.select("client", F.col("best.n").alias("most_requests"), F.timestamp_seconds(-F.col("best.col2")).alias("burst_start"))


def next_urls(df: DataFrame, line: str = "line", k: int = NEXT_K, silence: int = SILENCE) -> DataFrame:
    """``url, next_url, steps, share``: for every URL the ``k`` URLs that clients
    most often request right after it, at most ``silence`` seconds later, and
    their share of all steps from it; ties by name.  Rows with one ``log_id``
    are copies of a line and count once."""
    rows = df.select("log_id", log_client(line).alias("client"), F.unix_seconds(log_time(line)).alias("at"), request_url(line).alias("url"))
    rows = rows.distinct().filter("at is not null and url is not null")
    order = Window.partitionBy("client", "span").orderBy("at", "log_id")
    pairs = _in_spans(rows, silence).select("own", "at", "url", F.lead("url").over(order).alias("next_url"), F.lead("at").over(order).alias("next_at"))
    steps = count_by(pairs.filter(F.col("own") & (F.col("next_at") - F.col("at") <= silence)), ["url", "next_url"], "steps")
    totals = steps.groupBy("url").agg(F.sum("steps").alias("total"))
    best = top_k_per_group(steps, "url", "next_url", "steps", k)
    return best.join(totals, "url").select("url", "next_url", "steps", (F.col("steps") / F.col("total")).alias("share"))


# --- table queries ----------------------------------------------------------


def client_visits_table(spark: SparkSession, base: str) -> DataFrame:
    """Visits of every client of the access_log table."""
    return client_visits(table(spark, base, "access_log"))


def daily_traffic_table(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals of the access_log table."""
    return daily_traffic(table(spark, base, "access_log"))


def bytes_per_url_table(spark: SparkSession, base: str) -> DataFrame:
    """Bytes served for every URL of the access_log table."""
    return bytes_per_url(table(spark, base, "access_log"))


def top_referrers_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most frequent referrers of the access_log table."""
    return top_referrers(table(spark, base, "access_log"))


def clean_access_log_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed requests of the access_log table."""
    return clean_access_log(table(spark, base, "access_log"))[0]


def request_bursts_table(spark: SparkSession, base: str) -> DataFrame:
    """The busiest minute of every client of the access_log table."""
    return request_bursts(table(spark, base, "access_log"))


def next_urls_table(spark: SparkSession, base: str) -> DataFrame:
    """What clients of the access_log table request next after every URL."""
    return next_urls(table(spark, base, "access_log"))


# --- file jobs --------------------------------------------------------------


def run_clean_access_log(spark: SparkSession, access_log: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Writes the typed requests and the quarantined rows as Parquet."""
    good, bad = clean_access_log(access_log)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


# --- reference SQL ----------------------------------------------------------

_STAMP = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
_TIME = f"try_strptime(regexp_extract(line, '\\[({_STAMP})\\]', 1), '%d/%b/%Y:%H:%M:%S %z')"
_TARGET = "string_split(string_split(regexp_extract(line, '(?s)^[^\"]*\"(.*)\"', 1), ' ')[2], '?')[1]"

CLIENT_VISITS_SQL = f"""
SELECT client, timezone('UTC', min(t)) AS visit_start, timezone('UTC', max(t)) AS visit_end, count(*) AS requests FROM (
  SELECT client, t, sum(begins) OVER (PARTITION BY client ORDER BY t) AS visit FROM (
    SELECT client, t, (t - lag(t, 1, '-infinity') OVER (PARTITION BY client ORDER BY t) > INTERVAL 30 MINUTE)::INT AS begins
    FROM (SELECT string_split(line, ' ')[1] AS client, {_TIME} AS t FROM access_log) WHERE t IS NOT NULL))
GROUP BY client, visit
""".replace("lag(t, 1, '-infinity')", "lag(t, 1, TIMESTAMPTZ '1900-01-01 00:00:00+00')")

DAILY_TRAFFIC_SQL = f"""
SELECT timezone('UTC', t)::DATE AS day, count(*) AS requests, count(DISTINCT client) AS clients,
       sum(coalesce(TRY_CAST(a[3] AS BIGINT), 0))::BIGINT AS bytes_sent, count(*) FILTER (a[2]::INT >= 400) AS errors
FROM (SELECT {_TIME} AS t, string_split(line, ' ')[1] AS client, string_split(regexp_extract(line, '{ANSWER}'), ' ') AS a FROM access_log)
WHERE len(a) = 3 GROUP BY 1
"""

BYTES_PER_URL_SQL = f"""
SELECT url, sum(sent)::BIGINT AS bytes_served
FROM (SELECT {_TARGET} AS url, coalesce(TRY_CAST(regexp_extract(line, '{ANSWER}', 2) AS BIGINT), 0) AS sent FROM access_log)
WHERE url IS NOT NULL GROUP BY url
"""

TOP_REFERRERS_SQL = f"""
SELECT referrer, count(*) AS n
FROM (SELECT string_split(regexp_extract(line, '{ANSWER} "([^"]*)"', 3), '?')[1] AS referrer FROM access_log)
WHERE referrer NOT IN ('', '-') GROUP BY referrer ORDER BY n DESC, referrer LIMIT 20
"""

CLEAN_ACCESS_LOG_SQL = f"""
SELECT log_id, server, f.client, timezone('UTC', t) AS requested_at, f.request, string_split(string_split(f.request, ' ')[2], '?')[1] AS url,
       f.status::INT AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes,
       CASE WHEN f.referrer NOT IN ('', '-') THEN f.referrer END AS referrer, CASE WHEN f.agent NOT IN ('', '-') THEN f.agent END AS agent
FROM (SELECT log_id, server, f, try_strptime(f.stamp, '%d/%b/%Y:%H:%M:%S %z') AS t FROM (
  SELECT log_id, server, regexp_extract(line, '{LOG_LINE}', ['client', 'stamp', 'request', 'status', 'bytes', 'referrer', 'agent']) AS f FROM access_log))
WHERE t IS NOT NULL
"""

REQUEST_BURSTS_SQL = f"""
SELECT client, n AS most_requests, timezone('UTC', min(t)) AS burst_start FROM (
  SELECT client, t, count(*) OVER (PARTITION BY client ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n
  FROM (SELECT DISTINCT log_id, string_split(line, ' ')[1] AS client, {_TIME} AS t FROM access_log) WHERE t IS NOT NULL)
GROUP BY client, n QUALIFY n = max(n) OVER (PARTITION BY client)
"""

NEXT_URLS_SQL = f"""
WITH hits AS (
  SELECT url, t, lead(url) OVER later AS next_url, lead(t) OVER later AS next_t
  FROM (SELECT DISTINCT log_id, string_split(line, ' ')[1] AS client, {_TIME} AS t, {_TARGET} AS url FROM access_log)
  WHERE t IS NOT NULL AND url IS NOT NULL WINDOW later AS (PARTITION BY client ORDER BY t, log_id)),
steps AS (SELECT url, next_url, count(*) AS steps FROM hits WHERE next_t - t <= INTERVAL 30 MINUTE GROUP BY ALL)
SELECT url, next_url, steps, steps / sum(steps) OVER (PARTITION BY url) AS share FROM steps
QUALIFY row_number() OVER (PARTITION BY url ORDER BY steps DESC, next_url) <= 5
"""
