"""Stock quote jobs: mean closing price per stock and year or month.

Quotes arrive as text, exactly as a CSV reader hands them over.  A close is
usable when its trimmed text is a decimal number; stray header rows (date
``Date``) are dropped before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.values import text_prefix, to_number, to_whole_number
from tallyspark.operators.aggregate import merge_means, partial_mean_columns
from tallyspark.operators.shaping import drop_header_rows
from tallyspark.plans.tables import table
from tallyspark.session import stored
from tallyspark.sources.delimited import read_csv, text_schema, write_csv
from tallyspark.sources.partials import write_partials
from tallyspark.sources.text import file_text

# Field names of a per-stock quote file, in file order after the ticker.
QUOTE_FIELDS = ("date", "open", "high", "low", "close", "adj_close", "volume")
# Relative rank error accepted by the approximate median (1 / accuracy).
MEDIAN_ACCURACY = 10000
SHARED_DAYS = 3  # returns that two stocks must share to be compared
SAME_RETURN = 1e-12  # returns closer than this are equal but for rounding


def quotes(df: DataFrame) -> DataFrame:
    """Drops stray header rows."""
    return drop_header_rows(df, "date", "Date")


def _close_means(df: DataFrame, period: str, chars: int) -> DataFrame:
    rows = quotes(df).select("ticker", text_prefix("date", chars).alias(period), to_number("close").alias("close"))
    return rows.groupBy("ticker", period).agg(*partial_mean_columns(F.col("close")))


# Date layouts of a quote: pattern of the text and its date format.
TRADE_DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def trade_date(c: str):
    """The calendar date of a quote written in one of ``TRADE_DATE_LAYOUTS``;
    NULL for any other text or an impossible date such as 2021-02-30."""
    text = F.col(c)
    return F.coalesce(*[F.when(text.rlike(p), F.try_to_date(text, f)) for p, f in TRADE_DATE_LAYOUTS])


def yearly_mean_close_by_trade_date(df: DataFrame) -> DataFrame:
    """``ticker, year, average, n`` with year the calendar year of the parsed
    quote date, so that dates written MM/DD/YYYY fall in their real year.
    Every row counts, as in ``yearly_mean_close``; rows whose date does not
    parse form a NULL year."""
    rows = quotes(df).select("ticker", F.year(trade_date("date")).alias("year"), to_number("close").alias("close"))
    return rows.groupBy("ticker", "year").agg(*partial_mean_columns(F.col("close")))


def yearly_close_change(df: DataFrame) -> DataFrame:
    """``ticker, year, first_date, first_close, last_date, last_close,
    change``: per stock and calendar year of the parsed quote date, the close
    of its first and last trading day and the relative change between them.

    Only rows with a parsed date and a usable close count.  Quotes restated
    for one day are first averaged into that day's close, so the first and
    last day are unique and ``min_by``/``max_by`` pick them exactly; both
    aggregates are partial hash aggregates, so a stock with a long history
    is never gathered in one task.
    """
    rows = quotes(df).select("ticker", trade_date("date").alias("d"), to_number("close").alias("c"))
    daily = rows.filter(F.col("d").isNotNull() & F.col("c").isNotNull()).groupBy("ticker", "d").agg(F.avg("c").alias("c"))
    daily = daily.withColumn("year", F.year("d")).withColumn("_day", F.unix_date("d"))
    years = daily.groupBy("ticker", "year").agg(
        F.min("_day").alias("_first"), F.min_by("c", "_day").alias("first_close"),
        F.max("_day").alias("_last"), F.max_by("c", "_day").alias("last_close"),
    )
    change = F.when(F.col("first_close") != 0, F.col("last_close") / F.col("first_close") - 1)
    return years.select(
        "ticker", "year", F.date_from_unix_date("_first").alias("first_date"), "first_close",
        F.date_from_unix_date("_last").alias("last_date"), "last_close", change.alias("change"),
    )


def daily_prices(df: DataFrame) -> DataFrame:
    """``ticker, day, price``: the mean of each day's usable closes above 0, with
    the day counted from 1970."""
    rows = df.select("ticker", F.unix_date(trade_date("date")).alias("day"), to_number("close").alias("close"))
    return rows.filter("day is not null and close > 0").groupBy("ticker", "day").agg(F.avg("close").alias("price"))


def stock_correlations(df: DataFrame, least_days: int = SHARED_DAYS) -> DataFrame:
    """``ticker_a, ticker_b, days, correlation``: how closely the daily log
    returns of every two stocks move together, for pairs that share at least
    ``least_days`` returns.

    Returns are shared when both stocks have one from the same day to the same
    day.  The correlation is NULL if either stock's shared returns are all
    equal.  Stocks meet day by day, and the sums of a pair are formed where its
    days meet, so one row per task and pair is moved.
    """
    order = Window.partitionBy("ticker").orderBy("day")
    steps = daily_prices(df).select("ticker", "day", F.lag("day").over(order).alias("before"), F.log(F.col("price") / F.lag("price").over(order)).alias("change"))
    returns = stored(steps.filter("before is not null"), "returns")
    a, b = (returns.select("day", "before", F.col("ticker").alias(f"ticker_{s}"), F.col("change").alias(s)) for s in "ab")
    met = a.join(b, ["day", "before"]).filter("ticker_a < ticker_b")
    sums = met.groupBy("ticker_a", "ticker_b").agg(
        F.count("*").alias("days"), F.covar_pop("a", "b").alias("together"), (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")).alias("spread"))
    correlation = F.when(F.col("spread") > SAME_RETURN, F.try_divide("together", "apart"))
    return sums.filter(F.col("days") >= least_days).select("ticker_a", "ticker_b", "days", correlation.alias("correlation"))


def stock_risk(df: DataFrame) -> DataFrame:
    """``ticker, days, volatility, max_drawdown, peak_date, trough_date``: the
    sample standard deviation of the daily log returns (NULL below three days),
    and the deepest fall below an earlier peak with the days of both.

    The price of a day is the mean of its usable closes above 0.  Of several
    equal falls the first counts, of several equal peaks before it too; a stock
    that never falls has a drawdown of 0 and no dates.  Quotes are averaged per
    day before a stock's days are put in order, so one task gets at most one row
    per calendar day, however many quotes a stock has.
    """
    daily = daily_prices(df)
    order = Window.partitionBy("ticker").orderBy("day")
    peak = F.max(F.struct("price", (-F.col("day")).alias("before"))).over(order)
    steps = daily.withColumns({"change": F.log(F.col("price") / F.lag("price").over(order)), "peak": peak})
    fall = F.struct((F.col("price") / F.col("peak.price") - 1).alias("size"), "day", (-F.col("peak.before")).alias("peak"))
    risk = steps.groupBy("ticker").agg(F.count("*").alias("days"), F.stddev_samp("change").alias("volatility"), F.min(fall).alias("fall"))
    fell = F.col("fall.size") < 0
    return risk.select("ticker", "days", F.when(F.col("days") > 2, F.col("volatility")).alias("volatility"), F.col("fall.size").alias("max_drawdown"),
                       F.when(fell, F.date_from_unix_date("fall.peak")).alias("peak_date"), F.when(fell, F.date_from_unix_date("fall.day")).alias("trough_date"))


def yearly_mean_close(df: DataFrame) -> DataFrame:
    """``ticker, year, average, n`` with year the first four characters of the
    date; a group without a usable close keeps a NULL mean and n = 0."""
    return _close_means(df, "year", 4)


def monthly_close_partials(df: DataFrame) -> DataFrame:
    """``ticker, month, average, n`` with month the first seven characters."""
    return _close_means(df, "month", 7)


def yearly_close_via_monthly_partials(df: DataFrame) -> DataFrame:
    """Yearly means formed by merging monthly partial means, count-weighted."""
    monthly = monthly_close_partials(df).withColumn("year", F.substring("month", 1, 4))
    return merge_means(monthly, ["ticker", "year"])


def ticker_mean_close(df: DataFrame) -> DataFrame:
    """``ticker, average, n`` over each stock's whole history."""
    rows = quotes(df).select("ticker", to_number("close").alias("close"))
    return rows.groupBy("ticker").agg(*partial_mean_columns(F.col("close")))


def median_close(df: DataFrame) -> DataFrame:
    """Approximate median close per stock and year (rank error at most
    n / 10000) with the exact count, for groups with a usable close."""
    rows = quotes(df).select("ticker", text_prefix("date", 4).alias("year"), to_number("close").alias("close"))
    rows = rows.filter(F.col("close").isNotNull())
    return rows.groupBy("ticker", "year").agg(
        F.percentile_approx("close", 0.5, MEDIAN_ACCURACY).alias("median"), F.count("close").alias("n")
    )


def _valid_date(c: str):
    text = F.col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def clean_quotes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed good rows and the quarantined raw rows.

    A row is good when its date is a real calendar date written YYYY-MM-DD
    and its close is a number.  Header rows vanish from both outputs.
    """
    rows = quotes(df).withColumn("_date", _valid_date("date")).withColumn("_close", to_number("close"))
    good_flag = F.col("_date").isNotNull() & F.col("_close").isNotNull()
    good = rows.filter(good_flag).select(
        "ticker",
        F.col("_date").alias("trade_date"),
        to_number("open").alias("open"),
        to_number("high").alias("high"),
        to_number("low").alias("low"),
        F.col("_close").alias("close"),
        to_number("adj_close").alias("adj_close"),
        to_whole_number("volume").alias("volume"),
    )
    bad = rows.filter(~good_flag).select("ticker", *QUOTE_FIELDS)
    return good, bad


def read_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads a folder tree of ``TICKER.csv`` files with a header, all fields
    as text, the ticker taken from the file name.  A stock may have several
    files in different subfolders, so large histories can be split."""
    raw = read_csv(spark, folder, text_schema(QUOTE_FIELDS), sep=",", recursive=True)
    ticker = F.regexp_extract(file_text(F.col("_metadata.file_name")), r"^(.*)\.csv$", 1)
    return raw.select(ticker.alias("ticker"), *QUOTE_FIELDS)


# --- table queries ----------------------------------------------------------


def yearly_mean_close_table(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mean close of every stock of price_quotes."""
    return yearly_mean_close(table(spark, base, "price_quotes"))


def yearly_mean_close_by_trade_date_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean close per stock and calendar year of the parsed quote date."""
    return yearly_mean_close_by_trade_date(table(spark, base, "price_quotes"))


def yearly_close_change_table(spark: SparkSession, base: str) -> DataFrame:
    """First and last close of every stock and calendar year, and the change."""
    return yearly_close_change(table(spark, base, "price_quotes"))


def monthly_close_partials_table(spark: SparkSession, base: str) -> DataFrame:
    """Monthly partial means of price_quotes."""
    return monthly_close_partials(table(spark, base, "price_quotes"))


def yearly_close_via_monthly_partials_table(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mean close of price_quotes, merged from monthly partials."""
    return yearly_close_via_monthly_partials(table(spark, base, "price_quotes"))


def ticker_mean_close_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean close of every stock of price_quotes."""
    return ticker_mean_close(table(spark, base, "price_quotes"))


def stock_correlations_table(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of the daily returns of every two stocks of price_quotes."""
    return stock_correlations(table(spark, base, "price_quotes"))


def stock_risk_table(spark: SparkSession, base: str) -> DataFrame:
    """Volatility and deepest fall of every stock of the price_quotes table."""
    return stock_risk(table(spark, base, "price_quotes"))


def clean_quotes_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed good rows of price_quotes."""
    return clean_quotes(table(spark, base, "price_quotes"))[0]


def median_close_table(spark: SparkSession, base: str) -> DataFrame:
    """Approximate yearly median close of price_quotes."""
    return median_close(table(spark, base, "price_quotes"))


# --- file-to-file jobs ------------------------------------------------------


def run_yearly_mean_close(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads per-stock quote CSV files and writes yearly means as CSV with a
    header, replacing earlier output."""
    write_csv(yearly_mean_close(read_quote_files(spark, input_path)), output_path, mode="overwrite")


def run_monthly_close_partials(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Writes monthly partial means as ``ticker<TAB>month<TAB>average<TAB>n``."""
    parts = monthly_close_partials(read_quote_files(spark, input_path))
    write_partials(parts, output_path, ["ticker", "month", "average", "n"])


def run_clean_quotes(spark: SparkSession, quotes_df: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Writes the typed quotes and the quarantined rows as Parquet."""
    good, bad = clean_quotes(quotes_df)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


# --- reference SQL ----------------------------------------------------------

# A close parsed as in to_number: trimmed decimal text, anything else NULL.
_CLOSE = (
    "CASE WHEN regexp_full_match(close, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN CAST(trim(close, ' \t\n\r') AS DOUBLE) END"
)

YEARLY_MEAN_CLOSE_SQL = f"""
SELECT ticker, substr(date, 1, 4) AS year, avg(c) AS average, count(c)::BIGINT AS n
FROM (SELECT ticker, date, {_CLOSE} AS c FROM price_quotes WHERE date <> 'Date')
GROUP BY 1, 2
"""

YEARLY_MEAN_CLOSE_BY_TRADE_DATE_SQL = f"""
SELECT ticker, year(d) AS year, avg(c) AS average, count(c)::BIGINT AS n
FROM (SELECT ticker, {_CLOSE} AS c,
             coalesce(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END,
                      CASE WHEN regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(date, '%Y/%m/%d') END,
                      CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(date, '%m/%d/%Y') END)::DATE AS d
      FROM price_quotes WHERE date <> 'Date')
GROUP BY 1, 2
"""

YEARLY_CLOSE_CHANGE_SQL = f"""
WITH rows AS (
  SELECT ticker, {_CLOSE} AS c,
         coalesce(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END,
                  CASE WHEN regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(date, '%Y/%m/%d') END,
                  CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(date, '%m/%d/%Y') END)::DATE AS d
  FROM price_quotes WHERE date <> 'Date'),
daily AS (SELECT ticker, d, avg(c) AS c FROM rows WHERE d IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2),
years AS (
  SELECT ticker, year(d) AS year, min(d) AS first_date, arg_min(c, d) AS first_close,
         max(d) AS last_date, arg_max(c, d) AS last_close
  FROM daily GROUP BY 1, 2)
SELECT ticker, year, first_date, first_close, last_date, last_close,
       CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS change
FROM years
"""

MONTHLY_CLOSE_PARTIALS_SQL = f"""
SELECT ticker, substr(date, 1, 7) AS month, avg(c) AS average, count(c)::BIGINT AS n
FROM (SELECT ticker, date, {_CLOSE} AS c FROM price_quotes WHERE date <> 'Date')
GROUP BY 1, 2
"""

YEARLY_CLOSE_VIA_MONTHLY_PARTIALS_SQL = YEARLY_MEAN_CLOSE_SQL

TICKER_MEAN_CLOSE_SQL = f"""
SELECT ticker, avg(c) AS average, count(c)::BIGINT AS n
FROM (SELECT ticker, {_CLOSE} AS c FROM price_quotes WHERE date <> 'Date')
GROUP BY 1
"""

CLEAN_PRICE_QUOTES_SQL = f"""
SELECT ticker, d AS trade_date,
       {_CLOSE.replace('close', 'open')} AS open,
       {_CLOSE.replace('close', 'high')} AS high,
       {_CLOSE.replace('close', 'low')} AS low,
       c AS close,
       {_CLOSE.replace('close', 'adj_close')} AS adj_close,
       CASE WHEN regexp_full_match(volume, '\\s*[+-]?[0-9]+\\s*') THEN CAST(trim(volume) AS BIGINT) END AS volume
FROM (SELECT *, {_CLOSE} AS c,
             CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS d
      FROM price_quotes WHERE date <> 'Date')
WHERE d IS NOT NULL AND c IS NOT NULL
"""
