"""Meteorite landing jobs: mean mass per class, counts per year.

Masses arrive as text.  A mass is usable when its trimmed text is a decimal
number (``NaN``, ``0,4`` and empty are not); 0 is a usable mass.  The class is
``recclass`` exactly as given, an empty one counted as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark.functions.values import four_digit_year, to_number
from tallyspark.operators.aggregate import count_by, partial_mean_columns
from tallyspark.operators.shaping import drop_header_rows, drop_missing, project, replace_value, select_positions
from tallyspark.operators.topk import top_k
from tallyspark.plans.tables import table
from tallyspark.sources.delimited import read_csv, read_delimited, write_csv

TOP_K = 20
# Relative rank error accepted by the approximate quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10000
# Columns of a landing record, in file order.
LANDING_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("landing_id", LongType()),
        StructField("name_type", StringType()),
        StructField("recclass", StringType()),
        StructField("mass_g", StringType()),
        StructField("fall", StringType()),
        StructField("year", StringType()),
        StructField("reclat", StringType()),
        StructField("reclong", StringType()),
    ]
)


def masses(df: DataFrame) -> DataFrame:
    """``category, mass`` for the rows with a usable mass."""
    classed = replace_value(df, "", None, ["recclass"])
    return drop_missing(project(classed, {"category": F.col("recclass"), "mass": to_number("mass_g")}), "mass")


def class_mean_mass(df: DataFrame) -> DataFrame:
    """``category, average, n``; a class without a usable mass is absent."""
    return masses(df).groupBy("category").agg(*partial_mean_columns(F.col("mass")))


def heaviest_classes(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k classes with the largest mean mass, largest first."""
    return top_k(class_mean_mass(df), "category", "average", k)


def class_mean_mass_of_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Class mean mass of raw ``;``-separated lines read without quoting:
    every ``;`` splits, header lines are recognised by their first field, the
    class is field 3 (empty is an ordinary class) and the mass field 4."""
    fields = F.split(F.col(value), ";", -1)
    rows = lines.select(fields.alias("f")).filter(
        (F.size("f") >= 5) & ~F.get("f", 0).eqNullSafe("name") & (F.get("f", 4) != "")
    )
    parsed = select_positions(rows, {"category": 3, "mass": 4}, "f").withColumn("mass", to_number("mass"))
    return drop_missing(parsed, "mass").groupBy("category").agg(*partial_mean_columns(F.col("mass")))


def landings_per_year(df: DataFrame) -> DataFrame:
    """``year, n`` landings per four-digit year, NULL year included."""
    rows = drop_header_rows(df, "name", "name").select(four_digit_year("year").alias("year"))
    return count_by(rows, "year", "n")


def mass_quantiles(df: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the mass per class (rank
    error at most n / 10000) with the exact count."""
    q = F.percentile_approx("mass", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = masses(df).groupBy("category").agg(q.alias("_q"), F.count("mass").alias("n"))
    return agg.select("category", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"), "n")


def clean_landings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows with a usable mass, and the quarantined raw rows without
    one.  Header rows (name ``name``) vanish from both."""
    rows = drop_header_rows(df, "name", "name").withColumn("_mass", to_number("mass_g"))
    good = rows.filter(F.col("_mass").isNotNull()).select(
        "name",
        "landing_id",
        F.nullif(F.col("recclass"), F.lit("")).alias("recclass"),
        F.col("_mass").alias("mass_g"),
        "fall",
        four_digit_year("year").alias("year"),
        to_number("reclat").alias("reclat"),
        to_number("reclong").alias("reclong"),
    )
    bad = rows.filter(F.col("_mass").isNull()).drop("_mass")
    return good, bad


def heaviest_landings(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """``name, landing_id, recclass, mass_g, fall, year``: the k landings with
    the largest usable mass, largest first; ties by name, then id."""
    good, _ = clean_landings(df)
    order = [F.col("mass_g").desc(), F.col("name").asc(), F.col("landing_id").asc_nulls_first()]
    return good.select("name", "landing_id", "recclass", "mass_g", "fall", "year").orderBy(*order).limit(k)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads ``;``-separated landing files with a header, quote-aware, all
    fields text except the whole-number id."""
    return read_csv(spark, folder, LANDING_SCHEMA, sep=";")


# --- table queries ----------------------------------------------------------


def class_mean_mass_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per class of the meteorites table."""
    return class_mean_mass(table(spark, base, "meteorites"))


def heaviest_landings_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 heaviest landings of the meteorites table."""
    return heaviest_landings(table(spark, base, "meteorites"))


def heaviest_classes_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 classes of the meteorites table with the largest mean mass."""
    return heaviest_classes(table(spark, base, "meteorites"))


def landings_per_year_table(spark: SparkSession, base: str) -> DataFrame:
    """Landings per year of the meteorites table."""
    return landings_per_year(table(spark, base, "meteorites"))


def mass_quantiles_table(spark: SparkSession, base: str) -> DataFrame:
    """Approximate mass quantiles per class of the meteorites table."""
    return mass_quantiles(table(spark, base, "meteorites"))


def clean_landings_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed rows of the meteorites table that have a usable mass."""
    return clean_landings(table(spark, base, "meteorites"))[0]


# --- file-to-file jobs ------------------------------------------------------


def run_class_mean_mass(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads ``;``-separated landing files and writes the class means as CSV
    with a header, replacing earlier output."""
    write_csv(class_mean_mass(read_landing_files(spark, input_path)), output_path, mode="overwrite")


def run_class_mean_mass_split_fields(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The same means with every ``;`` splitting and quotes ignored."""
    lines = read_delimited(spark, input_path, ";").select("value")
    write_csv(class_mean_mass_of_lines(lines), output_path, mode="overwrite")


def run_clean_landings(spark: SparkSession, landings: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Writes the typed landings and the quarantined rows as Parquet."""
    good, bad = clean_landings(landings)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


# --- reference SQL ----------------------------------------------------------

# A text value parsed as in to_number: trimmed decimal text, anything else NULL.
_NUM = (
    "CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN CAST(trim({x}, ' \t\n\r') AS DOUBLE) END"
)
_YEAR = (
    "CAST(CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year "
    "WHEN regexp_matches(split_part(year, ' ', 1), '/[0-9]{4}$') "
    "THEN regexp_extract(split_part(year, ' ', 1), '([0-9]{4})$', 1) END AS INTEGER)"
)

CLASS_MEAN_MASS_SQL = f"""
SELECT category, avg(m) AS average, count(m)::BIGINT AS n
FROM (SELECT nullif(recclass, '') AS category, {_NUM.format(x='mass_g')} AS m FROM meteorites)
WHERE m IS NOT NULL GROUP BY 1
"""

HEAVIEST_CLASSES_SQL = CLASS_MEAN_MASS_SQL + "ORDER BY average DESC, category ASC NULLS FIRST LIMIT 20"

CLASS_MEAN_MASS_SPLIT_FIELDS_SQL = f"""
WITH lines AS (
  SELECT string_split(concat_ws(';', coalesce(name, ''), coalesce(CAST(landing_id AS VARCHAR), ''),
         coalesce(name_type, ''), coalesce(recclass, ''), coalesce(mass_g, ''), coalesce(fall, ''),
         coalesce(year, ''), coalesce(reclat, ''), coalesce(reclong, '')), ';') AS f
  FROM meteorites),
rows AS (SELECT f[4] AS category, {_NUM.format(x='f[5]')} AS m FROM lines
         WHERE len(f) >= 5 AND f[1] <> 'name' AND f[5] <> '')
SELECT category, avg(m) AS average, count(m)::BIGINT AS n FROM rows WHERE m IS NOT NULL GROUP BY 1
"""

LANDINGS_PER_YEAR_SQL = f"""
SELECT {_YEAR} AS year, count(*)::BIGINT AS n FROM meteorites WHERE name <> 'name' GROUP BY 1
"""

CLEAN_METEORITES_SQL = f"""
SELECT name, landing_id, nullif(recclass, '') AS recclass, {_NUM.format(x='mass_g')} AS mass_g, fall,
       {_YEAR} AS year, {_NUM.format(x='reclat')} AS reclat, {_NUM.format(x='reclong')} AS reclong
FROM meteorites WHERE name <> 'name' AND {_NUM.format(x='mass_g')} IS NOT NULL
"""

HEAVIEST_LANDINGS_SQL = f"""
SELECT name, landing_id, recclass, mass_g, fall, year FROM ({CLEAN_METEORITES_SQL})
ORDER BY mass_g DESC, name ASC, landing_id ASC NULLS FIRST LIMIT 20
"""
