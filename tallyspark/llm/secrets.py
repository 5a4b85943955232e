"""Secrets in texts, told apart by who else has them.

Regular expressions find candidates.  Each candidate value is then counted
over the whole corpus: a value that several owners have is a widely copied
example, a value that one or two have is taken for a live credential.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import numbered, stored
from tallyspark.plans.tables import table

# A private key from its BEGIN line through the END line of the same type.  One
# without that line goes on to the next such mark or the end of the text, but a
# BEGIN line that is only quoted, with neither a line break nor a key after it, stands alone.
KEY_BODY = r"(?:(?!-----(?:BEGIN|END)\x20)[\s\S])*+"
PRIVATE_KEY = (rf"-----BEGIN\x20([A-Z\x20]{{0,20}})PRIVATE\x20KEY-----(?:{KEY_BODY}-----END\x20\1PRIVATE\x20KEY-----"
               rf"|(?=\x20*(?:[\r\n]|\\+[rn]|[A-Za-z0-9+/]{{16}})){KEY_BODY})?")

# Per kind: pattern, group that holds the value, least length of the value.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "issued": (r"gh[pousr]_[A-Za-z0-9]{36,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}|" + PRIVATE_KEY, 0, 1),
}
BASE = ("assign", "access", "hex")
SHARED_BY = 3  # a value that so many owners have is an example
PART = 256  # spans that are put together at once
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def in_parts(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """All that ``step`` collects over ``items``.  It takes and returns a struct
    of ``at`` and an array ``out``, of type ``kind``, that grows.  An array is
    copied whenever it grows, so it is started anew for every PART items."""
    none = F.array().cast(f"array<{kind}>")
    parts = let(items, lambda whole: F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / PART)), lambda i: F.slice(whole, (i * PART + 1).cast("int"), PART)))

    def part(seen: Column, items: Column) -> Column:
        found = F.aggregate(items, F.struct(seen["at"].alias("at"), none.alias("out")), step)
        return let(found, lambda f: F.struct(f["at"].alias("at"), F.concat(seen["out"], F.array(f["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(parts, start, part, lambda seen: F.flatten(seen["out"]))


def spans_of(text: Column, kind: str) -> Column:
    """All matches of one kind as an array of spans in code points.  Splitting
    by the pattern gives the text between the matches, whose lengths give the
    positions.  Matches whose value is too short are dropped afterwards, so
    they still use up their text."""
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.coalesce(part["found"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value"))
        kept = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(seen["out"], F.array(span))).otherwise(seen["out"]).alias("out"))

    return F.when(text.rlike(pattern), in_parts(parts, SPAN, add)).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def verdicts(found: DataFrame) -> DataFrame:
    """``(value_hash, owners, repositories, shared)`` of every candidate value
    in ``found`` (``owner``, ``repository``, ``spans``).  Repeats are summed
    away per owner and repository before the values meet."""
    each = found.select("owner", "repository", F.explode("spans").alias("span")).select(
        "owner", "repository", F.sha2("span.value", 256).alias("value_hash")).distinct()
    by_owner = each.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")).withColumn(
        "shared", F.col("owners") >= SHARED_BY)


def find_secrets(docs: DataFrame, doc: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """``(doc, spans, live, shared)`` for every row of ``docs``: all spans in
    order of their start, and how many of them hold owner-specific or widely
    copied values.

    NULL texts count as empty, and a NULL owner as one owner.  ``doc`` must
    tell rows apart; rows that repeat it share the sum of their verdicts.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*(spans_of(whole, kind) for kind in KINDS)))
    found = stored(docs.select(F.col(doc).alias("doc"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                               spans.alias("spans")), "secrets")
    values = found.select("doc", F.explode("spans").alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
    judged = values.join(verdicts(found), "value_hash").groupBy("doc").agg(
        F.count_if(~F.col("shared")).alias("live"), F.count_if("shared").alias("shared"),
        F.collect_set(F.when(F.col("shared"), F.col("span.value"))).alias("examples"))
    return found.select("doc", "spans").join(judged, "doc", "left").fillna(0, ["live", "shared"])


def document_secrets_table(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, all
    spans, and how many are live or widely shared."""
    found = find_secrets(table(spark, base, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("doc").alias("doc_id"), *map(count, BASE), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.col("live").alias("n_live"), F.col("shared").alias("n_shared"))


def masked(text: Column, spans: Column, examples: Column) -> Column:
    """``text`` with a mark in place of the value of every span.  A value that
    begins inside an earlier one is masked from that one's end on."""
    kind = "struct<after:int,start:int,end:int,example:boolean>"

    def add(seen: Column, span: Column) -> Column:
        start = F.greatest(seen["at"], span["end"] - F.length(span["value"]))
        cut = F.struct(seen["at"].alias("after"), start.alias("start"), span["end"].alias("end"),
                       F.array_contains(examples, span["value"]).alias("example"))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.when(span["end"] <= seen["at"], seen["out"]).otherwise(
            F.concat(seen["out"], F.array(cut))).alias("out"))

    def piece(part: Column) -> Column:
        # the stretch of text that a part covers is cut out once, then its cuts are
        first = part[0]["after"]
        stretch = F.substring(text, first + 1, F.element_at(part, -1)["end"] - first)
        return let(stretch, lambda s: F.array_join(F.transform(part, lambda c: F.concat(
            F.substring(s, c["after"] - first + 1, c["start"] - c["after"]), F.when(c["example"], "<example>").otherwise("<secret>"))), ""))

    def whole(cuts: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(cuts) - 1) / PART)), lambda i: F.slice(cuts, (i * PART + 1).cast("int"), PART))
        return F.concat(F.array_join(F.transform(parts, piece), ""), F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text)))

    return let(in_parts(spans, kind, add), whole)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``, ``source``, ``n_chars`` and any others) with every
    secret value replaced: ``<secret>`` for a live one, ``<example>`` for a
    widely copied one.  Texts without a secret stay as they are.  Every row is
    masked, whatever its id."""
    rows = numbered(docs)
    found = find_secrets(rows, "row", "whole.text", "whole.source", "row").filter(F.size("spans") > 0)
    text = masked(F.col("whole.text"), F.col("spans"), F.col("examples"))
    changed = rows.join(found.withColumnRenamed("doc", "row"), "row", "left").withColumn("clean", F.when(F.col("spans").isNotNull(), text))
    new = {"text": F.coalesce("clean", "whole.text"), "n_chars": F.coalesce(F.length("clean"), "whole.n_chars").cast(docs.schema["n_chars"].dataType)}
    return changed.select(*(new[c].alias(c) if c in new else F.col("whole")[c].alias(c) for c in docs.columns))
