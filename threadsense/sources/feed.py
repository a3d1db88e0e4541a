"""Parsing raw JSON comment lines from the feed into typed records.

A line is valid when it is exactly one JSON object whose ``id`` is a
non-empty string and whose ``created_utc`` and ``retrieved_on`` are JSON
integers. Each line gets the first reason that applies: ``empty`` (no
characters or only white space), ``not_json`` (not one complete JSON object),
``no_id``, ``bad_time``, else ``ok``.

Lines are parsed once into Spark's variant type; the JSON type of every field
is read from the variant, so a quoted number, a float where an integer is
expected, ``false`` in ``edited`` and a JSON ``null`` are all told apart
without leaving the JVM. The line is wrapped as ``[line]`` before parsing, so
trailing text after an object (``{...} junk``) is a syntax error rather than
silently ignored, and a line holding several values is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsense.functions.text import SPACE

REASONS = ["empty", "not_json", "no_id", "bad_time", "ok"]
STRING_FIELDS = ["id", "link_id", "parent_id", "author", "body", "author_flair_text", "forum"]
RECORD_COLUMNS = ["feed_offset", "received_at", "id", "link_id", "parent_id", "author", "body",
                  "created_utc", "retrieved_on", "score", "author_flair_text", "forum", "edited",
                  "stickied"]
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMBER_PATTERN = r"\A-?[0-9]+\z"


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _type(obj: Column, name: str) -> Column:
    return F.schema_of_variant(_field(obj, name))


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def parse_feed(feed: DataFrame, line: str = "line") -> DataFrame:
    """Every feed line with its ``reason`` and the typed record fields (NULL where unusable)."""
    text = F.col(line)
    # The line's own digest, which no line can hold, follows it as a second item: it is only found there
    # if nothing in the line closed the list or added to it.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    # Spark fixes this setting when the column is resolved; a repeated key then has its last value, as in most readers.
    conf = feed.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")
    try:
        staged = feed.withColumn("__wrapped", wrapped)
    finally:
        conf.set(REPEATED_KEYS, before)
    w = F.col("__wrapped")
    single = ((F.size(F.try_variant_get(w, "$", "array<variant>")) == 2)
              & (F.try_variant_get(w, "$[1]", "string") == F.md5(text)))
    first = F.try_variant_get(w, "$[0]", "variant")
    staged = staged.withColumn("__obj", F.when(single & F.schema_of_variant(first).startswith("OBJECT"), first))
    obj = F.col("__obj")
    # The JSON type of every field is read once and kept as a column.
    typed_fields = STRING_FIELDS + ["created_utc", "retrieved_on", "score", "edited", "stickied"]
    staged = staged.select("*", *[_type(obj, f).alias(f"__t_{f}") for f in typed_fields])

    def t(name: str) -> Column:
        return F.col(f"__t_{name}")

    def get(name: str, type_name: str) -> Column:
        return F.try_variant_get(obj, f"$.{name}", type_name)

    score_text = F.when(t("score") == "STRING", get("score", "string"))
    fields = [F.when(t(f) == "STRING", get(f, "string")).alias(f) for f in STRING_FIELDS] + [
        F.when(t("created_utc").isin(*INTEGER_TYPES), get("created_utc", "bigint")).alias("created_utc"),
        F.when(t("retrieved_on").isin(*INTEGER_TYPES), get("retrieved_on", "bigint")).alias("retrieved_on"),
        F.when(t("score").isin(*INTEGER_TYPES), get("score", "bigint"))
         .when(score_text.rlike(NUMBER_PATTERN), score_text.try_cast("bigint")).alias("score"),
        F.when(_is_number(t("edited")), get("edited", "bigint")).alias("edited"),
        F.when(t("stickied") == "BOOLEAN", get("stickied", "boolean")).alias("stickied"),
    ]
    typed = staged.select(*feed.columns, "__obj", *fields)
    blank = text.isNull() | (F.regexp_replace(text, SPACE, "") == "")
    reason = (F.when(blank, F.lit("empty"))
               .when(obj.isNull(), F.lit("not_json"))
               .when(F.col("id").isNull() | (F.col("id") == ""), F.lit("no_id"))
               .when(F.col("created_utc").isNull() | F.col("retrieved_on").isNull(), F.lit("bad_time"))
               .otherwise(F.lit("ok")))
    return typed.withColumn("reason", reason).drop("__obj")


def _by_reason(parsed: DataFrame, ok: bool) -> DataFrame:
    """Lines whose reason is (or is not) ``ok``, parsing each line once.

    ``reason`` depends on the whole parse, so a plain filter on it would be
    moved below the projection that parses the line and repeat the parse inside
    the filter. The filter is applied to a generated copy of the column
    instead, which the optimiser cannot move below the generator.
    """
    tagged = parsed.select("*", F.explode_outer(F.array(F.col("reason"))).alias("__reason"))
    keep = F.col("__reason") == "ok" if ok else F.col("__reason") != "ok"
    return tagged.where(keep).drop("__reason")


def valid_records(parsed: DataFrame) -> DataFrame:
    """The typed records of lines whose reason is ``ok``."""
    return _by_reason(parsed, True).select(*RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Unusable lines with their reason, for the quarantine table."""
    return _by_reason(parsed, False).select("feed_offset", "received_at", "source_file", "line", "reason")


def reject_reasons(parsed: DataFrame) -> DataFrame:
    """Lines per reason with the smallest offset of each, reasons that occur only."""
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                        F.min("feed_offset").alias("first_offset"))
