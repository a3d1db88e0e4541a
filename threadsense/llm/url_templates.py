"""Judge URLs by fixed rules and by path templates learnt for each host.

Paths of one host form a tree of segments. Numbers become wildcards at once, and
so do segments that few URLs share, where a place in the tree has many of them. Templates side by side whose
shares of blocked URLs do not differ by more than chance are judged together.
A template is rejected when the smoothed share of blocked URLs among its
labelled ones is high. Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsense.llm.staging import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ``://`` and the path before any query or fragment; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, with its verdict. A rule like ``example.com/en/`` fits the host, its subdomains and
    paths that start like its own. The rules become one expression, so they should be some hundreds at most."""
    rule = verdict = None
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, rules[text]) if verdict is None else verdict.when(fits, rules[text])
    return (F.lit(None).cast("string"), F.lit(None).cast("string")) if rule is None else (rule, verdict)


def path_segments(path: Column) -> Column:
    """All segments of a path, with runs of digits as wildcards."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "*"), "/")


def learn_templates(shapes: DataFrame, min_urls: int = 20, few_values: int = 10, difference: float = 1.96) -> DataFrame:
    """A template with its smoothed share of blocked URLs for each ``host`` and ``segments``.

    ``shapes`` has these two and the counts ``urls``, ``labelled`` and ``blocked``. Segments with fewer than
    ``min_urls`` URLs become wildcards where more than ``few_values`` of them stand side by side.

    Each round takes the paths below a template on to the next depth at which they have more than ``few_values``
    values, since all segments before it keep their names. Deep paths that differ little thus end in one round.
    """
    tree = stored(shapes.withColumn("template", F.lit("")).withColumn("depth", F.lit(0)), "url-tree")
    unread = F.size("segments") > F.col("depth")
    while not tree.where(unread).isEmpty():
        ahead = F.slice("segments", F.col("depth") + 1, F.size("segments"))
        values = tree.where(unread).select("host", "template", F.posexplode(ahead).alias("ahead", "part")).distinct()
        wide = (values.groupBy("host", "template", "ahead").agg(F.count("*").alias("values")).where(F.col("values") > few_values)
                .groupBy("host", "template").agg(F.min("ahead").alias("ahead")))
        tree = tree.join(wide, ["host", "template"], "left").withColumn("ahead", F.coalesce("ahead", F.size("segments")))
        kept = F.transform(F.slice("segments", F.col("depth") + 1, F.col("ahead")), lambda part: F.concat(F.lit("/"), part))
        tree = (tree.withColumn("template", F.concat("template", F.array_join(kept, "")))
                .withColumn("depth", F.least(F.col("depth") + F.col("ahead"), F.size("segments"))).drop("ahead"))
        tree = stored(tree.withColumn("part", F.get("segments", F.col("depth"))), "url-tree")  # read several times below

        parts = tree.where("part is not null").groupBy("host", "template", "part").agg(F.sum("urls").alias("support"))
        rare = (parts.where(F.col("support") < min_urls).groupBy("host", "template").agg(F.count("*").alias("rare"))
                .where(F.col("rare") > few_values))
        named = parts.join(rare, ["host", "template"], "left").where((F.col("support") >= min_urls) | F.col("rare").isNull())
        tree = tree.join(named.drop("rare"), ["host", "template", "part"], "left")
        name = F.when(F.col("support").isNotNull(), F.col("part")).otherwise("*")
        tree = (tree.withColumn("template", F.when(F.col("part").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name)))
                .withColumn("depth", F.col("depth") + F.col("part").isNotNull().cast("int")).drop("part", "support"))
        tree = stored(tree, "url-tree")
    tree = tree.withColumn("parent", F.regexp_replace("template", r"/[^/]*\z", ""))
    templates = tree.groupBy("host", "parent", "template").agg(*[F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")])

    # Walk along each parent's templates by share of blocked URLs; a significant step starts a new group.
    share = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    order = Window.partitionBy("host", "parent").orderBy("share", "template")
    before = lambda c: F.lag(c).over(order)
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + 2)
                    + before("share") * (1 - before("share")) / (before("labelled") + 2))
    # Templates without labels have nothing to compare and stay out of the groups.
    known = (templates.where("labelled > 0").withColumn("share", share)
             .withColumn("step", F.coalesce(((F.col("share") - before("share")) > difference * spread).cast("int"), F.lit(0)))
             .withColumn("branch", F.sum("step").over(order)))
    merged = known.groupBy("host", "parent", "branch").agg(*[F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")])
    merged = merged.select("host", "parent", "branch", share.alias("purity"), (F.col("labelled") / F.col("urls")).alias("coverage"))
    judged = (known.select("host", "parent", "template", "branch").join(merged, ["host", "parent", "branch"])
              .select("host", "template", "purity", "coverage"))
    return tree.select("host", "segments", "template").join(judged, ["host", "template"], "left")


def judge_urls(df: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url",
               reject_at: float = 0.9, min_urls: int = 20) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides, and its verdict
    is also the label that the host's template learns from. Other URLs are blocked when their
    template's purity (smoothed share of blocked among labelled URLs) is at least ``reject_at``
    and at least half of its URLs are labelled; else they are allowed.

    A null URL or one without ``://`` has an empty host and path, and is judged like any other.
    Repeated rows are each judged. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    urls = df.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled"), path_segments(F.col("path")).alias("segments"))
    shapes = urls.groupBy("host", "segments").agg(F.count("*").alias("urls"), F.count("ruled").alias("labelled"),
                                                  F.count_if(F.col("ruled") == "block").alias("blocked"))
    judged = urls.join(learn_templates(shapes, min_urls), ["host", "segments"], "left")
    learnt = F.when((F.col("purity") >= reject_at) & (F.col("coverage") >= 0.5), "block").otherwise("allow")
    return judged.select(id_column, "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "purity")
