"""Comment-level steps: de-duplication, corpus building and label joins.

Snapshots hold several versions of a comment (crawler replays and later
re-reads). Every step here works on the latest retrieved version, chosen by
an aggregation on ``id`` that is combined on the map side, so a comment that
was replayed many times costs one record per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsense.functions import keys
from threadsense.operators import text as text_ops

COMMENT_COLUMNS = [
    "id", "link_id", "parent_id", "author", "body", "created_utc", "retrieved_on", "score",
    "author_flair_text", "forum", "controversiality", "gilded", "edited", "distinguished",
    "stickied",
]

CORPUS_COLUMNS = [
    "comment_id", "link_id", "body", "created_utc", "title", "author_flair_text",
    "submission_score", "comments_score",
]


def latest_versions(df: DataFrame, key: str = "id", order: list[str] | None = None,
                    count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest.

    ``order`` defaults to ``["retrieved_on"]``; extra order columns break ties.
    With ``count_as`` the number of input rows per key is added.
    """
    order = order or ["retrieved_on"]
    payload = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("__latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"__latest.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_comments(comments: DataFrame, with_copies: bool = True) -> DataFrame:
    """The most recently retrieved version of each comment, with its copy count."""
    cols = [c for c in COMMENT_COLUMNS if c in comments.columns]
    return latest_versions(comments.select(*cols), "id", ["retrieved_on"],
                           "copies" if with_copies else None)


def usable_body(body: Column | str = "body", marker: str = "/s", quote: str = "&gt") -> Column:
    """Body present, free of the sarcasm marker anywhere, and not led by a quote.

    Both tests are case-sensitive and on the raw text, so ``/S`` stays, URLs
    holding ``/s`` go, and only a body that starts exactly with ``&gt`` counts
    as quote-led.
    """
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & ~b.contains(marker) & ~b.startswith(quote)


def drop_sarcasm(df: DataFrame, col: str = "body", marker: str = "/s") -> DataFrame:
    """Drop rows whose raw text holds ``marker`` anywhere (case-sensitive); NULL text drops too."""
    return df.where(~F.col(col).contains(marker))


def drop_quotes(df: DataFrame, col: str = "body", prefix: str = "&gt") -> DataFrame:
    """Drop rows whose raw text starts with ``prefix``; NULL text drops too."""
    return df.where(~F.col(col).startswith(prefix))


def attach_posts(comments: DataFrame, posts: DataFrame, tag: str = "t3_") -> DataFrame:
    """Inner join of comments to their posts on the link id with every ``tag`` removed.

    Orphan comments and NULL link ids drop. The join is an equi-join on a
    computed key, so Spark picks a hash join; adaptive execution broadcasts
    the post side only when its measured size is under the threshold and
    splits a megathread's skewed partition otherwise.
    """
    c = comments.withColumn("__post_key", keys.post_key("link_id", tag))
    p = posts.select(F.col("id").alias("__post_id"), "title",
                     F.col("score").alias("submission_score"))
    return c.join(p, c["__post_key"] == p["__post_id"], "inner").drop("__post_key", "__post_id")


def comment_post_corpus(latest: DataFrame, posts: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The analysis corpus: usable latest comments with their post's title and score, and ``also`` these of their columns."""
    kept = latest.where(usable_body("body"))
    joined = attach_posts(kept, posts)
    return joined.select(
        F.col("id").alias("comment_id"), "link_id", "body", "created_utc", "title",
        "author_flair_text", "submission_score", F.col("score").alias("comments_score"), *also,
    )


def corpus_from_snapshots(comments: DataFrame, posts: DataFrame,
                          keep: Column | None = None, with_body: bool = True,
                          columns: list[str] = CORPUS_COLUMNS) -> DataFrame:
    """Corpus straight from the raw snapshot.

    ``keep`` is an optional predicate on the comment ``id`` alone (such as a
    keyed sample); it is applied before de-duplication so the aggregation,
    the join and the text work only see the kept comments. Bodies are judged
    before de-duplication too, and unusable ones are not shuffled; without
    ``with_body`` none is, and the result has no body. ``columns`` are those of
    the result: values that only other columns need are not shuffled either.
    """
    raw = comments if keep is None else comments.where(keep)
    raw = raw.select("id", "link_id", F.when(usable_body("body"), F.col("body") if with_body else F.lit("")).alias("body"),
                     "created_utc", "retrieved_on", "score", "author_flair_text")
    for source, column in (("created_utc", "created_utc"), ("score", "comments_score"), ("author_flair_text", "author_flair_text")):
        if column not in columns:
            raw = raw.withColumn(source, F.lit(None).cast(raw.schema[source].dataType))
    latest = latest_comments(raw, with_copies=False)
    corpus = comment_post_corpus(latest, posts).select(*columns)
    return corpus if with_body else corpus.drop("body")


def labelled_comments(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Label rows joined to the latest body of the comment they name, exact id match.

    Comments are first reduced to those named by some label (a semi join,
    broadcast when the label ids are small), so only labelled comments are
    de-duplicated.
    """
    label_ids = labels.select(F.col("input_id").alias("__lid")).where(F.col("__lid").isNotNull())
    named = comments.select("id", "body", "retrieved_on").join(
        label_ids, F.col("id") == F.col("__lid"), "left_semi")
    latest = latest_comments(named, with_copies=False)
    joined = labels.join(latest, labels["input_id"] == latest["id"], "inner")
    return joined.select("input_id", "labeldem", "labelgop", "labeldjt", "body")


def labelled_term_bags(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Labelled comments with a non-NULL body turned into term bags (column ``terms``)."""
    rows = labelled_comments(labels, comments).where(F.col("body").isNotNull())
    return text_ops.with_term_bag(rows, "body", "terms")


def head_targets(labels: DataFrame, target: str = "labeldjt") -> DataFrame:
    """The two one-vs-rest targets: 1 for ``target`` = 1 (positive) or -1 (negative)."""
    return labels.select(
        "input_id", target,
        binarize(target, 1).alias("label_pos"),
        binarize(target, -1).alias("label_neg"),
    )


def binarize(col: str, value: int) -> Column:
    """1 where ``col`` equals ``value``, else 0 (NULL included)."""
    return F.when(F.col(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


MERGED_COLUMNS = ["id", "link_id", "author", "body", "created_utc", "retrieved_on", "score",
                  "author_flair_text", "forum", "origin"]


# The newest version of a comment is the one retrieved last; on a tie a feed record beats the snapshot's, then the later one counts.
VERSION_ORDER = ["retrieved_on", "__source", "__offset"]


def all_versions(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Every snapshot row and every feed record, with the columns of ``VERSION_ORDER``."""
    value_cols = [c for c in MERGED_COLUMNS if c not in ("id", "origin")]
    base_origin = F.col("origin") if "origin" in snapshot.columns else F.lit("snapshot")
    base = snapshot.select("id", *value_cols, base_origin.alias("origin"),
                           F.lit(0).alias("__source"), F.lit(-1).cast("long").alias("__offset"))
    incoming = records.select("id", *value_cols, F.lit("feed").alias("origin"),
                              F.lit(1).alias("__source"), F.col("feed_offset").alias("__offset"))
    return base.unionByName(incoming)


def merge_latest(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert feed records into a comment snapshot: one row per id, latest retrieved version.

    A snapshot that is itself a merge result keeps its ``origin`` column, so merging the
    same feed again changes nothing. The choice is one grouped aggregation, so
    the result does not depend on arrival order or batch boundaries.
    """
    return latest_versions(all_versions(snapshot, records), "id", VERSION_ORDER).select(*MERGED_COLUMNS)


def label_agreement(labels: DataFrame, targets: tuple[str, ...] = ("labeldem", "labelgop", "labeldjt")) -> DataFrame:
    """How far repeated labels of a comment agree, for each target: observed agreement and Krippendorff's alpha (nominal).

    Only labels -1, 0 and 1 count, and only comments with two or more of them. Both follow from how often
    each comment got each value, so no pairs are formed. Values that cannot be computed are NULL.
    """
    values = (-1, 0, 1)
    counts = labels.where("input_id is not null").groupBy("input_id").agg(
        *[F.count_if(F.col(t) == v).alias(f"{t} {v}") for t in targets for v in values])

    def one(target):
        own = [F.col(f"{target} {v}") for v in values]
        m = own[0] + own[1] + own[2]
        equal = sum((c * (c - 1) for c in own), F.lit(0)) / (m - 1)
        add = lambda x: F.coalesce(F.sum(F.when(m > 1, x)), F.lit(0))
        return F.struct(F.lit(target).alias("target"), F.count_if(m > 1).alias("comments"), add(m).alias("labels"),
                        add(equal).alias("equal"), *[add(c).alias(f"n{k}") for k, c in enumerate(own)])

    n = F.col("labels")
    chance = sum((F.col(f"n{k}") * (F.col(f"n{k}") - 1) for k in range(3)), F.lit(0)) / (n * (n - 1))
    agreement = F.when(n > 0, F.col("equal") / n)
    return (counts.agg(F.array(*map(one, targets)).alias("found")).select(F.inline("found"))
            .select("target", "comments", "labels", agreement.alias("agreement"),
                    F.when((n > 0) & (chance < 1), 1 - (1 - agreement) / (1 - chance)).alias("alpha")))
