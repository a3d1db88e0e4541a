"""Sentiment by place in the discussion: how deep a reply stands, who wrote it, and whether it was removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.functions import keys
from threadsense.operators import comments as cm
from threadsense.operators import rates
from threadsense.operators.chains import chain_ends

REMOVED, DELETED = "[removed]", "[deleted]"


def reply_depths(comments: DataFrame) -> DataFrame:
    """``id`` and ``depth`` of every comment whose parents lead up to a post: 0 for replies to the post itself.

    ``comments`` has one row per ``id`` with its ``parent_id``. Comments in loops of parents, or below a
    missing or unreadable one, are left out.
    """
    top = comments.where(F.col("parent_id").startswith("t3_")).select(F.col("id").alias("end"))
    replies = comments.where(F.col("parent_id").startswith("t1_"))
    ends = chain_ends(replies.select(F.col("id").alias("node"), F.substring("parent_id", 4, 1 << 30).alias("next")))
    below = ends.join(top, "end").select(F.col("node").alias("id"), F.col("steps").cast("int").alias("depth"))
    return below.unionAll(top.select("end", F.lit(0)))


def rates_by_depth(scored: DataFrame, depths: DataFrame) -> DataFrame:
    """Rates and comment count per depth of reply; comments without a depth share a row with a NULL one."""
    placed = scored.join(depths.withColumnRenamed("id", "comment_id"), "comment_id", "left")
    return rates.sentiment_rates(placed, ["depth"], "n").orderBy("depth")


def author_consistency(scored: DataFrame, nobody: str = DELETED) -> DataFrame:
    """Per UTC day: authors, and the shares of them with both flags, in one comment or only in different ones.

    ``scored`` also has ``author``; the name ``nobody`` stands for many people and is left out.
    """
    by_author = (scored.where(F.col("author") != nobody).groupBy(keys.utc_date("created_utc").alias("date_created"), "author")
                 .agg((F.max("is_pos") * F.max("is_neg")).alias("both"), F.max(F.col("is_pos") * F.col("is_neg")).alias("mixed")))
    return (by_author.groupBy("date_created").agg(
        F.count("*").alias("authors"), F.avg("both").alias("both_flags"), F.avg("mixed").alias("mixed_comment"),
        F.avg(F.col("both") - F.col("mixed")).alias("mixed_author")).orderBy("date_created"))


def removal_bias(versions: DataFrame, posts: DataFrame) -> DataFrame:
    """Rates of removed, deleted and kept comments, each judged by its last readable version.

    ``versions`` comes from ``comments.all_versions``, with both flags for each version's own body. Comments that never
    had a readable body, whose readable body is not usable or whose post is unknown are left out.
    """
    fate = F.when(F.col("body") == REMOVED, "removed").when(F.col("body") == DELETED, "deleted").otherwise("kept")
    # Each body is reduced to what is asked of it before the versions of a comment are brought together.
    judged = versions.select(
        "id", F.struct(*cm.VERSION_ORDER).alias("version"), fate.alias("fate"), (F.col("body").isNotNull() & (fate == "kept")).alias("readable"),
        F.struct(cm.usable_body("body").alias("usable"), keys.post_key("link_id").alias("post"), "is_pos", "is_neg").alias("text"))
    latest = judged.groupBy("id").agg(F.max_by("fate", "version").alias("fate"),
                                      F.max_by("text", F.when(F.col("readable"), F.col("version"))).alias("text"))
    kept = latest.where("text.usable").select("fate", "text.*").join(posts.select(F.col("id").alias("post")), "post", "left_semi")
    return rates.sentiment_rates(kept, ["fate"], "comments")
