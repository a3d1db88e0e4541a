"""Class probabilities to 0/1 sentiment flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict thresholds of the two heads: a comment is flagged positive when
# P(positive) > 0.2 and negative when P(negative) > 0.25.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25


def flag(p: Column | str, threshold: float) -> Column:
    """1 when ``p`` is strictly above ``threshold``, else 0 (never NULL)."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flags(df: DataFrame, p_pos: str = "p_pos", p_neg: str = "p_neg",
                    pos_threshold: float = POSITIVE_THRESHOLD,
                    neg_threshold: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Add ``is_pos`` and ``is_neg`` from the two heads' class-1 probabilities."""
    return df.withColumn("is_pos", flag(p_pos, pos_threshold)) \
             .withColumn("is_neg", flag(p_neg, neg_threshold))
