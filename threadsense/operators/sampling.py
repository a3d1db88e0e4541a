"""Repeatable, partition-independent samples, splits and folds.

Each row draws u in [0, 1) from the md5 digest of ``"<seed>:<key>"``, so the
draw depends only on the key and the seed: rows sharing a key always land on
the same side, and re-running on another cluster or partitioning gives the
same rows. Different purposes use different seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsense.functions import keys

SAMPLE_SEED = 42
SPLIT_SEEDS = {"positive": 43, "negative": 44}
FOLD_SEEDS = {"positive": 45, "negative": 46}


def sample_predicate(key: str, fraction: float = 0.2, seed: int = SAMPLE_SEED) -> Column:
    """True for the rows of a keyed Bernoulli sample of ``fraction``."""
    return keys.keyed_uniform(key, seed) < F.lit(float(fraction))


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.2, seed: int = SAMPLE_SEED,
                 u_col: str | None = "u") -> DataFrame:
    """Rows whose keyed draw is below ``fraction``, optionally with the draw itself."""
    if u_col:
        return df.withColumn(u_col, keys.keyed_uniform(key, seed)).where(F.col(u_col) < F.lit(float(fraction)))
    return df.where(sample_predicate(key, fraction, seed))


def split_side(key: str, seed: int, train_fraction: float = 0.5) -> Column:
    """``"train"`` when the keyed draw is below ``train_fraction``, else ``"test"``."""
    return F.when(keys.keyed_uniform(key, seed) < F.lit(float(train_fraction)), F.lit("train")) \
            .otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str, seed: int, train_fraction: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts that together hold every row."""
    u = keys.keyed_uniform(key, seed)
    return df.where(u < F.lit(float(train_fraction))), df.where(u >= F.lit(float(train_fraction)))


def fold_number(key: str, folds: int, seed: int) -> Column:
    """Fold 0..folds-1 of a row, from its keyed draw."""
    return F.least(F.floor(keys.keyed_uniform(key, seed) * F.lit(folds)).cast("int"), F.lit(folds - 1))


def sample_rows(df: DataFrame, fraction: float = 0.2, seed: int = SAMPLE_SEED, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement: keyed (repeatable anywhere) when ``key`` is given,
    else Spark's seeded ``sample``, which repeats only under the same partitioning."""
    if key is not None:
        return df.where(sample_predicate(key, fraction, seed))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_rows(df: DataFrame, weights: tuple[float, ...] = (0.5, 0.5), seed: int = SAMPLE_SEED,
               key: str | None = None) -> list[DataFrame]:
    """Disjoint parts in proportion to ``weights``: keyed ranges of the draw when ``key`` is
    given, else Spark's ``randomSplit``."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = keys.keyed_uniform(key, seed)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        parts.append(df.where((u >= F.lit(lo)) & (u < F.lit(hi))))
        lo = hi
    return parts
