"""Text cleaning as DataFrame steps.

The cleaned tokens are projected once (as an array, or joined by ``_`` as the
gram text) before any n-gram is formed, so the cleaning work runs once per row
even though every n-gram order reads the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.functions import text as tx


def with_tokens(df: DataFrame, col: str = "body", out: str = "tokens") -> DataFrame:
    """Add the token array of a raw text column (steps 1 to 4 of the cleaner)."""
    return df.withColumn(out, tx.tokenize(tx.clean(col)))


def with_term_bag(df: DataFrame, col: str = "body", out: str = "terms",
                  pad_empty: bool = True, keep_text: bool = False) -> DataFrame:
    """Add the term bag of a raw text column: 1-, 2- then 3-grams, repeats kept.

    With ``pad_empty`` an order that has no grams contributes one ``""``, so
    the empty string is itself a term marking rows without, say, a trigram.
    The raw text column is dropped unless ``keep_text``.
    """
    gt = f"__{out}_gram_text"
    g = [f"__{out}_g{n}" for n in (1, 2, 3)]
    staged = df.withColumn(gt, tx.gram_text(tx.tokenize(tx.clean(col))))
    # Each gram list is projected once: padding reads it twice (its size and
    # its value), and the optimiser keeps a projected column rather than
    # repeating an expensive expression.
    grams = staged.select("*", *[tx.ngrams_from_gram_text(gt, n).alias(g[n - 1]) for n in (1, 2, 3)])
    bag = grams.withColumn(out, tx.term_bag_from_grams(F.col(g[0]), F.col(g[1]), F.col(g[2]), pad_empty))
    bag = bag.drop(gt, *g)
    return bag if keep_text or col == out else bag.drop(col)


def sanitize(df: DataFrame, col: str = "body") -> DataFrame:
    """The whole cleaner: adds ``parsed_text``, ``unigrams``, ``bigrams``, ``trigrams`` strings."""
    tok, gt = "__sanitize_tokens", "__sanitize_gram_text"
    staged = with_tokens(df, col, tok).withColumn(gt, tx.gram_text(tok))
    return staged.select(
        *[c for c in df.columns],
        tx.parsed_text(tok).alias("parsed_text"),
        *[tx.joined(tx.ngrams_from_gram_text(gt, n)).alias(name)
          for n, name in ((1, "unigrams"), (2, "bigrams"), (3, "trigrams"))],
    )


def term_document_frequency(df: DataFrame, terms: str = "terms", min_df: int = 1) -> DataFrame:
    """Rows per term (each row counts a term once), keeping terms in ``min_df`` rows or more.

    Each row's terms are de-duplicated inside the row before the explode, so
    the shuffle carries one record per (row, distinct term); the aggregation is
    partial on the map side, so a very common term costs one record per task.
    """
    return (explode_terms(df.select(terms), terms, "term", distinct=True)
              .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
              .where(F.col("doc_freq") >= F.lit(min_df)))


def explode_terms(df: DataFrame, terms: str = "terms", out: str = "term",
                  distinct: bool = False) -> DataFrame:
    """One row per term of each row's bag (per distinct term with ``distinct``).

    Uses an outer explode followed by a filter on the generated column: an
    inner explode makes the optimiser infer a ``size(bag) > 0`` filter and push
    it below the projection, which would inline (and so repeat) the whole
    text-cleaning expression. A filter on the generator's output cannot move
    below it, so the cleaner runs once per row.
    """
    arr = F.array_distinct(F.col(terms)) if distinct else F.col(terms)
    keep = [c for c in df.columns if c != terms]
    return df.select(*keep, F.explode_outer(arr).alias(out)).where(F.col(out).isNotNull())
