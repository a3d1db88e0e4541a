"""Group the spellings of a corpus: link each word to a far more frequent one that is one edit away.

Words are compared through chunks. One word gives two chunks, its halves; the other gives the
grams that stand at the same places, or one further on where it is a letter longer. A single edit
touches one chunk, so the other stands whole in both words. A half alone would bring too many words
together, though. The touched chunk has two halves itself, and the edit leaves one of them alone,
so that one is matched as well. What is left to differ is about a quarter of the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsense.llm.staging import stored
from threadsense.operators.chains import chain_ends
from threadsense.operators.text import explode_terms

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(df: DataFrame, text_column: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` for every run of at least ``shortest`` letters, A-Z in lower case, that occurs ``fewest`` times."""
    runs = F.regexp_extract_all(F.translate(text_column, CAPITALS, SMALL), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return explode_terms(df.select(runs.alias("words")), "words", "word").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _unedited(longer: int) -> Column:
    """For each quarter of a word that an edit may fall in: the other chunk and the rest of its own, which then stand unchanged.

    With ``longer`` = 1 these are the grams of a word that has one more letter in that quarter than the word giving the chunks.
    """
    size = F.char_length("word") - longer
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*[F.struct(size.alias("size"), F.lit(k).alias("quarter"), F.concat(
        F.substring("word", F.lit(1), a.cast("int")), F.substring("word", (b + 1 + longer).cast("int"), F.char_length("word"))).alias("rest"))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``words`` that one inserted, deleted or replaced code point tells apart, with their counts, each once."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(_unedited(0)))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(F.concat(_unedited(0), _unedited(1))))
    # Spark judges the size of this join's sides by the stored words, which are far smaller than their chunks; merging never gathers a side in one place.
    other = (F.char_length("b") > F.char_length("a")) | (F.col("a") < F.col("b"))
    return (chunks.hint("merge").join(grams, ["size", "quarter", "rest"]).where(other & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def spelling_variants(df: DataFrame, text_column: str = "text", shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts (see ``count_words``): ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word one edit away, the first in the alphabet among equals, if it is at
    least ``ratio`` times as frequent; else null, as is its count ``form_n``. ``root`` is where the forms of
    forms end, the word itself if it has none. ``n_near`` counts the words one edit away. Null and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = stored(count_words(df, text_column, shortest, fewest), "words")
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionAll(
        pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    linked = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    ends = chain_ends(linked.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next")))
    return (linked.join(ends.select(F.col("node").alias("word"), F.col("end").alias("root")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
