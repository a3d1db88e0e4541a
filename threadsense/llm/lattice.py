"""Score texts by the probability of all their segmentations into known pieces.

An existing piece vocabulary gives the pieces and, by its scores, their first
weights; expectation maximisation over the corpus's distinct words then fits
them. A word's probability is the sum over every way to cut it into pieces,
found by a forward recursion in log space. A word that the corpus holds has one
more way, as a whole, which weighs as much as it is frequent. A text is its words
and one end.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches, small_batches
from threadsense.llm.staging import stored
from threadsense.llm.words import as_bytes, mix

#: Words whose values every task holds; the others are joined. Their bytes are bounded by this and MAX_COMMON_BYTES.
COMMON_WORDS = 100_000
MAX_COMMON_BYTES = 64
HELD_WORDS = 400_000
_LONG_WORD = 4096
#: Bytes of the words that are worked on together.
_GROUP_BYTES = 1_280_000
_SALT = np.uint64(0x9E3779B97F4A7C15)


def read_weights(path: str) -> dict[bytes, float]:
    """Pieces as lower-case UTF-8 (a space marks a word's start) with weights that sum to one.

    Scores that are log probabilities are used as such. A merge-ordered vocabulary
    has falling whole numbers instead; there the n-th piece weighs 1 / (n + 10).
    Every single byte is a piece, so that no word is impossible.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i).replace("▁", " ").encode(), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = [(p, s) for p, s in pieces if p == p.lower() and b" " not in p[1:]]
    ordered = all(s == int(s) for _, s in pieces)
    weights = {bytes([b]): 1e-7 for b in range(256)}
    for piece, score in pieces:
        weights[piece] = weights.get(piece, 0) + (1 / (10 + min(-score, 1e6)) if ordered else float(np.exp(score)))
    total = sum(weights.values())
    return {p: w / total for p, w in weights.items()}


class Lattice:
    """All segmentations of words into weighted pieces; words of one length are worked on together."""

    def __init__(self, weights: dict[bytes, float]):
        self.pieces = list(weights)
        self.logs = np.append(np.log(np.array(list(weights.values()))), -np.inf)
        self.ids = {p: i for i, p in enumerate(self.pieces)}
        self.sizes = sorted({len(p) for p in self.pieces})
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * _SALT)
        self.up = np.multiply.accumulate(np.array([1] + [0x5851F42D4C957F2D] * 127, dtype=np.uint64))
        self.tables = {}
        for size in self.sizes:
            own = [i for i, p in enumerate(self.pieces) if len(p) == size]
            keys = self._keys(np.array([list(self.pieces[i]) for i in own], dtype=np.uint8), size)[:, 0]
            order = np.argsort(keys)
            self.tables[size] = keys[order], np.array(own, dtype=np.int32)[order]

    def _keys(self, rows: np.ndarray, size: int) -> np.ndarray:
        """Hashes of every run of ``size`` bytes in each row."""
        n = rows.shape[1] - size + 1
        out = np.zeros((len(rows), n), dtype=np.uint64)
        values = self.values[rows]
        for k in range(size):
            out += values[:, k:k + n] * self.up[k]
        return mix(out)

    def _arcs(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        """By size: the piece at each place of each row, or the last index where there is none."""
        arcs = {}
        for size in self.sizes:
            if size > rows.shape[1]:
                break
            keys, ids = self.tables[size]
            wanted = self._keys(rows, size)
            at = np.searchsorted(keys, wanted)
            at[at == len(keys)] = 0
            found = np.where(keys[at] == wanted, ids[at], len(self.pieces))
            if (found < len(self.pieces)).any():
                arcs[size] = found
        return arcs

    def _forward(self, arcs: dict[int, np.ndarray], rows: int, n: int) -> np.ndarray:
        alpha = np.full((n + 1, rows), -np.inf)
        alpha[0] = 0
        for end in range(1, n + 1):
            ways = np.stack([alpha[end - size] + self.logs[ids[:, end - size]] for size, ids in arcs.items() if size <= end])
            top = ways.max(axis=0)
            alpha[end] = top + np.log(np.exp(ways - top).sum(axis=0))
        return alpha

    def _groups(self, words: list[bytes]):
        by_size = defaultdict(list)
        for k, word in enumerate(words):
            by_size[len(word)].append(k)
        for n, all_places in by_size.items():
            step = min(20_000, _GROUP_BYTES // (n + 1) + 1)
            for a in range(0, len(all_places), step):
                yield n, all_places[a:a + step]

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's marginal probability, without that of the text's end."""
        out = np.zeros(len(words))
        for n, places in self._groups(words):
            if n + 1 > _LONG_WORD:
                out[places] = [self._long(b" " + words[k])[-1] for k in places]
                continue
            rows = np.frombuffer(b"".join([b" " + words[k] for k in places]), np.uint8).reshape(-1, n + 1)
            out[places] = self._forward(self._arcs(rows), len(places), n + 1)[-1]
        return out

    def _long(self, word: bytes) -> list[float]:
        """The forward sums of one word, with little memory."""
        alpha = [0.0]
        for end in range(1, len(word) + 1):
            ways = [alpha[end - size] + self.logs[i] for size in self.sizes if size <= end
                    and (i := self.ids.get(word[end - size:end])) is not None]
            top = max(ways)
            alpha.append(top + float(np.log(np.exp(np.array(ways) - top).sum())))
        return alpha

    def _count_long(self, word: bytes, out: np.ndarray) -> None:
        """Add one word's expected counts to ``out``, with little memory."""
        alpha, beta = self._long(word), [0.0] * (len(word) + 1)
        for start in range(len(word) - 1, -1, -1):
            arcs = [(i, self.logs[i] + beta[start + size]) for size in self.sizes if start + size <= len(word)
                    and (i := self.ids.get(word[start:start + size])) is not None]
            ids, ways = [i for i, _ in arcs], np.array([w for _, w in arcs])
            top = ways.max()
            beta[start] = top + float(np.log(np.exp(ways - top).sum()))
            out[ids] += np.exp(alpha[start] + ways - alpha[-1])

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used in these words, over all segmentations by their probability."""
        out = np.zeros(len(self.pieces) + 1)
        for n, places in self._groups(words):
            if n + 1 > _LONG_WORD:
                for k in places:
                    self._count_long(b" " + words[k], out)
                continue
            n += 1
            rows = np.frombuffer(b"".join([b" " + words[k] for k in places]), np.uint8).reshape(-1, n)
            arcs = self._arcs(rows)
            alpha = self._forward(arcs, len(places), n)
            beta = np.full((n + 1, len(places)), -np.inf)
            beta[n] = 0
            for start in range(n - 1, -1, -1):
                ways = np.stack([self.logs[ids[:, start]] + beta[start + size] for size, ids in arcs.items() if start + size <= n])
                top = ways.max(axis=0)
                beta[start] = top + np.log(np.exp(ways - top).sum(axis=0))
            for size, ids in arcs.items():
                for start in range(n - size + 1):
                    used = np.exp(alpha[start] + self.logs[ids[:, start]] + beta[start + size] - alpha[n])
                    out += np.bincount(ids[:, start], used, minlength=len(out))
        return out[:-1]


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct words with ``known``, their number in rows where ``trained`` holds."""
    def run(batches):
        known, others = Counter(), set()
        for batch in small_batches(batches, "text"):
            for text, trained in zip(as_bytes(batch.column("text")), batch.column("trained").to_pylist(), strict=True):
                (known if trained else others).update(text.lower().split())
            if len(known) + len(others) > HELD_WORDS:
                yield _word_rows(known, others)
                known, others = Counter(), set()
        yield _word_rows(known, others)

    rows = texts.select("text", "trained").mapInArrow(run, "word binary, known long")
    return rows.groupBy("word").agg(F.sum("known").alias("known"))


def _word_rows(known: Counter, others: set) -> pa.RecordBatch:
    rest = others - known.keys()
    return pa.RecordBatch.from_arrays([pa.array([*known, *rest], pa.binary()), pa.array([*known.values(), *[0] * len(rest)], pa.int64())],
                                      names=["word", "known"])


def fit_weights(words: DataFrame, weights: dict[bytes, float], rounds: int = 3) -> dict[bytes, float]:
    """Weights after some rounds of expectation maximisation over distinct words, each counted once.

    Each round sends one number for each piece from every task; the vocabulary bounds what reaches the driver.
    """
    for _ in range(rounds):
        lattice = words.sparkSession.sparkContext.broadcast(Lattice(weights))

        def run(batches, lattice=lattice):
            total = np.zeros(len(lattice.value.pieces))
            for batch in small_batches(batches, "word"):
                total += lattice.value.expected_counts(as_bytes(batch.column("word")))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["piece", "used"])

        found = words.select("word").mapInArrow(run, "piece int, used double").groupBy("piece").agg(F.sum("used")).collect()
        used = dict.fromkeys(range(len(weights)), 0.01) | {i: n + 0.01 for i, n in found}
        total = sum(used.values())
        weights = {piece: used[i] / total for i, piece in enumerate(weights)}
    return weights


def score_texts(df: DataFrame, vocabulary: str, trained: str | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per input row with its id and the text's log10 probabilities.

    ``trained`` is an SQL condition on the input that says which rows to learn from (default: all).
    Tokens are words between ASCII white space, A-Z in lower case, and one end.

    * ``n_tokens``, ``n_known``: tokens, and those that the learnt rows hold
    * ``train_tokens``: tokens of all learnt rows
    * ``base_score``: add-one word frequencies, for comparison
    * ``score``: the lattice. A token is a whole known one, or else spelled in pieces,
      which happens as often as the learnt rows met a new word

    A null text is an empty one: it has the end alone. With no row to learn from,
    every word is unknown and the pieces keep the vocabulary's weights. Repeated
    rows are learnt and returned each. Other columns are ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                      F.coalesce(F.expr(trained or "true"), F.lit(False)).alias("trained"))
    words = stored(count_words(texts), "words")
    ends = texts.where("trained").count()
    known, distinct = words.where("known > 0").agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    tokens, distinct = known + ends, distinct + (ends > 0)

    weights = read_weights(vocabulary)
    if known:
        weights = fit_weights(words.where("known > 0"), weights)
    lattice = spark.sparkContext.broadcast(Lattice(weights))
    new = distinct / (tokens + distinct) if tokens else 0.5
    end = (1 - new) * ends / tokens if tokens else 0.5

    def word_scores(batch):
        spelled = np.log(new) + lattice.value.log_probability(as_bytes(batch.column("word")))
        with np.errstate(divide="ignore"):  # a word that was not learnt has no share of its own
            whole = np.log((1 - new) * batch.column("known").to_numpy() / max(tokens, 1))
        # Long words are too unlikely for a plain number, so the two ways are added as logarithms.
        return {"word": batch.column("word"), "known": batch.column("known"), "score": np.logaddexp(spelled, whole) / np.log(10)}

    values = stored(map_batches(words, "word", word_scores, "word binary, known long, score double")
                    .withColumn("base", F.log10((F.col("known") + 1) / F.lit(float(tokens + distinct + 1)))), "word-scores")
    frequent = (values.where(f"length(word) <= {MAX_COMMON_BYTES} and known > 1").orderBy(F.desc("known"), "word")
                .limit(COMMON_WORDS).collect())
    common = spark.sparkContext.broadcast({bytes(r.word): (r.base, r.score) for r in frequent})
    end_scores = float(np.log10((ends + 1) / (tokens + distinct + 1))), float(np.log10(end)), int(ends > 0)

    # A row of its own word's values where every task knows them; else the word and its number, for the join.
    def look_up(batches):
        held = common.value
        for batch in small_batches(batches, "text"):
            ids, keys, out_words, numbers, heads = [], [], [], [], []
            for i, key, text in zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(),
                                    as_bytes(batch.column("text")), strict=True):
                tokens = text.lower().split()
                (base, score, n_known), rest = end_scores, []
                for word, n in Counter(tokens).items():
                    if found := held.get(word):
                        base += n * found[0]
                        score += n * found[1]
                        n_known += n
                    else:
                        rest.append((word, n))
                # White space is never a word: where a text has no word to look up, its row needs a key that meets none.
                rest = rest or [(b" %d" % (key or 0), 0)]
                ids += [i] * len(rest)
                keys += [key] * len(rest)
                out_words += [w for w, _ in rest]
                numbers += [n for _, n in rest]
                heads += [{"tokens": len(tokens) + 1, "known": n_known, "base": base, "score": score}, *[None] * (len(rest) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("id").type), pa.array(keys, pa.int64()),
                                              pa.array(out_words, pa.binary()), pa.array(numbers, pa.int64()),
                                              pa.array(heads, _HEAD)], names=["id", "key", "word", "n", "head"])

    kind = texts.schema["id"].dataType.simpleString()
    parts = (texts.select("id", F.xxhash64("text").alias("key"), "text")
             .mapInArrow(look_up, f"id {kind}, key long, word binary, n long, "
                                  "head struct<tokens: long, known: long, base: double, score: double>"))
    sums = _sum_parts(parts, values)
    # Rows equal in id and text were summed together; give each its share back.
    return sums.select(F.col("id").alias(id_column), (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                       (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
                       F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") / F.col("copies")).alias("base_score"),
                       (F.col("score") / F.col("copies")).alias("score"),
                       F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


_HEAD = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def _sum_parts(parts: DataFrame, values: DataFrame) -> DataFrame:
    """Add the values of looked-up words to those that came with the rows."""
    zero = F.lit(0.0)
    n, head = F.col("n"), lambda name: F.coalesce(F.col(f"head.{name}"), F.lit(0))
    return (parts.join(values.withColumnRenamed("score", "word_score"), "word", "left").groupBy("id", "key").agg(
        F.count("head").alias("copies"), F.sum(head("tokens")).alias("n_tokens"),
        F.sum(head("known") + F.when(F.col("known") > 0, n).otherwise(0)).alias("n_known"),
        F.sum(head("base") + F.coalesce(n * F.col("base"), zero)).alias("base_score"),
        F.sum(head("score") + F.coalesce(n * F.col("word_score"), zero)).alias("score")))
