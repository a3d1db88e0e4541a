"""Find passages of benchmark items in texts by the fingerprints of item-sized windows.

A window as long as an item gets a 64-bit SimHash of its weighted word n-grams.
Fingerprints are indexed by four blocks of 16 bits: two that differ in at most
``RADIUS`` bits differ in at most a quarter of them in one block at least, so the
index misses none within the radius. The weighted n-gram similarity of window and
item then decides exactly. Windows without any n-gram of any item have a
similarity of 0 and get no fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import keep_rows, map_batches
from threadsense.llm.words import PUNCTUATION, WordHasher, as_bytes, ngrams

RADIUS = 15
ITEMS_AT_ONCE = 2000
WINDOWS_AT_ONCE = 4096
N = 5
_NEAR = np.array(sorted(sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)), np.uint16)


def _signs(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each n-gram's weight, positive or negative by the bits of its hash."""
    bits = np.unpackbits(grams.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.where(bits, weights[:, None], -weights[:, None])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """Benchmark items with their fingerprints."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.hasher = WordHasher(PUNCTUATION)
        words, bounds = self.hasher.words([text for _, text in items])
        grams = [ngrams(words[a:b], N) if b - a >= N else np.zeros(0, np.uint64) for a, b in zip(bounds, bounds[1:], strict=False)]
        self.items = [(item, g) for (item, _), g in zip(items, grams, strict=True) if len(g)]
        self.known, held = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(g) for _, g in self.items]]), return_counts=True)
        # Rare n-grams say more; whole numbers keep sums exact in any order.
        self.weights = np.rint(100 * np.log1p(len(self.items) / held)).astype(np.int64)
        self.new_weight = int(np.rint(100 * np.log1p(max(1, len(self.items)))))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.sizes = np.array([len(g) for _, g in self.items])
        # For each known n-gram, from where to where ``holders`` names the items with it.
        own = [np.unique(g) for _, g in self.items]
        self.totals = np.array([self.weigh(g).sum() for g in own])
        self.edges = np.concatenate(([0], np.cumsum(held)))
        self.holders = np.repeat(np.arange(len(own)), [len(g) for g in own])[np.argsort(np.concatenate([np.zeros(0, np.uint64), *own]), kind="stable")]
        self.codes = (np.concatenate([_fingerprints(_signs(g, self.weigh(g)).sum(axis=0)[None]) for _, g in self.items])
                      if self.items else np.zeros(0, np.uint64))
        self.blocks = []
        for block in range(4):
            values = (self._block(self.codes, block)[:, None] ^ _NEAR).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((np.searchsorted(values[order], np.arange((1 << 16) + 1)), np.repeat(np.arange(len(self.items)), len(_NEAR))[order]))

    @staticmethod
    def _block(codes: np.ndarray, block: int) -> np.ndarray:
        return (codes >> np.uint64(16 * block)).astype(np.uint16)

    def weigh(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        return np.where(self.known[at] == grams, self.weights[at], self.new_weight)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weight of the common n-grams by that of all."""
        both, either = np.intersect1d(a, b), np.union1d(a, b)
        return float(self.weigh(both).sum() / self.weigh(either).sum())

    def possible(self, grams: np.ndarray, least: float) -> np.ndarray:
        """Whether each item can be found in a text with these known n-grams.

        No window shares more with an item than its whole text does, which bounds their similarity.
        """
        places = np.unique(np.searchsorted(self.known, grams))
        holders = [self.holders[self.edges[k]:self.edges[k + 1]] for k in places]
        shared = np.bincount(np.concatenate(holders), np.repeat(self.weights[places], [len(h) for h in holders]), len(self.items))
        return shared / self.totals >= least

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item whose fingerprints lie within the radius."""
        pairs = []
        for block, (starts, items) in enumerate(self.blocks):
            values = self._block(codes, block).astype(np.int64)
            counts = starts[values + 1] - starts[values]
            windows = np.repeat(np.arange(len(codes)), counts)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[values], counts)
            pairs.append(windows * len(self.items) + items[places])
        pairs = np.unique(np.concatenate(pairs))
        windows, items = np.divmod(pairs, len(self.items))
        close = np.bitwise_count(codes[windows] ^ self.codes[items]) <= RADIUS
        return windows[close], items[close]

    def search(self, texts: list[bytes], least: float) -> list[list[dict]]:
        """For each text: the items found in it, each at its most similar window."""
        found: list[list[dict]] = [[] for _ in texts]
        words, bounds = self.hasher.words(texts)
        if not self.items or len(words) < N:
            return found
        grams = ngrams(words, N)
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(44)])
        hits = hits[np.isin(grams[hits], self.known)]
        of = np.searchsorted(bounds, hits, side="right") - 1
        hits, of = (x[hits + N <= bounds[of + 1]] for x in (hits, of))
        for text in np.unique(of):
            own = grams[bounds[text]:bounds[text + 1] - N + 1]
            best = self._search_text(own, hits[of == text] - bounds[text], least)
            found[text] = [{"item_id": self.items[i][0], "similarity": s, "first_word": int(at)} for i, (s, at) in sorted(best.items())]
        return found

    def _search_text(self, grams: np.ndarray, hits: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        best: dict[int, tuple[float, int]] = {}
        sizes = np.minimum(self.sizes, len(grams))  # a text shorter than an item is one window
        for size in np.unique(sizes[self.possible(grams[hits], least)]):
            # Starts of the windows of this size that hold a known n-gram.
            edge = np.zeros(len(grams) + 1, np.int64)
            np.add.at(edge, np.maximum(hits - size + 1, 0), 1)
            np.add.at(edge, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(edge)[:len(grams) - size + 1] > 0)
            for k in range(0, len(starts), WINDOWS_AT_ONCE):
                part = starts[k:k + WINDOWS_AT_ONCE]
                pieces = np.split(part, np.flatnonzero(np.diff(part) > 1) + 1)
                codes = np.concatenate([self._window_codes(grams[p[0]:p[-1] + size], size) for p in pieces])
                for window, item in zip(*self.near(codes), strict=True):
                    if sizes[item] == size:
                        at = part[window]
                        similarity = self.similarity(grams[at:at + size], self.items[item][1])
                        if similarity >= least and (-similarity, at) < (-best.get(item, (0, 0))[0], best.get(item, (0, 0))[1]):
                            best[item] = similarity, at
        return best

    def _window_codes(self, grams: np.ndarray, size: int) -> np.ndarray:
        sums = np.concatenate((np.zeros((1, 64), np.int64), np.cumsum(_signs(grams, self.weigh(grams)), axis=0)))
        return _fingerprints(sums[size:] - sums[:-size])


def _indexes(benchmark: DataFrame) -> list[ItemIndex]:
    """The whole benchmark, in indexes of about ``ITEMS_AT_ONCE`` items each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [ItemIndex([(r.item_id, bytes(r.text)) for r in items.where(block == k).orderBy("item_id").collect()]) for k in range(parts)]


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, least: float = 0.8, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """One row for each text and benchmark item in it: the id, ``item_id``, ``similarity`` and ``first_word``.

    ``benchmark`` has ``item_id`` and ``text``. Words are letters, digits and characters
    beyond ASCII; A-Z count as lower case. ``first_word`` is the place of the most
    similar window, the first among equals. Items of fewer than five words are too
    common to tell anything and are not looked for; a text shorter than an item is
    compared with it as a whole. Null texts hold nothing. Repeated rows are each searched. Other columns
    are ignored. Nothing is shuffled.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind, out = rows.schema["id"].dataType.simpleString(), None
    for index in _indexes(benchmark):
        sent = df.sparkSession.sparkContext.broadcast(index)

        def run(batch, sent=sent):
            ids, found = batch.column("id"), sent.value.search(as_bytes(batch.column("text")), least)
            places = [k for k, items in enumerate(found) for _ in items]
            flat = [x for items in found for x in items]
            return {"id": ids.take(pa.array(places, pa.int64())), "item_id": pa.array([x["item_id"] for x in flat], pa.int64()),
                    "similarity": pa.array([x["similarity"] for x in flat], pa.float64()),
                    "first_word": pa.array([x["first_word"] for x in flat], pa.int64())}

        part = map_batches(rows, "text", run, f"id {kind}, item_id long, similarity double, first_word long")
        out = part if out is None else out.unionAll(part)
    return out.withColumnRenamed("id", id_column)


def without_benchmark_passages(df: DataFrame, benchmark: DataFrame, least: float = 0.8, text_column: str = "text") -> DataFrame:
    """The rows of ``df``, all columns kept, whose text holds no benchmark item (see ``find_benchmark_passages``)."""
    for index in _indexes(benchmark):
        sent = df.sparkSession.sparkContext.broadcast(index)
        df = keep_rows(df, text_column, lambda texts, sent=sent: [not items for items in sent.value.search(texts, least)])
    return df
