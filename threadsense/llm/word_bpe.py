"""Encode texts with a byte-level BPE vocabulary that marks word ends, and decode them.

Each word is a row of symbols; a segment tree over its adjacent pairs holds their
merge ranks. The root names the leftmost pair of lowest rank. After a merge, the
two neighbouring pairs get new ranks, which takes a logarithmic number of steps,
until the root says that no pair can merge.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches

NO_MERGE = 1 << 62


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = dict.fromkeys(plain)
    spare = iter(range(256, 512))
    return [chr(b) if b in names else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str, keep: int = 250_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.names = {i: t for t, i in (vocabulary | self.special).items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        symbols = _byte_symbols()
        self.inner = [vocabulary.get(s) for s in symbols]
        self.final = [vocabulary.get(s + self.end) for s in symbols]
        self.keep = keep
        self._prepare()

    def _prepare(self):
        self._words = _Encoded(self)
        self._find = regex.compile(self.pattern).findall
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._prepare()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self._specials and "<|" in text:
            parts = self._specials.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()
        else:  # a capital sigma has one small form here, whatever follows it
            text = regex.sub(r"\s+", " ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()
        return b"".join(map(self._words.__getitem__, self._find(text)))

    def decode(self, ids: bytes) -> str:
        """The tokens' written forms, joined by single spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode()
        ids = [i for i in (*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]) if i is not None]
        n, merges = len(ids), self.merges
        if n < 2:
            return ids
        size = 1 << (n - 2).bit_length()
        tree = [NO_MERGE] * (2 * size)
        for k in range(n - 1):
            if found := merges.get((ids[k], ids[k + 1])):
                tree[size + k] = found[0] * n + k  # the lower rank first, then the place further left
        for k in range(size - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

        def put(k: int, value: int):
            k += size
            tree[k] = value
            while k > 1:
                k >>= 1
                a, b = tree[2 * k], tree[2 * k + 1]
                low = a if a < b else b
                if tree[k] == low:
                    break
                tree[k] = low

        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != NO_MERGE:
            i = tree[1] % n
            j = after[i]
            ids[i], ids[j] = merges[ids[i], ids[j]][1], None
            k = after[i] = after[j]
            if j < n - 1:
                put(j, NO_MERGE)
            found = None
            if k < n:
                before[k] = i
                found = merges.get((ids[i], ids[k]))
            put(i, found[0] * n + i if found else NO_MERGE)
            if (h := before[i]) >= 0:
                found = merges.get((ids[h], ids[i]))
                put(h, found[0] * n + h if found else NO_MERGE)
        return [i for i in ids if i is not None]


class _Encoded(dict):
    """Encoded words, worked out when first asked for; emptied when ``keep`` words are held."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        out = np.array(self.bpe.merge(word), "<u4").tobytes()
        if len(self) >= self.bpe.keep:
            self.clear()
        if len(word) <= 64:
            self[word] = out
        return out


def encode_and_decode(df: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``token_ids`` and ``decoded``.

    ``tokenizer`` is the path of the tokenizer's JSON file. ``token_ids`` holds
    little-endian unsigned 32-bit integers, as training data is often stored;
    ``decoded`` is read back from them. A null text counts as empty and gives two
    empty values; repeated rows are each encoded. Other columns are ignored.
    Nothing is shuffled.
    """
    bpe = df.sparkSession.sparkContext.broadcast(WordBpe(tokenizer))

    def run(batch):
        codec = bpe.value
        ids = [codec.encode(t) for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "token_ids": pa.array(ids, pa.binary()),
                "decoded": pa.array([codec.decode(x) for x in ids], pa.string())}

    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, "text", run, f"id {kind}, token_ids binary, decoded string").withColumnRenamed("id", id_column)
