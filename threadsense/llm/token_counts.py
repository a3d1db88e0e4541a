"""Count the tokens of texts under a merge-ordered piece vocabulary, without making the tokens.

A chunk of text starts as its characters in a linked list. A heap holds every
adjacent pair that is a piece; the pair with the best score merges first, the
leftmost among equals. Each merge takes one symbol away, so the count is the
number of first symbols less the number of merges. Characters outside the
vocabulary count once for each of their UTF-8 bytes.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches

SPACE = "▁"


def read_pieces(path: str) -> dict[str, float]:
    """Pieces that text can merge into, with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class MergeCounter:
    """Token counts of texts. Counts of chunks already seen are kept, up to ``keep`` of them."""

    def __init__(self, scores: dict[str, float], keep: int = 400_000):
        self.costs = {piece: -score for piece, score in scores.items()}
        self.keep = keep
        # Merges never cross a character that no longer piece contains, nor enter a space from the left.
        inner = {c for piece in scores if len(piece) > 1 for c in piece}
        self.cut_lines = "\n" not in inner
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece holds a space after other characters")
        self._reset()

    def _reset(self):
        self.inside, self.after_space = _Counts(self, ""), _Counts(self, SPACE)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("inside", "after_space")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._reset()

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty text has none."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        lines = text.split("\n") if self.cut_lines else [text]
        total = (len(lines) - 1) * self._single("\n") if len(lines) > 1 else 0
        for line in lines:
            if "  " in line or line.endswith(" "):
                total += sum(self.merge(chunk.replace(" ", SPACE)) if chunk[:2] == "  " or chunk == " "
                             else self.after_space[chunk[1:]] if chunk[0] == " " else self.inside[chunk]
                             for chunk in re.findall(" +[^ ]*|[^ ]+", line))
                continue
            first, *words = line.split(" ")
            total += sum(map(self.after_space.__getitem__, words))
            if first:
                total += self.inside[first]
        return total

    def _single(self, char: str) -> int:
        return 1 if char in self.costs else len(char.encode())

    def merge(self, chunk: str) -> int:
        """Symbols left when no adjacent pair of ``chunk`` is a piece any more."""
        costs, symbols = self.costs, list(chunk)
        last = len(symbols)
        weights = [1 if c in costs else len(c.encode()) for c in symbols]
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heap = [(costs[pair], i, pair) for i in range(last - 1) if (pair := symbols[i] + symbols[i + 1]) in costs]
        heapify(heap)
        count = sum(weights)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j >= last or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another symbol meanwhile
            count -= weights[i] + weights[j] - 1
            symbols[i], symbols[j], weights[i] = pair, "", 1
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (longer := pair + symbols[k]) in costs:
                    heappush(heap, (costs[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in costs:
                heappush(heap, (costs[longer], h, longer))
        return count


class _Counts(dict):
    """Counts by chunk, worked out when first asked for."""

    def __init__(self, counter: MergeCounter, start: str):
        super().__init__()
        self.counter, self.start = counter, start

    def __missing__(self, chunk: str) -> int:
        count = self.counter.merge(self.start + chunk)
        if len(self) >= self.counter.keep:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = count
        return count


def count_tokens(df: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a sentencepiece model of the merging kind. A null
    text counts as empty, an empty text has no tokens, and repeated rows are
    counted each. Other columns are ignored. Nothing is shuffled.
    """
    counter = df.sparkSession.sparkContext.broadcast(MergeCounter(read_pieces(vocabulary)))

    def run(batch):
        texts = batch.column("text").to_pylist()
        count = counter.value.count
        return {"id": batch.column("id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array([count(t) for t in texts], pa.int64())}

    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, "text", run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
