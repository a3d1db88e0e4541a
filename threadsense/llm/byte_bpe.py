"""Encode texts with a byte-level BPE rank file and decode them, merging each distinct word once in the whole corpus.

A task splits a block of texts into pre-tokens and numbers the block's distinct ones. These
go out in buckets of a hash and meet the same words of all other blocks, so that each is
merged once and its token ids go back to every block that holds it. There the texts are put
together again by the number at each position. So a word that stands in a third of all texts
costs one entry for each block, and what crosses the shuffle is each block's vocabulary and
numbers, not its running text.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches, small_batches

#: How texts are split before merging: English endings, letters, digits and signs with a space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16 << 20
#: A task holds the distinct words of one bucket at a time.
BUCKETS = 4096
#: Stands between packed words, as it is in no UTF-8 text.
GAP = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes of each token and its rank, which is its id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: its adjacent parts are joined, the lowest rank first and the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))  # each part's end, and where the part before it starts
    heap = [(ranks[word[k:k + 2]], k, k + 2) for k in range(len(word) - 1) if word[k:k + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle is None or middle >= end or ends[middle] != end:
            continue  # one of the two parts has been joined with another since
        ends[start], ends[middle] = end, None
        if end < len(word):
            before[end] = start
            if (rank := ranks.get(word[start:ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        if (left := before[start]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end is not None]


def _blocks(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches together as long as their texts stay within ``block_bytes``."""
    block, size = [], 0
    for batch in small_batches(batches, "text"):
        if block and size + batch.nbytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(batch)
        size += batch.nbytes
    if block:
        yield block


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers up to 32 bits, compressed; their low bytes stand together, then the next ones, as these repeat more."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _split(docs: DataFrame, pattern: str, block_bytes: int, buckets: int) -> DataFrame:
    """A row for each block of texts: their ids, how many pre-tokens each has, these as numbers, and the words numbered.

    The most frequent words have the smallest numbers. ``words`` stand in buckets, ``order`` has their numbers.
    """
    def run(batches):
        find, task = regex.compile(pattern).findall, TaskContext.get().partitionId()
        for k, block in enumerate(_blocks(batches, block_bytes)):
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            texts = [np.fromiter(map(numbers.__getitem__, find(text or "")), np.int64)
                     for batch in block for text in batch.column("text").to_pylist()]
            codes = np.concatenate(texts)
            rank = np.empty(len(numbers), np.int64)
            rank[np.argsort(-np.bincount(codes, minlength=len(numbers)), kind="stable")] = np.arange(len(numbers))
            words = [word.encode() for word in numbers]
            bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
            packed = [{"bucket": int(bucket[order[a]]), "words": zstandard.compress(GAP.join(words[i] for i in order[a:b]))}
                      for a, b in zip(cuts, [*cuts[1:], len(words)], strict=True)]
            ids = pa.concat_arrays([batch.column("id") for batch in block])
            yield pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | k], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([_pack(np.array(list(map(len, texts))))], pa.binary()), pa.array([_pack(rank[codes])], pa.binary()),
                 pa.array([_pack(rank[order])], pa.binary()), pa.array([packed], pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())])))],
                names=["block", "ids", "lengths", "codes", "order", "words"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"block long, ids array<{kind}>, lengths binary, codes binary, order binary, words array<struct<bucket:int,words:binary>>")


def _words(blocks: DataFrame) -> DataFrame:
    """The packed words of all blocks, a row for each bucket."""
    def run(batches):
        for batch in batches:
            words = batch.column("words")
            owner = np.repeat(batch.column("block").to_numpy(), np.diff(words.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(owner), *words.flatten().flatten()], names=["block", "bucket", "words"])

    return blocks.mapInArrow(run, "block long, bucket int, words binary")


def _merge_words(words: DataFrame, ranks) -> DataFrame:
    """The token ids of packed ``words``, and how many each word has. The rows of a bucket stand one after another."""
    def run(batches):
        current, known = None, {}
        for batch in batches:
            sizes, tokens = [], []
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist(), strict=True):
                if bucket != current:
                    current, known = bucket, {}
                merged = []
                for word in zstandard.decompress(packed).split(GAP):
                    if word not in known:
                        known[word] = merge(word, ranks.value)
                    merged.append(known[word])
                sizes.append(_pack(np.array(list(map(len, merged)))))
                tokens.append(_pack(np.array([token for word in merged for token in word])))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(sizes, pa.binary()), pa.array(tokens, pa.binary())],
                                             names=["block", "bucket", "sizes", "tokens"])

    return words.mapInArrow(run, "block long, bucket int, sizes binary, tokens binary")


def _reassemble(block: pa.Table, words: pa.Table, table) -> pa.Table:
    """The texts of one block as token ids, from its numbered pre-tokens and the token ids of each number; decoded too with a token ``table``."""
    ids = block.column("ids").combine_chunks().flatten()
    lengths, codes, order = (_unpack(block.column(name)[0].as_py()) for name in ("lengths", "codes", "order"))
    parts = np.empty(len(order), object)
    at = 0
    for row in words.select(["sizes", "tokens"]).take(np.argsort(words.column("bucket").to_numpy())).to_pylist():
        tokens, ends = _unpack(row["tokens"]), np.cumsum(_unpack(row["sizes"]))
        for a, b in zip([0, *ends], ends, strict=False):
            parts[order[at]] = tokens[a:b].tobytes()
            at += 1
    ends = np.cumsum(lengths, dtype=np.int64)
    coded = [b"".join(parts[codes[end - n:end]]) for n, end in zip(lengths.tolist(), ends.tolist(), strict=True)]
    out = {"id": ids, "token_ids": pa.array(coded, pa.binary())}
    if table is not None:
        out["decoded"] = pa.array([_decoded(tokens, table.value) for tokens in coded], pa.binary())
    return pa.table(out)


def _token_table(rank_file: str) -> np.ndarray:
    """The bytes of each token at the place of its id."""
    ranks = read_ranks(rank_file)
    table = np.empty(max(ranks.values()) + 1, object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _decoded(token_ids: bytes, table: np.ndarray) -> bytes:
    """The bytes of the tokens, joined with their table in order."""
    return b"".join(table[np.frombuffer(token_ids, "<u4")])


def encode(df: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text",
           decoded: bool = False, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS) -> DataFrame:
    """One row per input row: the id and ``token_ids``, little-endian unsigned 32-bit integers.

    With ``decoded`` there is also a column of that name, which ``decode`` would add.

    A null text counts as empty and has no tokens; repeated rows and rows without an id are each
    encoded; an empty table gives an empty one. Other columns are ignored. Strings that look like
    special tokens are ordinary text. ``rank_file`` must rank every single byte.
    A task numbers the words of about ``block_bytes`` of text at a time; more ``buckets`` suit a larger corpus.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Both uses of the blocks read all their columns, so Spark shuffles them once and reads that shuffle again.
    blocks = _split(docs, pattern, block_bytes, buckets).repartition("block")
    merged = _merge_words(_words(blocks).repartition("bucket").sortWithinPartitions("bucket"), ranks)
    kind = docs.schema["id"].dataType.simpleString()
    table = df.sparkSession.sparkContext.broadcast(_token_table(rank_file)) if decoded else None
    coded = blocks.groupBy("block").cogroup(merged.groupBy("block")).applyInArrow(
        lambda block, words: _reassemble(block, words, table), f"id {kind}, token_ids binary" + ", decoded binary" * decoded)
    return coded.withColumnRenamed("id", id_column)


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """``df`` with ``token_ids`` replaced by ``decoded``, the bytes that they stand for.

    The table of tokens, which is as long as the vocabulary, goes to every task and is joined there with
    the ids in order. Bytes need not be valid UTF-8, as a token may hold part of a character. Null ids give null.
    """
    table = df.sparkSession.sparkContext.broadcast(_token_table(rank_file))
    others = [name for name in df.columns if name != "token_ids"]

    def run(batch):
        decoded = [None if ids is None else _decoded(ids, table.value) for ids in batch.column("token_ids").to_pylist()]
        return {"kept": batch.column("kept"), "decoded": pa.array(decoded, pa.binary())}

    rows = df.select(F.struct(*others).alias("kept"), "token_ids")
    return map_batches(rows, "token_ids", run, f"kept {rows.schema['kept'].dataType.simpleString()}, decoded binary").select("kept.*", "decoded")
