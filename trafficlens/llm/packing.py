"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces where they are tokenised; only the pieces'
lengths and checksums travel on. Bounded-space online best-fit then fills
sequences: every task keeps a fixed number of open sequences, indexed by free
space in a bitset, puts each piece where it leaves least space, and closes the
fullest one when a new one is needed. Each task leaves at most its open
sequences partly filled, a share that shrinks as tasks get more pieces.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.workspace import cut_lineage

SEQUENCE_TOKENS = 2048
#: Token id that ends every document.
END_ID = 0
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 1024
#: Pieces that one task packs.
PIECES_PER_TASK = 50_000
#: Chunks whose ids a Python process keeps; beyond that the table starts anew.
MAX_CHUNKS = 150_000
#: Longer runs of white space are encoded apart, since the splitting rules fail on very long ones.
LONG_RUN = 10_000
_WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

#: How the vocabulary's pre-tokenizer splits text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = {"<|endoftext|>": 50256}

PLACEMENT = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


class ChunkIds(dict):
    """Little-endian 32-bit token ids of text chunks, each encoded once.

    A chunk starts at a space before a visible character. The splitting rules
    always start a token there, so the chunks' ids add up to the text's.
    """

    _CUT = re.compile(r" (?=\S)")
    _RUN = re.compile(r" (?:\s|$)")
    _LONG = re.compile(f"{_WHITE}{{{LONG_RUN},}}")

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=_END_OF_TEXT,
        )

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MAX_CHUNKS:
            self.clear()
        start, ids = 0, []
        for run in self._LONG.finditer(chunk) if len(chunk) >= LONG_RUN else ():
            # The last blank before a word belongs to what follows.
            stop = run.end() - (run.end() < len(chunk))
            ids += self._ids(chunk[start : run.start()]) + self.encoding._encode_single_piece(chunk[run.start() : stop])
            start = stop
        self[chunk] = packed = array("I", ids + self._ids(chunk[start:])).tobytes()
        return packed

    def _ids(self, text: str) -> list[int]:
        if any(token in text for token in _END_OF_TEXT):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = self._CUT.split(text) if self._RUN.search(text) else text.split(" ")
        return self[first] + b"".join([self[" " + chunk] for chunk in rest])


@lru_cache(2)
def _chunk_ids(ranks: bytes) -> ChunkIds:
    return ChunkIds(ranks)


def tokenised_pieces(
    docs: DataFrame, ranks_file: str | None = None, length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of every document, an end token included.

    ``ranks_file`` holds the byte-level BPE vocabulary as ranks; it defaults to
    ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``. A document longer than ``length``
    is cut into pieces of that length, the first of which takes the remainder.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = array("I", [END_ID]).tobytes(), 4 * length

    @F.pandas_udf("n long, sums array<long>")
    def tokenise(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chunks = _chunk_ids(shared.value)
        for texts in batches:
            rows = []
            for text in texts.fillna(""):
                ids = chunks.encode(text) + end
                cuts = range(len(ids) % width or width, len(ids) + 1, width)
                sums = [zlib.crc32(ids[max(0, cut - width) if i else 0 : cut]) for i, cut in enumerate(cuts)]
                rows.append((len(ids) // 4, sums))
            yield pd.DataFrame(rows, columns=["n", "sums"])

    first = F.when(F.col("t.n") % length == 0, length).otherwise(F.col("t.n") % length)
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * length)
    return (
        docs.select("doc_id", tokenise("text").alias("t"))
        .select("doc_id", "t", F.posexplode("t.sums").alias("piece", "ids_crc32"))
        .select(
            "doc_id",
            "piece",
            start.cast("long").alias("start"),
            F.when(F.col("piece") == 0, first).otherwise(length).cast("long").alias("length"),
            "ids_crc32",
        )
    )


class OpenSequences:
    """A bounded number of partly filled sequences, found by free space."""

    def __init__(self, first_id: int, length: int, limit: int) -> None:
        self.next_id, self.length, self.limit = first_id, length, limit
        self.count, self.spaces = 0, 0  # bit f is set if a sequence has f tokens free
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``size`` tokens."""
        if fitting := self.spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            sequence, space = self.next_id, self.length
            self.next_id += 1
        if left := space - size:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.length - space


def pack(docs: DataFrame, ranks_file: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens in sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is its end token alone.
    Repeated rows are packed once each, under the same doc_id (null ids too);
    other columns of ``docs`` are ignored. No documents give no rows.
    """
    pieces = cut_lineage(tokenised_pieces(docs, ranks_file, length))
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(TaskContext.get().partitionId() << 40, length, OPEN_SEQUENCES)
        for batch in batches:
            placed = [sequences.place(size) for size in batch.column("length").to_pylist()]
            ids, offsets = (pa.array([p[k] for p in placed], pa.int64()) for k in (0, 1))
            names = [*batch.schema.names, "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, offsets], names)

    # A task that runs again meets its pieces in the same order and places them alike.
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (
        pieces.repartition(tasks, order)
        .sortWithinPartitions(order, "doc_id", "piece", "length", "ids_crc32")
        .mapInArrow(fill, PLACEMENT)
    )
