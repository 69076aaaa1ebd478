"""Packing token sequences by online best fit.

Every task packs the texts it reads and needs no other, so nothing is shuffled. It
holds a fixed number of open sequences. They are found by their free space in one
bitset: the lowest bit at or above a length is the fullest sequence that it fits. When
there are too many, the fullest closes first.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Tokens of the vocabulary that no merge of bytes makes. Within a text they count as one token too.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level encoding from a file with a base64 token and its rank per line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(encoding: tiktoken.Encoding, ranks_path: str, text: str) -> np.ndarray:
    """Ids of a text. Its pattern cannot take runs of a million spaces or so; the slower
    tokenizer of the same vocabulary, a ``.json`` file beside the ranks, can."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        slow = Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


class OpenSequences:
    """At most ``limit`` sequences with free space, in a bitset keyed by that space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.made = self.open = self.bits = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.bits ^= 1 << space
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for ``length`` tokens, at most the capacity."""
        fitting = self.bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return number, self.capacity - space


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   max_tokens: int = 2048, end_id: int = 0, open_sequences: int = 1000,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, unless left out, its ``token_ids``.

    A text's tokens end with ``end_id``. Only texts over ``max_tokens`` are cut: into
    full pieces, after a first one that takes the rest. Within an Arrow batch long
    pieces are placed first, which leaves less free space. NULL is an empty text and
    gives one piece with ``end_id`` alone; repeated rows are packed each. An empty
    table gives an empty result. ``ranks_path`` must exist on every executor.
    """
    fields = [StructField(id_col, docs.schema[id_col].dataType), StructField("piece", IntegerType()),
              *[StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "sequence_id", "offset")]]
    if with_ids:
        fields.append(StructField("token_ids", ArrayType(IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        bins = OpenSequences(max_tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(token_ids(encoding, ranks_path, text or ""), end_id).astype("<u4")
                head = len(ids) % max_tokens
                cuts = [*([0] if head else []), *range(head, len(ids), max_tokens)]
                for piece, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(ids)], strict=True)):
                    part = ids[a:b]
                    pieces.append((row, piece, a, b - a, zlib.crc32(part.tobytes()), part.astype(np.int32) if with_ids else None))
            pieces.sort(key=lambda p: -p[3])
            placed = [bins.place(p[3]) for p in pieces]
            columns = [batch.column(0).take(pa.array([p[0] for p in pieces], pa.int64())), pa.array([p[1] for p in pieces], pa.int32()),
                       *[pa.array([p[k] for p in pieces], pa.int64()) for k in (2, 3, 4)],
                       pa.array([first + number for number, _ in placed], pa.int64()),
                       pa.array([offset for _, offset in placed], pa.int64())]
            if with_ids:
                columns.append(pa.array([p[5] for p in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, StructType(fields))
