"""Pack tokenised documents into training sequences of even cost with hardly any padding.

A sequence's cost is estimated as linear work per token plus attention within each piece, which
grows with the square of its length.  Documents are tokenised and packed a group at a time where
they lie, so no text and no token is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
END_MARKER = "<|endoftext|>"
#: Documents packed together; a group pads less than one sequence in all.
GROUP_DOCUMENTS = 2048
GROUP_TOKENS = 1 << 22
#: Attention work of a pair of tokens over the work of one token, for a model about 2,000 wide.
ATTENTION_SHARE = 1 / 12_000

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(vocabulary: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level vocabulary; an end-of-text marker within a text becomes its special token.

    ``vocabulary`` is a path without its ending: ranks lie in the ``.tiktoken`` file (``<base64 token> <id>`` per line), the
    tokenizer in the ``.json`` file.  Both give the same ids; the ranks are several times faster but their encoder refuses
    runs of a few hundred thousand blanks.  The tokenizer is loaded for the first such text only, because every worker process
    keeps what it has loaded.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_MARKER: len(ranks)})

    @cache
    def whole() -> Tokenizer:
        return Tokenizer.from_file(f"{vocabulary}.json")

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return whole().encode(text, add_special_tokens=False).ids

    return encode


def piece_cost(length):
    """Estimated work of one piece: linear in its tokens plus attention among them."""
    return length + ATTENTION_SHARE * length * length


def balance(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these token counts; returns (document, start, length, sequence, offset) pieces.

    Whole sequences are cut from the front of long documents.  What is left goes, longest first, to the
    sequence of the lowest cost that still has room for it, and is cut only when none has.  As many
    sequences are used as the tokens need and no more.
    """
    pieces = []
    n = 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, n, 0))
            n += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity, dtype=np.int64)
    cost = np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        left, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            length = min(left, int(room[at]))
            pieces.append((int(doc), start, length, n + at, capacity - int(room[at])))
            room[at] -= length
            cost[at] += piece_cost(length)
            left -= length
            start += length
    return sorted(pieces, key=lambda piece: piece[3:])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: the document's id, ``doc_tokens`` (with the end token 0), ``start`` (its tokens before the
    piece), ``length``, ``sequence_id``, ``offset`` in the sequence (without gaps from 0) and ``ids``
    (little-endian unsigned 32-bit token ids).  Every token of every row lies in exactly one piece.  A null
    or empty text is its end token alone; repeated rows and null ids are packed like any other; an empty
    table gives no rows.  The files of ``vocabulary`` (see ``byte_encoding``) must lie on all executors.  Sequence ids follow from the
    partition, so read ``docs`` from a stored table if its partitions could change between attempts.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(vocabulary)
        end = np.array([END_OF_DOCUMENT], dtype="<u4")
        first = TaskContext.get().partitionId() << 36
        group, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            pieces = balance(np.array([len(x) for x in group]), capacity)
            doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            tokens = [group[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(doc)), pa.array(np.array([len(x) for x in group])[doc]),
                 pa.array(start), pa.array(length), pa.array(sequence + first), pa.array(offset),
                 pa.array(tokens, pa.binary())],
                ["id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])
            first += int(sequence[-1]) + 1
            return out

        for batch in batches:
            begun = 0
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(np.array(encode(text.as_py() or ""), dtype="<u4"), end)
                group.append(tokens)
                size += len(tokens)
                if len(group) >= GROUP_DOCUMENTS or size >= GROUP_TOKENS:
                    ids.append(batch.column(0).slice(begun, row + 1 - begun))
                    yield flush()
                    group, ids, size, begun = [], [], 0, row + 1
            ids.append(batch.column(0).slice(begun))
        if group:
            yield flush()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_column)
