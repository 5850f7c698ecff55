"""Pack whole documents into fixed-length training sequences with little padding.

Every document is tokenised once. Full windows are cut off its front; what is
left over, always shorter than a window and halved when longer than half a
window, is shared out by multiway differencing (Karmarkar and Karp): the two partial partitions with the widest
spread are merged so that the fullest windows of one meet the emptiest of the
other, until one partition with near-equal windows is left. When its fullest
window exceeds the capacity, the same pieces are shared out over more windows.

Packing works within the partitions of the input, so no text is shuffled; a
partition that is computed again after a lost executor gives the same windows
because its rows come in the same order from the files.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import ship_package

#: Splits text into the units that byte pairs are merged in.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 1024
END_OF_TEXT = 0
#: A run of white space too long for the split pattern, which would have to remember every place in it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: Strings that are one token wherever a text holds them, as in the vocabulary's tokenizer file.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces shared out together; differencing takes time with the square of this.
POOL = 512


def encoder(ranks: bytes, special_tokens: dict[str, int] = SPECIAL_TOKENS) -> Callable[[str], list[int]]:
    """The byte-pair encoding of a rank file, with the special tokens that are not among its ranks."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    split = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=special_tokens)
    whole = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    some = partial(split.encode, allowed_special="all") if special_tokens else split.encode_ordinary

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for m in LONG_SPACE.finditer(text):
            closed = m.end() == len(text) or text.startswith(tuple(special_tokens), m.end())
            end = m.end() - (not closed)  # else the last space belongs to what follows
            ids += some(text[at:m.start()]) + whole.encode_ordinary(text[m.start():end])
            at = end
        return ids + some(text[at:])

    return encode


def share_out(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Window number of each piece, by multiway differencing; no window holds more than ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        slots, fullest = _difference(lengths, windows)
        if fullest <= capacity:
            return slots
        windows += 1 + (fullest - capacity) // capacity


def _difference(lengths: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    n = len(lengths)
    loads: dict[int, np.ndarray] = {}
    for i, x in enumerate(lengths.tolist()):
        loads[i] = np.zeros(k, dtype=np.int64)
        loads[i][0] = x
    heap = [(-x, i) for i, x in enumerate(lengths.tolist())] if k > 1 else [(0, i) for i in range(n)]
    heapq.heapify(heap)
    merges, new = [], n
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = loads.pop(a) + loads.pop(b)[::-1]  # loads are kept from full to empty
        order = np.argsort(-total, kind="stable")
        loads[new] = total = total[order]
        merges.append((new, a, b, order))
        heapq.heappush(heap, (int(total[-1] - total[0]), new))
        new += 1
    slots = np.zeros(n, dtype=np.int64)
    where = {heap[0][1]: np.arange(k)}  # window of each slot, from the last merge back to the single pieces
    fullest = int(loads[heap[0][1]][0])
    for node, a, b, order in reversed(merges):
        at = np.empty(k, dtype=np.int64)
        at[order] = where.pop(node)
        where[a], where[b] = at, at[::-1]
    for i in range(n):
        slots[i] = where[i][0]
    return slots, fullest


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, window: int, end: int, with_ids: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encode, closing = encoder(ranks), np.array([end], dtype="<u4").tobytes()
    sequence, left = 0, []  # left: pieces shorter than a window

    def emit(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> pa.RecordBatch:
        part, doc, start, ids, total = zip(*pieces)
        columns = [doc, start, [len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids], total,
                   [(p << 33) + s for p, s in zip(part, sequences)], offsets]
        if with_ids:
            columns.append(ids)
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    def share(pieces: list[tuple]) -> pa.RecordBatch:
        nonlocal sequence
        slots = share_out(np.array([len(p[3]) // 4 for p in pieces]), window).tolist()
        used: dict[int, int] = {}
        offsets = []
        for p, s in zip(pieces, slots):
            offsets.append(used.get(s, 0))
            used[s] = offsets[-1] + len(p[3]) // 4
        names = {s: sequence + i for i, s in enumerate(used)}
        sequence += len(used)
        return emit(pieces, [names[s] for s in slots], offsets)

    for batch in batches:
        full = []
        for part, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.array(encode(text or ""), dtype="<u4").tobytes() + closing
            total = len(ids) // 4
            whole = total - total % window
            full += [(part, doc, s, ids[4 * s:4 * (s + window)], total) for s in range(0, whole, window)]
            cuts = [whole, (whole + total) // 2, total] if total - whole > window // 2 else [whole, total]
            left += [(part, doc, s, ids[4 * s:4 * e], total) for s, e in zip(cuts, cuts[1:]) if e > s]
        if full:
            yield emit(full, list(range(sequence, sequence + len(full))), [0] * len(full))
            sequence += len(full)
        while len(left) >= 2 * POOL:
            yield share(left[:POOL])
            del left[:POOL]
    if left:
        yield share(left)


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW, end: int = END_OF_TEXT,
                   with_ids: bool = True) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Args:
        ranks: the content of a byte-pair rank file (base64 token and rank per line).
        end: id that closes every document.
        with_ids: also return each piece's token ids as little-endian 32-bit bytes.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    within the sequence. Each id lies in one piece. A null text counts as
    empty and still gives one closing id; rows that repeat a ``doc_id``, or
    have none, are packed like any other; other columns are ignored; an empty
    table gives no rows.
    """
    ship_package(docs.sparkSession)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema["doc_id"].dataType
    ddl = f"doc_id {id_type.simpleString()}, " + ", ".join(f"`{n}` bigint" for n in names) + ", ids binary" * with_ids
    source = docs.select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text")
    empty = docs.sparkSession.createDataFrame([], ddl)
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(empty.schema)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return source.mapInArrow(lambda batches: _pieces(batches, shared.value, window, end, with_ids, schema), ddl)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary, from ``folder`` or from where TOKENIZER_DIR points."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(), with_ids=False)
