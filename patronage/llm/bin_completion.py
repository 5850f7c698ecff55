"""Pack whole documents into as few training sequences as possible.

A document is only cut when it is longer than a sequence. The pieces are placed
by bin completion: the longest piece left opens a sequence, and the sets of other
pieces that could fill it are tried, fullest first, leaving out those that a
longer piece could improve. A branch ends when the room it has wasted rules out
fewer sequences than the best packing known, which starts as a best-fit one.

Packing works within the partitions of the input, so no text is shuffled. Pieces
of poorly filled sequences wait for the next ones of their partition.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import ship_package

WINDOW = 2048
END_OF_TEXT = 0
#: Pieces placed together, and the search's effort for each: sequences opened, and sets looked at for one sequence.
POOL, OPENED, SETS = 400, 1_200, 40
#: Sequences with more free room than this share wait for more pieces.
LOOSE = 0.005
#: Most texts' characters encoded together, and words whose ids are kept.
BATCH_CHARS, KEPT_WORDS = 2_000_000, 1_000_000


class WordEncoder:
    """A tokenizer that drops white space, so that every word is encoded once and looked up after that."""

    #: White space to Python, but a sign to the tokenizer.
    signs = re.compile(r"[\x1c-\x1f]")
    #: Letters and the signs after them, which are encoded apart.
    plain = re.compile(r"([^\W\d_]+)([,.;:!?)\]}\"]*)")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = tuple(t.content for t in special.values())
        self.parting, self.parting_id = next((t.content, i) for i, t in special.items())
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # the ids that end a run of letters or signs
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ids: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without offsets
        return np.array(found.ids, dtype="<u4").tobytes()

    def _cut(self, new: list[str], ids: np.ndarray, ends: np.ndarray, skip: int) -> None:
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, ends.tolist(), strict=True):
            self.ids[word] = raw[4 * start:4 * end]
            start = end + skip

    def _learn(self, new: set[str]) -> None:
        """Add the ids of words without special tokens."""
        alone = set(filter(str.isalpha, new))
        split = {w: m.groups() for w in new.difference(alone) if (m := self.plain.fullmatch(w))}
        letters = list(alone.union({a for a, _ in split.values()}.difference(self.ids)))
        ids = np.frombuffer(self._whole(" ".join(letters)), dtype="<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(letters):  # the tokenizer doesn't take some of them for letters
            alone, split = set(), {}
        else:
            self._cut(letters, ids, ends, 0)
        others = list({b for _, b in split.values() if b}.union(new.difference(alone, split)).difference(self.ids))
        ids = np.frombuffer(self._whole(self.parting.join(others)), dtype="<u4")
        self._cut(others, ids, np.r_[np.flatnonzero(ids == self.parting_id), len(ids)][:len(others)], 1)
        for word, (a, b) in split.items():
            if b:
                self.ids[word] = self.ids[a] + self.ids[b]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of every text."""
        if len(self.ids) > KEPT_WORDS:
            self.ids.clear()
        words = [None if self.signs.search(t) or any(s in t for s in self.special) else t.split() for t in texts]
        self._learn(set().union(*filter(None, words)).difference(self.ids))
        known = self.ids.__getitem__
        for text, each in zip(texts, words):
            yield self._whole(text) if each is None else b"".join(map(known, each))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """Later tasks of a worker find the words of the earlier ones."""
    return WordEncoder(tokenizer)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place the lengths, longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # free room and number of each open bin, sorted
    for x in sorted(lengths, reverse=True):
        i = bisect_left(rooms, (x, -1))
        room, at = rooms.pop(i) if i < len(rooms) else (capacity, len(bins))
        if at == len(bins):
            bins.append([])
        bins[at].append(x)
        if room > x:
            insort(rooms, (room - x, at))
    return bins


def _fillings(left: list[int], room: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Sets of the sorted lengths that fit into the room, as (free room, lengths), fullest first, without dominated ones."""
    found: list[tuple[int, tuple[int, ...]]] = []
    looked = 0

    def extend(end: int, room: int, chosen: tuple[int, ...]) -> bool:
        """Try every next length among the first ``end``, longest first; true when the search is over."""
        nonlocal looked
        at = bisect_right(left, room, 0, end) - 1
        if at < 0:  # nothing more fits
            looked += 1
            found.append((room, chosen))
            return room == 0 or looked >= SETS
        while at >= 0:
            x = left[at]
            if extend(at, room - x, (*chosen, x)):
                return True
            at = bisect_left(left, x, 0, at) - 1  # the next shorter one
            if at >= 0 and chosen and 2 * left[at] < x and room - x < left[0]:
                break  # what follows is filled by shorter pieces that fit elsewhere too
        return False

    extend(len(left), room, ())

    def dominated(free: int, chosen: tuple[int, ...]) -> bool:
        # a longer piece that is left would fit in place of a chosen one
        for x in set(chosen):
            i = bisect_right(left, x)
            if i < len(left) and left[i] <= x + free and left[i] not in chosen:
                return True
        return False

    kept = (f for f in sorted(set(found), key=lambda f: (f[0], len(f[1]))) if not dominated(*f))
    first = next(kept, None) or min(found)
    yield first
    yield from kept


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Lengths of each sequence, in as few sequences as the search finds."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    least = max(-(-total // capacity), sum(2 * x > capacity for x in lengths))
    opened = 0

    def complete(left: list[int], done: list[list[int]], wasted: int) -> bool:
        """Branch on the next sequence; true when the search is over."""
        nonlocal best, opened
        if not left:
            best = [list(b) for b in done]
            return len(best) == least
        opened += 1
        longest = left[-1]
        for free, chosen in _fillings(left[:-1], capacity - longest):
            if wasted + free > (len(best) - 1) * capacity - total:
                break  # no better than the best packing, and the rest is worse
            rest = left[:-1]
            for x in chosen:
                del rest[bisect_left(rest, x)]
            if complete(rest, [*done, [longest, *chosen]], wasted + free):
                return True
            if opened >= OPENED:
                return True
        return False

    if len(best) > least:
        complete(sorted(lengths), [], 0)
    return best


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end: int, with_ids: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder, closing, sequence = _encoder(tokenizer), np.array([end], dtype="<u4").tobytes(), 0
    waiting: list[tuple] = []  # pieces shorter than a window: partition, doc_id, piece, start, ids

    def emit(rows: list[tuple[tuple, int, int]]) -> pa.RecordBatch:
        pieces = [r[0] for r in rows]
        columns = [[p[1] for p in pieces], [p[2] for p in pieces], [p[3] for p in pieces], [len(p[4]) // 4 for p in pieces], [zlib.crc32(p[4]) for p in pieces],
                   [(p[0] << 33) + s for p, s, _ in rows], [offset for _, _, offset in rows]]
        if with_ids:
            columns.append([p[4] for p in pieces])
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    def place(pool: list[tuple], last: bool) -> tuple[list[tuple[tuple, int, int]], list[tuple]]:
        nonlocal sequence
        by_length: dict[int, list[tuple]] = {}
        for p in pool:
            by_length.setdefault(len(p[4]) // 4, []).append(p)
        bins = sorted(pack_lengths([len(p[4]) // 4 for p in pool], window), key=sum, reverse=True)
        rows, back = [], []
        for i, each in enumerate(bins):
            pieces = [by_length[x].pop() for x in each]
            if not last and 2 * i >= len(bins) and sum(each) < window * (1 - LOOSE):
                back += pieces
                continue
            offset = 0
            for p in pieces:
                rows.append((p, sequence, offset))
                offset += len(p[4]) // 4
            sequence += 1
        return rows, back

    def grouped() -> Iterator[tuple[list, list, list]]:
        part, doc, texts, size = [], [], [], 0
        for batch in batches:
            for p, d, t in zip(*batch.columns):
                part.append(p.as_py()), doc.append(d.as_py()), texts.append(t.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield part, doc, texts
                    part, doc, texts, size = [], [], [], 0
        yield part, doc, texts

    for part, doc, texts in grouped():
        full = []
        for p, d, ids in zip(part, doc, encoder.encode(texts)):
            ids += closing
            for i, start in enumerate(range(0, len(ids) // 4, window)):
                piece = (p, d, i, start, ids[4 * start:4 * (start + window)])
                if len(piece[4]) == 4 * window:
                    full.append((piece, sequence, 0))
                    sequence += 1
                else:
                    waiting.append(piece)
        if full:
            yield emit(full)
        while len(waiting) >= POOL:
            rows, back = place(waiting[:POOL], False)
            waiting = back + waiting[POOL:]
            yield emit(rows)
    if waiting:
        yield emit(place(waiting, True)[0])


def pack_whole_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into few sequences of at most ``window`` tokens.

    Args:
        tokenizer: the content of a tokenizer file that drops white space and has a special token.
        end: id that closes every document.
        with_ids: also return each piece's token ids as little-endian 32-bit bytes.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``
    within the sequence. Only a document of more than ``window`` ids has several
    pieces, all full but the last. A null text counts as empty and still gives one
    closing id; rows that repeat a ``doc_id``, or have none, are packed like any
    other; other columns are ignored; an empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    ship_package(spark)
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint" + ", ids binary" * with_ids
    schema = to_arrow_schema(spark.createDataFrame([], kind).schema)
    shared = spark.sparkContext.broadcast(tokenizer)
    source = docs.select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text")
    return source.mapInArrow(lambda b: _packed(b, shared.value, window, end, with_ids, schema), kind)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file of the 49k word vocabulary, from ``folder`` or from where TOKENIZER_DIR points."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of ``documents`` lies in sequences of 2,048 tokens, whole where it fits into one."""
    return pack_whole_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(), with_ids=False)
