"""Remove repeated passages, to the byte, from a corpus of any size.

A byte goes when it lies in a string of a set length that also starts earlier in
the corpus. Sorting all suffixes would find these strings, but takes many times
the corpus in disk. Here only a sample of suffixes is compared: every string has
an anchor, the sequence in it with the smallest hash, so equal strings have equal
anchors. Neighbouring strings with one anchor form a run.

1. Runs are dealt out by anchor. A run whose text also occurs earlier is repeated
   as a whole, which settles nearly all repeated text.
2. Runs that share an anchor, and enough text on one side of it, with a run of
   another text lie at the ends of repeated passages. They are compared again
   string by string.

Tasks drop repetitions within their own share before anything is shuffled, so a
passage that a large part of all documents holds reaches another task only once
per batch. Texts are never gathered by content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import run_folder, ship_package

STRING_BYTES = 100
ANCHOR_BYTES = 32
#: Text hashed at once, and text whose runs are compared at once.
CHUNK_BYTES, PART_BYTES = 1 << 19, 8_000_000
#: While a table is written: small Arrow batches, as two tasks of an executor hold them at once beside Spark's
#: copies, and no shuffle files kept after it.
WRITE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

RUN = np.dtype([("anchor", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("first", "<u4"), ("n", "<u4"), ("left", "<u4"), ("right", "<u4")])
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Hashes:
    """Hashes of any stretch of a text, from running sums of its bytes' codes times powers of a base."""

    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, text: np.ndarray, which: int):
        up, self.down = self._powers(which, len(text) + 1)
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[which][text] * up[:len(text)], out=self.sums[1:])

    @classmethod
    def _powers(cls, which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if which not in cls.powers or len(cls.powers[which][0]) < n:
            tables = []
            for base in (BASES[which], pow(BASES[which], -1, 1 << 64)):
                steps = np.full(max(n, CHUNK_BYTES + STRING_BYTES), base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps))
            cls.powers[which] = tuple(tables)
        return cls.powers[which]

    def of(self, start, end) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        raw = (raw ^ raw >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return raw ^ raw >> np.uint64(32)


def _starts(lengths: np.ndarray, size: int) -> np.ndarray:
    """Positions in the joined texts at which a string of ``size`` bytes fits into its text."""
    fits = np.ones(lengths.sum(), dtype=bool)
    for end, n in zip(np.cumsum(lengths), lengths):
        fits[end - min(n, size - 1):end] = False
    return np.flatnonzero(fits)


def anchored_runs(text: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The runs of the joined texts; ``first`` counts from the start of all, ``doc`` stays zero."""
    starts = _starts(lengths, size)
    if not len(starts):
        return np.zeros(0, dtype=RUN)
    width = min(ANCHOR_BYTES, size)
    keys, at = Hashes(text, 0), np.arange(len(text) - width + 1)
    low = np.uint64((1 << 24) - 1)
    least = keys.of(slice(0, len(at)), slice(width, None)) & ~low | at.astype(np.uint64) & low  # ties go to the left
    span, reach = size - width + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[:reach - span], least[span - reach:])
    anchors = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)])
    last = np.r_[new[1:], len(starts)] - 1
    runs = np.zeros(len(new), dtype=RUN)
    runs["anchor"] = keys.of(anchors[new], anchors[new] + width)
    runs["text"] = Hashes(text, 1).of(starts[new], starts[last] + size)
    runs["first"], runs["n"] = starts[new], last - new + 1
    # a string shared by two runs goes on for half its remaining bytes on one side of the anchor at least
    a, half = anchors[new], (size - width) // 2
    for side, fits, s in (("left", starts[new] <= a - half, a - half), ("right", starts[last] + size >= a + width + half, a + width)):
        runs[side][fits] = (keys.of(s[fits], s[fits] + half) >> np.uint64(32)) | np.uint64(1)  # zero: no such side
    return runs


def single_strings(text: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Every string of the joined texts as a run of its own."""
    starts = _starts(lengths, size)
    runs = np.zeros(len(starts), dtype=RUN)
    runs["anchor"], runs["text"] = (Hashes(text, i).of(starts, starts + size) for i in (0, 1))
    runs["first"], runs["n"] = starts, 1
    return runs


def split_repeated(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the earliest run of every text, in order of anchors; the repeated ones)."""
    runs = runs[np.lexsort((runs["first"], runs["doc"], runs["text"], runs["anchor"]))]
    new = np.r_[True, (np.diff(runs["anchor"]) != 0) | (np.diff(runs["text"]) != 0)][:len(runs)]
    earliest = runs[new][np.cumsum(new) - 1]
    again = (runs["doc"] != earliest["doc"]) | (runs["first"] != earliest["first"])  # else a repeated row
    return runs[new], runs[again]


def _meet_again(anchors: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Whether another entry has the same anchor and the same side, which isn't zero."""
    order = np.lexsort((sides, anchors))
    same = (np.diff(anchors[order]) == 0) & (np.diff(sides[order]) == 0) & (sides[order][1:] != 0)
    out = np.zeros(len(anchors), dtype=bool)
    out[order] = np.r_[same, False] | np.r_[False, same]
    return out


def _dealt(batches: Iterator[pa.RecordBatch], find: Callable, size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of the batches' texts (``doc_id``, ``offset``, ``piece``), packed by the part that compares them."""
    def deal(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        lengths = np.array([len(p[2]) for p in pieces])
        runs = find(np.frombuffer(b"".join(p[2] for p in pieces), dtype=np.uint8), lengths, size)
        ends = np.cumsum(lengths)
        owner = np.searchsorted(ends, runs["first"], side="right")
        runs["doc"] = np.array([p[0] for p in pieces], dtype=np.int64)[owner]
        runs["first"] += (np.array([p[1] for p in pieces]) - (ends - lengths))[owner].astype(np.int64).astype("<u4")
        first, again = split_repeated(runs)
        to = (first["anchor"] >> np.uint64(20)) % np.uint64(parts)
        order = np.lexsort((first["first"], first["doc"], to))
        groups = np.split(first[order], np.flatnonzero(np.diff(to[order])) + 1)
        part = [int(g["anchor"][0] >> np.uint64(20)) % parts for g in groups if len(g)]
        pack = lambda rows: b"".join(rows[name].tobytes() for name in RUN.names)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([*part, int(lengths.sum()) % parts], pa.int32()), "settled": [False] * len(part) + [True],
            "runs": pa.array([*(pack(g) for g in groups if len(g)), pack(again)], pa.binary())})

    held, total = [], 0
    for batch in batches:
        for doc, offset, piece in zip(*(batch.column(i) for i in range(3))):
            raw, doc, offset = memoryview(piece.as_buffer()), doc.as_py(), offset.as_py()
            for s in range(0, max(1, len(raw) - size + 1), CHUNK_BYTES):  # strings of a long text are dealt out in chunks
                part = bytes(raw[s:s + CHUNK_BYTES + size - 1])
                held.append((doc, offset + s, part))
                total += len(part)
                if total >= CHUNK_BYTES:
                    yield deal(held)
                    held, total = [], 0
    if held:
        yield deal(held)


def _compared(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, and unsettled runs, of each part; the rows come sorted by part."""
    def unpack(raw: pa.Buffer) -> np.ndarray:
        runs, at = np.zeros(raw.size // RUN.itemsize, dtype=RUN), 0
        for name in RUN.names:
            n = len(runs) * RUN[name].itemsize
            runs[name], at = np.frombuffer(raw.slice(at, n), dtype=RUN[name]), at + n
        return runs

    def out(runs: np.ndarray, repeated: bool) -> pa.RecordBatch:
        first = runs["first"].astype(np.int64)
        return pa.RecordBatch.from_pydict({"doc_id": runs["doc"], "first": first, "end": first + runs["n"] + size - 1, "repeated": np.full(len(runs), repeated)})

    def compare(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        runs = np.concatenate(parts)
        parts.clear()
        first, again = split_repeated(runs)
        del runs
        yield out(again, True)
        if len(first):
            same = np.diff(first["anchor"]) == 0
            first = first[np.r_[same, False] | np.r_[False, same]]
        if len(first):
            yield out(first[_meet_again(first["anchor"], first["left"]) | _meet_again(first["anchor"], first["right"])], False)

    held, current = [], None
    for batch in batches:
        for part, settled, raw in zip(*(batch.column(i) for i in range(3))):
            part, raw = part.as_py(), raw.as_buffer()
            if settled.as_py():
                yield out(unpack(raw), True)
                continue
            if part != current and held:
                yield from compare(held)
                held = []
            current = part
            held.append(unpack(raw))
    if held:
        yield from compare(held)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, raw, spans in zip(*(batch.column(i) for i in range(3))):
            doc, raw, spans = doc.as_py(), memoryview(raw.as_buffer()), [(s["first"], s["end"]) for s in spans.as_py()]
            yield pa.RecordBatch.from_pydict({"doc_id": [doc] * len(spans), "offset": [s for s, _ in spans], "piece": pa.array([bytes(raw[s:e]) for s, e in spans], pa.binary())})


def _removed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
        new = {"spans": [], "kept": []}
        for raw, spans in zip(batch.column("_raw"), batch.column("_spans")):
            raw, merged = raw.as_buffer().to_pybytes(), []
            for s, e in sorted((s["first"], s["end"]) for s in spans.as_py() or []):
                if merged and s <= merged[-1][1]:
                    merged[-1][1] = max(e, merged[-1][1])
                else:
                    merged.append([s, e])
            cuts = [0, *(x for span in merged for x in span), len(raw)]
            new["kept"].append(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            new["spans"].append([{"first": s, "end": e} for s, e in merged])
        new["kept_sha256"] = [hashlib.sha256(k).hexdigest() for k in new["kept"]]
        yield pa.RecordBatch.from_arrays([pa.array(new[f.name], type=f.type) if f.name in new else batch.column(f.name) for f in schema], schema=schema)


def remove_repeated_text(docs: DataFrame, size: int = STRING_BYTES, with_text: bool = True) -> DataFrame:
    """Cut out every byte that lies in a ``size``-byte string which also starts earlier.

    Earlier means in a document (``doc_id`` integer, ``text``) with a smaller id, or
    earlier in the same one. Overlapping strings count, and strings are judged on
    the input. Returns ``doc_id``, ``n_bytes``, ``spans`` (what was cut; byte
    positions, end exclusive), ``kept_sha256`` and, on request, ``kept``, the
    remaining bytes (a cut can fall inside a character).

    Null texts count as empty. Rows that repeat an id must repeat its text; they
    are one document and all keep their row. Rows without an id are returned whole
    and compared with nothing. Other columns are ignored; an empty table gives no
    rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("raw"))
    named = texts.filter(F.col("doc_id").isNotNull() & (F.length("raw") >= size))
    parts = 1 + (named.agg(F.sum(F.length("raw"))).first()[0] or 0) // PART_BYTES
    folder = run_folder(spark, "repeated_text")

    def compared(pieces: DataFrame, find: Callable, name: str) -> DataFrame:
        dealt = pieces.mapInArrow(lambda b: _dealt(b, find, size, parts), "part int, settled boolean, runs binary")
        found = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(lambda b: _compared(b, size), "doc_id bigint, first bigint, end bigint, repeated boolean")
        before = {k: spark.conf.get(k) for k in WRITE_SETTINGS}
        try:
            for k, v in WRITE_SETTINGS.items():
                spark.conf.set(k, v)
            found.write.parquet(f"{folder}/{name}")
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        return spark.read.parquet(f"{folder}/{name}")

    by_doc = lambda frame: frame.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("_spans"))
    runs = compared(named.select("doc_id", F.lit(0).cast("bigint").alias("offset"), "raw"), anchored_runs, "runs")
    pieces = named.join(by_doc(runs.filter("not repeated").distinct()), "doc_id").mapInArrow(_cut_pieces, "doc_id bigint, offset bigint, piece binary")
    strings = compared(pieces, single_strings, "strings")
    spans = by_doc(runs.union(strings).filter("repeated"))
    kind = "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,end:bigint>>, kept_sha256 string" + ", kept binary" * with_text
    schema = to_arrow_schema(spark.createDataFrame([], kind).schema)
    return (texts.join(spans, "doc_id", "left").select("doc_id", F.length("raw").cast("bigint").alias("n_bytes"), F.col("raw").alias("_raw"), "_spans")
            .mapInArrow(lambda b: _removed(b, schema), kind))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without strings of 100 bytes that occur earlier."""
    found = remove_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.first)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
