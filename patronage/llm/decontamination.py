"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are reduced to lower-case words joined by single spaces, and every run of
ten benchmark words is a pattern. The search looks at the block of bytes that
ends at a position: a shift table says how far the next pattern could end at the
earliest, so positions in between are skipped; where the shift is zero, a bucket
of patterns with that suffix block is compared with the text byte by byte.

Tasks move thousands of search positions at once, each through its own stretch
of the text, so the tables are read with array lookups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import ensure_checkpoint_dir, ship_package

WINDOW_WORDS = 10
#: Most benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 16_000_000
#: Bytes of text that one search position walks through.
STRETCH = 1024
BATCH_BYTES = 8_000_000
SHIFT_BITS = 20

#: Lower-cases A to Z and turns every byte that is no letter, digit or part of a non-ASCII character into a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def word_line(text: str | None) -> bytes:
    """The text's words, each between single spaces; empty without words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


class Patterns:
    """Shift table and suffix buckets of patterns that are at least ``shortest`` bytes long."""

    def __init__(self, patterns: dict[bytes, set], block: int):
        self.items = patterns
        self.block, self.shortest = block, min(map(len, patterns))
        self.keep = np.uint64((1 << 8 * block) - 1)
        self.shift = np.full(1 << SHIFT_BITS, self.shortest - block + 1, dtype=np.int32)
        self.buckets = defaultdict(list)
        heads = defaultdict(list)
        for p in patterns:
            heads[p[:self.shortest]].append(p)
        for end in range(block, self.shortest + 1):
            keys = self.key(np.array([int.from_bytes(h[end - block:end], "little") for h in heads], dtype=np.uint64))
            np.minimum.at(self.shift, keys, self.shortest - end)
            if end == self.shortest:
                for key, same in zip(keys.tolist(), heads.values()):
                    self.buckets[key] += same

    def key(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self.keep) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (start, pattern) in the text, in no set order. The text must end in eight spare bytes."""
        blocks = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
        at = np.arange(self.shortest - 1, len(text) - 8, STRETCH)  # last byte of a pattern's head
        stop = np.minimum(at + STRETCH, len(text) - 8)
        while len(at):
            keys = self.key(blocks[at - self.block + 1])
            shift = self.shift[keys]
            hit = shift == 0
            for end, key in zip(at[hit].tolist(), keys[hit].tolist()):
                start = end - self.shortest + 1
                for p in self.buckets.get(key, ()):
                    if text.startswith(p, start):
                        yield start, p
            at = at + np.maximum(shift, 1)
            more = at < stop
            at, stop = at[more], stop[more]


def build_patterns(items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Searchers for all windows of the items; short items go into searchers of their own so that long shifts stay long."""
    classes: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = word_line(text).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[i:i + window]) + b" "
            classes[min(len(pattern).bit_length(), 6)][pattern].add(item)
    return [Patterns(dict(p), block=8 if size == 6 else min(3, min(map(len, p)))) for size, p in sorted(classes.items())]


def _search(lines: list[bytes], searchers: list[Patterns]) -> tuple[dict[int, list[tuple[int, int]]], dict[int, set]]:
    """Hit word ranges and item ids by number of the line."""
    text = b"\n".join(lines) + b"\n" + bytes(8)
    bounds = np.cumsum([0, *(len(x) + 1 for x in lines)])
    ranges, items = defaultdict(list), defaultdict(set)
    found = [(start, p, s.items[p]) for s in searchers for start, p in s.occurrences(text)]
    lines_at = np.searchsorted(bounds, [f[0] for f in found], side="right") - 1
    last = (-1, 0, 0)  # line, byte and number of words before it
    for k, (start, p, ids) in sorted(zip(lines_at.tolist(), found), key=lambda x: x[1][0]):
        line, byte, before = last if last[0] == k else (k, int(bounds[k]), 0)
        before += text.count(b" ", byte, start)
        last = (k, start, before)
        ranges[k].append((before, before + p.count(b" ") - 1))
        items[k] |= ids
    return ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s, e in sorted(ranges):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def _scan(batches: Iterator[pa.RecordBatch], searchers: list[Patterns], text_column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in whole.column(text_column)]) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(whole)]
        for batch in (whole.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            lines = [word_line(t.as_py()) for t in batch.column(text_column)]
            ranges, items = _search(lines, searchers)
            old_ranges, old_items = batch.column("hit_ranges").to_pylist(), batch.column("item_ids").to_pylist()
            new = {
                "n_words": [max(0, x.count(b" ") - 1) for x in lines],
                "hit_ranges": [_merged([(r["first"], r["end"]) for r in old] + ranges.get(i, [])) for i, old in enumerate(old_ranges)],
                "item_ids": [sorted({*old, *items.get(i, ())} - {None}) for i, old in enumerate(old_items)],
            }
            new["hit_ranges"] = [[{"first": s, "end": e} for s, e in r] for r in new["hit_ranges"]]
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], type=f.type) if f.name in new else batch.column(f.name) for f in schema], schema=schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    Args:
        docs: any columns, among them ``text``.
        benchmark: ``item_id`` and ``text``. A pattern is any ``window``
            consecutive words of an item, or the whole item when it is shorter.
        pass_bytes: benchmark text looked for in one pass. The patterns of a pass
            are broadcast, so this bounds their size; a larger benchmark is split
            by item and takes more passes over the documents.

    Returns the columns of ``docs`` with ``n_words``, ``hit_ranges`` (ranges of
    word numbers, end exclusive), ``item_ids`` (items found, in order),
    replacing columns of those names. Texts that are null or hold no word have
    no hits, and neither do such items; an item without an id still marks words
    but isn't listed. Repeated rows are treated alike; empty tables are fine.
    """
    spark = docs.sparkSession
    ship_package(spark)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + 2 * size // pass_bytes if size > pass_bytes else 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    out = docs.withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_ranges": F.array().cast("array<struct<first:bigint,end:bigint>>"),
        "item_ids": F.array().cast(f"array<{item_type}>")})
    from pyspark.sql.pandas.types import to_arrow_schema

    kind = out.schema
    schema = to_arrow_schema(kind)
    for k in range(passes):
        searchers = spark.sparkContext.broadcast(build_patterns(((r.item_id, r.text) for r in items.filter(part == k).toLocalIterator()), window))
        if k:
            ensure_checkpoint_dir(spark)
            out = out.checkpoint()  # else all passes would run, and hold their patterns, in one task
        out = out.mapInArrow(lambda batches, found=searchers: _scan(batches, found.value, "text", schema), kind)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    kept = find_contamination(docs.select(F.struct("*").alias("row"), "text"), benchmark, window).filter(F.size("hit_ranges") == 0)
    return kept.select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hit words and benchmark items found for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hits = F.aggregate("hit_ranges", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.first)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
