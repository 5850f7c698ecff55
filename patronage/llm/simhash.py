"""Near-duplicate documents by SimHash, found with covering bit masks.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Fingerprints that differ in few bits link their documents, and
linked documents form a group.

Candidates come from a covering family of masks: every bit position gets a
non-zero vector of ``distance + 1`` bits, and every such vector gives one mask,
of the positions at an odd inner product with it. The vectors of ``distance``
differing positions never span the whole space, so some mask leaves all of them
out, and the pair agrees under that mask. No pair within the distance is missed,
whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.llm.graph import connected_components
from patronage.session import ship_package

SHINGLE_WORDS = 3
BIT_DISTANCE = 3
SEED = 42
OCTET_OFFSETS = 256 * np.arange(8)
OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: Fingerprints compared with each other at once.
BLOCK = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; zero without words.

    Letters A to Z are lower-cased, words are separated by ASCII white space, and
    a text with fewer words than a shingle is one shingle.
    """
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], dtype=">u8")
    octets = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + OCTET_OFFSETS).ravel(), minlength=8 * 256)
    ones = (octets.reshape(8, 256) @ OCTET_BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def covering_masks(distance: int) -> list[int]:
    """Masks of which at least one leaves out any ``distance`` positions (as signed 64-bit numbers)."""
    vectors = range(1, 1 << (distance + 1))
    masks = [sum(1 << i for i in range(64) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(prints: np.ndarray, distance: int, free: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all pairs within the distance would.

    ``free`` has the bits in which the fingerprints may differ. A large set is
    split first: one of ``distance + 1`` parts of the free bits is the same in
    any two linked fingerprints, so each part's equal values make smaller sets.
    """
    n = len(prints)
    if n > BLOCK and free.bit_count() > distance:
        positions = [i for i in range(64) if free >> i & 1]
        out = []
        for part in np.array_split(positions, distance + 1):
            mask = sum(1 << int(i) for i in part)
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
                if len(group) > 1:
                    out += _forest(group, distance, free & ~mask)
        return out
    left = np.arange(n)
    out = []
    while len(left):  # grow one tree at a time; every fingerprint is compared with those not yet in a tree
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(prints[left][:, None] ^ prints[reached][None, :BLOCK]) <= distance
            hit = near.any(axis=1)
            out.append((prints[left[hit]], prints[reached[near[hit].argmax(axis=1)]]))
            reached = np.concatenate([reached[BLOCK:], left[hit]])
            left = left[~hit]
    return out


def _linked(batches: Iterator[pa.RecordBatch], distance: int, masks: list[int]) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (mask number, masked bits); the rows come sorted by both."""
    free = [~m & (1 << 64) - 1 for m in masks]
    rest = np.empty((0, 3), dtype=np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch | None:
        bounds = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
        starts, ends = np.r_[0, bounds], np.r_[bounds, len(rows)]
        found = []
        pair = ends - starts == 2  # most runs by far are pairs
        x, y = rows[starts[pair], 2].view(np.uint64), rows[starts[pair] + 1, 2].view(np.uint64)
        near = np.bitwise_count(x ^ y) <= distance
        found.append((x[near], y[near]))
        for s, e in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            found += _forest(rows[s:e, 2].view(np.uint64), distance, free[rows[s, 0]])
        a, b = (np.concatenate(c).view(np.int64) for c in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
        last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield links(np.ascontiguousarray(rows[:cut]))
        rest = rows[cut:]
    if len(rest):
        yield links(np.ascontiguousarray(rest))


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)) if n == "bits" else batch.column(n) for n in names], names=names)


def _printed(docs: DataFrame, words: int) -> DataFrame:
    """The columns of ``docs`` with ``bits``, the fingerprint, in place of ``text``."""
    ship_package(docs.sparkSession)
    kind = docs.drop("text").withColumn("bits", F.lit(0).cast("bigint")).schema
    return docs.mapInArrow(lambda b: _fingerprints(b, words, kind.names), kind).checkpoint()


def _rooted(nodes: DataFrame, distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint of the group, to a table with one row for each fingerprint ``bits``."""
    masks = covering_masks(distance)
    table = F.array(*[F.struct(F.lit(i).cast("bigint").alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(masks)])
    buckets = (nodes.select("bits", F.explode(table).alias("t")).select("t.mask", "t.key", "bits")
               .repartition("mask", "key").sortWithinPartitions("mask", "key"))
    links = buckets.mapInArrow(lambda b: _linked(b, distance, masks), "a bigint, b bigint")
    roots = connected_components(links)
    return nodes.join(roots, nodes.bits == roots.node, "left").select(*nodes.columns, F.coalesce("root", "bits").alias("root"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = BIT_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    between fingerprints at ``distance`` or fewer differing bits.

    Documents with equal fingerprints are one node of the link graph, so copies
    are never paired with each other. Texts without words, null ones included,
    have fingerprint zero and are linked like any other. Rows that repeat a
    ``doc_id`` each keep their row; a null ``doc_id`` is never a group's name
    unless the group has no other. Other columns are ignored, and an empty
    table gives no rows.
    """
    prints = _printed(docs.select("doc_id", "text"), words)
    named = _rooted(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), distance)
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = BIT_DISTANCE) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are returned. A group is known by its fingerprints, so different
    texts stay even if they share a ``doc_id`` or have none. Rows without a
    ``doc_id`` stay only where their group has no other; among rows of one
    ``doc_id`` a hash of the whole row decides, and of equal rows one stays.
    """
    others = F.to_json(F.struct(*[c for c in docs.columns if c != "text"]))
    # two hashes: at 64 bits alone, two of some billion different rows would meet
    keyed = docs.withColumn("_text", F.xxhash64("text")).withColumn("_row", F.xxhash64(others, "text"))
    prints = _printed(keyed.select("doc_id", "text", "_text", "_row"), words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "_text")).alias("first")
    kept = _rooted(prints.groupBy("bits").agg(first), distance).groupBy("root").agg(F.min("first").alias("first"))
    return keyed.join(kept.select("first._text", "first._row"), ["_text", "_row"], "left_semi").dropDuplicates(["_text", "_row"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
