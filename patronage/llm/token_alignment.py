"""Line up the tokens of two tokenizers over a corpus.

Equal texts are brought together by a shuffle of the full texts, and each is
tokenised and aligned once; its token pairs then count as often as the text
occurs. The corpus-wide counts go back to the texts, and a join by the text's
checksum brings the measures to all documents.

A text is cut before the single spaces that follow a word. No token of either
tokenizer crosses such a place, so what lies between two of them is looked up
after its first use. Pairs are counted per block of texts before they are
shuffled, and only the block's distinct pairs fetch their counts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patronage.llm.packing import encoder, read_ranks
from patronage.session import run_folder, ship_package

#: Characters of text per block, and stretches whose alignment a task keeps.
BLOCK_CHARS, KEPT_STRETCHES = 3_000_000, 200_000
CUT = re.compile(r"(?<!\s) ")
NO_TOKENS = ("", [0, 0, 0, 0], [], [])

TEXT_FIELDS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = ("block bigint, a array<int>, b array<int>, docs array<bigint>, keys array<string>, "
         + ", ".join(f"{n} array<bigint>" for n in TEXT_FIELDS) + ", groups_sha256 array<string>, ends array<bigint>, pairs binary, links binary")
#: While blocks are read and written: few of them at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def piece_bytes(model) -> list[bytes]:
    """What each piece of a sentence-piece model stands for."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        out.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return out


class Aligner:
    """Aligns both tokenizers' tokens of texts; keeps what it has seen."""

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = encoder(ranks, {})
        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.model)
        sizes = {int(b): len(base64.b64decode(a)) for a, b in map(bytes.split, ranks.splitlines())}
        self.size_a, self.size_b = [sizes.get(i, 0) for i in range(max(sizes) + 1)], list(map(len, self.bytes_b))
        self.space = self.model.piece_to_id("▁")  # the model adds no space to an empty text
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.valid, self.groups, self.pair_ids = bytearray(), [], {}
        self.sizes, self.pairs, self.times, self.ends = (array("q", x) for x in ([], [], [], [0]))  # of all stretches, one after the other

    def align(self, raw: bytes, a: list[int], b: list[int]) -> tuple[str, list[int], list[int], list[int]] | None:
        """Groups as text, [tokens, tokens, groups, links], linked pairs (A id in the upper half) and how often each is; None if B can't spell the bytes."""
        if b"".join([self.bytes_b[i] for i in b]) != raw:
            return None
        groups, pairs, more, size_a, size_b = [], [], Counter(), self.size_a, self.size_b
        own_a, own_b, at_a, at_b, j = [], [], 0, 0, 0
        for x in a:
            own_a.append(x)
            at_a += size_a[x]
            while at_b < at_a:
                own_b.append(b[j])
                at_b += size_b[b[j]]
                j += 1
            if at_a == at_b:
                if len(own_a) == 1 == len(own_b):
                    groups.append(f"{x}|{own_b[0]}")
                    pairs.append(x << 32 | own_b[0])
                else:
                    groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
                    if len(own_a) * len(own_b) < 100:
                        pairs += [x << 32 | y for x in own_a for y in own_b]
                    else:
                        times_b = Counter(own_b)
                        for x, n in Counter(own_a).items():
                            for y, m in times_b.items():
                                more[x << 32 | y] += n * m
                own_a, own_b = [], []
        times = [1] * len(pairs) + list(more.values())
        return ";".join(groups), [len(a), len(b), len(groups), sum(times)], pairs + list(more), times

    def ids_a(self, stretches: list[str]) -> Iterator[list[int]]:
        """A's tokens of every stretch after a space; all are encoded as one text, which is cut where the next one begins."""
        ids = np.array(self.encode_a("".join([f" {s}" for s in stretches])), dtype=np.int64)
        ends = np.cumsum(np.array(self.size_a)[ids])
        cuts = np.searchsorted(ends, np.cumsum([len(s.encode()) + 1 for s in stretches])) + 1
        ids = ids.tolist()
        return (ids[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist()))

    def learn(self, new: list[str]) -> None:
        alone = [s for s in new if not s or s[-1].isspace()]  # white space at an end would run into the next stretch
        new = [s for s in new if s and not s[-1].isspace()]
        tokens = [*self.ids_a(new), *(self.encode_a(f" {s}") for s in alone)]
        new += alone
        for stretch, a, b in zip(new, tokens, self.model.encode(new, num_threads=1)):
            found = self.align(f" {stretch}".encode(), a, b or [self.space])
            groups, sizes, pairs, times = found or NO_TOKENS
            self.known[stretch] = len(self.valid)
            self.valid.append(found is not None)
            self.groups.append(groups)
            self.sizes.extend(sizes)
            self.pairs.extend([self.pair_ids.setdefault(p, len(self.pair_ids)) for p in pairs])
            self.times.extend(times)
            self.ends.append(len(self.pairs))

    def block(self, number: int, keys: list[str], texts: list[str], copies: list[int]) -> pa.RecordBatch:
        """Measures of the texts, their links by pair, and for each pair the number of documents that hold it."""
        if len(self.known) > KEPT_STRETCHES:
            self.forget()
        stretches = [CUT.split(f" {t}")[1:] for t in texts]
        self.learn(list({s for each in stretches for s in each}.difference(self.known)))
        ends, pairs, times, sizes = (np.array(x, dtype=np.int64) for x in (self.ends, self.pairs, self.times, self.sizes))
        sizes = sizes.reshape(-1, len(TEXT_FIELDS))
        held, links, measures, digests = [], [], [], []
        for each in stretches:
            ids = [self.known[s] for s in each]
            if not all(self.valid[i] for i in ids):
                held.append(np.zeros(0, dtype=np.int64)), links.append(held[-1]), measures.append(NO_TOKENS[1]), digests.append("")
                continue
            own, n = np.unique(np.array(ids), return_counts=True)
            measures.append(n @ sizes[own])
            digests.append(hashlib.sha256(";".join([self.groups[i] for i in ids]).encode()).hexdigest())
            length = ends[own + 1] - ends[own]
            at = np.repeat(ends[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
            pair, where = np.unique(pairs[at], return_inverse=True)
            held.append(pair)
            links.append(np.bincount(where, np.repeat(n, length) * times[at], len(pair)).astype(np.int64))
        lengths, all_held = np.array([len(h) for h in held]), np.concatenate(held)
        docs = np.bincount(all_held, np.repeat(copies, lengths), len(self.pair_ids)).astype(np.int64)
        present = np.flatnonzero(docs)
        place = np.zeros(len(docs), dtype=np.int32)
        place[present] = np.arange(len(present))
        names = np.array(list(self.pair_ids), dtype=np.int64)[present]
        one = lambda values, kind: pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
        columns = [pa.array([number]), one(names >> 32, pa.int32()), one(names & 0xFFFFFFFF, pa.int32()), one(docs[present], pa.int64()), one(keys, pa.string()),
                   *(one(x, pa.int64()) for x in np.array(measures).T), one(digests, pa.string()), one(np.cumsum(lengths), pa.int64()),
                   pa.array([place[all_held].tobytes()], pa.binary()), pa.array([np.concatenate(links).tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in BLOCK.split(", ")])


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    """Later tasks of a worker find the stretches of the earlier ones."""
    return Aligner(ranks, model)


def _blocks(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    aligner, number, part = _aligner(ranks, model), 0, 0
    keys, texts, copies, size = [], [], [], 0
    for batch in batches:
        for part, key, text, n in zip(*batch.columns):
            keys.append(key.as_py()), texts.append(text.as_py()), copies.append(n.as_py())
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield aligner.block((part.as_py() << 33) + number, keys, texts, copies)
                number, keys, texts, copies, size = number + 1, [], [], [], 0
    if texts:
        yield aligner.block((part.as_py() << 33) + number, keys, texts, copies)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, from blocks with the corpus-wide counts of their pairs."""
    for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        values = {n: row.column(n)[0] for n in row.schema.names}
        ends, count, best = (np.asarray(values[n].values) for n in ("ends", "count", "best"))
        pairs, links = np.frombuffer(values["pairs"].as_buffer(), np.int32), np.frombuffer(values["links"].as_buffer(), np.int64)
        by_text = lambda x: np.diff(np.r_[0, np.cumsum(x)][np.r_[0, ends]])
        kept = ["keys", *TEXT_FIELDS, "groups_sha256"]
        yield pa.RecordBatch.from_arrays([*(values[n].values for n in kept), pa.array(by_text(links * best[pairs])), pa.array(by_text(links * count[pairs]))],
                                         ["key", *kept[1:], "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-pair rank file (A) and a sentence-piece model (B).

    A text is tokenised with a space before it. Where tokens of both end at one
    byte, the text is cut into groups, and every A and B token within a group are
    linked.

    Returns two tables. The first has one row per document: ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the B token that most
    documents link with the A token, ties included), ``count_sum`` (over all links,
    how many documents hold the pair) and ``groups_sha256`` (of the ids by group). The
    second has one row per pair of ids ``a`` and ``b``: in how many documents, ``n``,
    they are linked, and whether no other ``b`` has more, ``best``.

    Texts that are null or empty, or that a tokenizer can't spell, have no tokens:
    all zero and an empty checksum. Every row counts as a document, also those that
    repeat a ``doc_id`` or have none; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "token_alignment")
    shared = spark.sparkContext.broadcast((ranks, model))
    key = F.sha2("text", 256).alias("key")
    texts = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    blocks = texts.select(F.spark_partition_id().cast("bigint").alias("part"), key, "text", "copies").mapInArrow(lambda b: _blocks(b, *shared.value), BLOCK)
    before = {k: spark.conf.get(k) for k in SMALL_BATCHES}
    try:
        for k, v in SMALL_BATCHES.items():
            spark.conf.set(k, v)
        blocks.write.parquet(f"{folder}/blocks")
        blocks = spark.read.parquet(f"{folder}/blocks")
        held = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "docs"))).select("block", "pos", "col.*")
        counts = held.groupBy("a", "b").agg(F.sum("docs").alias("n"))
        counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a"))).write.parquet(f"{folder}/pairs")
        pairs = spark.read.parquet(f"{folder}/pairs")
        fetched = held.join(pairs, ["a", "b"]).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pos", "n", F.col("best").cast("bigint").alias("best")))).alias("found"))
        kind = "key string, " + ", ".join(f"{n} bigint" for n in TEXT_FIELDS) + ", groups_sha256 string, n_best bigint, count_sum bigint"
        (blocks.drop("a", "b", "docs").join(fetched.select("block", F.col("found.n").alias("count"), "found.best"), "block")
         .mapInArrow(_measured, kind).write.parquet(f"{folder}/texts"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    number = lambda n: F.coalesce(n, F.lit(0).cast("bigint")).alias(n)
    measures = docs.select("doc_id", key).join(spark.read.parquet(f"{folder}/texts"), "key", "left").select(
        "doc_id", *map(number, [*TEXT_FIELDS, "n_best", "count_sum"]), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return measures, pairs


def read_pieces(folder: str | None = None) -> bytes:
    """The model file of the 32k piece vocabulary, from ``folder`` or from where TOKENIZER_DIR points."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document of ``documents``."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(), read_pieces())[0]
