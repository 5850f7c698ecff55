"""Conversation repair on transcripts that are damaged first, as those of the tables are sound."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.llm.conversations import repair_conversations

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def damaged(conversations: DataFrame) -> DataFrame:
    """Drop, empty, cut off, repeat or rename one message in four, by a checksum of its id and turn."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    kind = F.crc32(F.concat_ws(":", blank("conv_id"), blank("turn"))) % 20
    text = F.when(kind == 1, "").when(kind == 2, F.regexp_replace(blank("text"), "[.!?]", "")).otherwise(blank("text"))
    copies = F.when(kind == 0, 0).when(kind == 3, 2).otherwise(1)
    return (conversations.select("conv_id", "turn", F.when(kind == 4, "user").otherwise(blank("role")).alias("role"), text.alias("text"), F.explode(F.array_repeat(F.lit(1), copies)).alias("copy"))
            .drop("copy"))


def _digests(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose edits come in order; texts are hashed as they pass."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    for conv, edits in groupby(rows(), key=lambda r: r["conv_id"]):
        n, audit, turns, before, digest, first = dict.fromkeys(COUNTS, 0), [], [], None, hashlib.sha256(), True
        for e in edits:
            audit.append(e["edit"])
            n["cost"] += e["cost"]
            if e["edit"] != "I":
                if e["fault"]:
                    n[e["fault"]] += 1
                if e["turn"] is not None and (not turns or turns[-1] != e["turn"]):
                    turns.append(e["turn"])
                initial = e["old_role"][:1]
                n["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            if e["edit"] != "D":
                digest.update(("" if first else "\n").encode() + f"{e['role']}:{e['text']}".encode())
                first = False
        n["gaps"] = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
        yield pa.RecordBatch.from_arrays([pa.array([conv], id_type), *(pa.array([n[c]], pa.int64()) for c in COUNTS), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                                         ["conv_id", *COUNTS, "audit", "repaired_sha256"])


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation of ``conversations`` after damage."""
    from pyspark.sql.pandas.types import to_arrow_type

    source = spark.read.parquet(f"{data_dir}/conversations.parquet")
    id_type = source.schema["conv_id"].dataType
    arrow_type = to_arrow_type(id_type)
    kind = f"conv_id {id_type.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"
    found = (repair_conversations(damaged(source)).repartition("conv_id").sortWithinPartitions("conv_id", "position")
             .mapInArrow(lambda b: _digests(b, arrow_type), kind))
    all_ids = source.select(F.col("conv_id").alias("id")).distinct()
    return all_ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
