"""Repair chat transcripts with as few edits as possible.

A sound conversation is empty, or holds user and assistant messages in turn, the
user first and the assistant last, after at most one system message. Messages
that are blank or repeated must go. The cheapest edits are found by
iterative-deepening A*: a depth-first search tries edits in the order of their
letters and turns back where the cost so far, plus the least that the rest must
cost, exceeds the bound; then the bound rises. What a failed state has proven
about its rest is kept in a table, so no state fails twice at one bound. The
first path that ends well is the answer.

Messages are sorted across all tasks and searched in sections of bounded length,
so that a very long conversation is shared out too. A section is searched for
every state that it can start and end in; afterwards the cheapest chain of
sections is taken, for which a task holds a few letters a message and no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from patronage.session import run_folder, ship_package

#: Most messages searched together.
SECTION = 64
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: States: nothing yet, after a system, a user and an assistant message. What may be kept in them, and what else comes next.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (AFTER_ASSISTANT, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT}
NEXT = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
SOUND_ENDS = frozenset([START, AFTER_ASSISTANT])

#: A message for the search: the initial of its role, and its fault.
Message = tuple[str, str | None]
Move = tuple[str, int, int, int]


def moves(messages: list[Message], i: int, state: int) -> Iterator[Move]:
    """Edits possible before message ``i``, in the order of their letters: (letter, cost, next message, next state)."""
    if i < len(messages):
        yield DELETE, DELETE_COST, i + 1, state
    yield INSERT, INSERT_COST, i, NEXT[state]
    if i < len(messages):
        initial, fault = messages[i]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST if fault == "truncated" else 0
            if (state, initial) in KEPT:
                yield KEEP, more, i + 1, KEPT[state, initial]
            yield REROLE, REROLE_COST + more, i + 1, NEXT[state]


def cheapest_edits(messages: list[Message], start: int = START, ends: frozenset[int] = SOUND_ENDS) -> list[Move] | None:
    """The cheapest edits that lead from ``start`` to one of ``ends``; of equal ones the first in ASCII order; None if no edits do."""
    least_rest = [0]  # of each message and all after it, whatever their order
    for initial, fault in reversed(messages):
        least_rest.append(least_rest[-1] + (DELETE_COST if fault else 0 if initial in "sua" and initial else REROLE_COST))
    least_rest.reverse()
    failed: dict[tuple[int, int], int] = {}  # what the rest costs at least, by states whose search has failed
    path: list[Move] = []

    most = DELETE_COST * len(messages) + 3 * INSERT_COST
    idle = ends <= {START, AFTER_SYSTEM}  # then all messages must go, but for a system message

    def least(i: int, state: int) -> int:
        if (i, state) in failed:
            return failed[i, state]
        if not idle:
            return least_rest[i]
        if state not in (START, AFTER_SYSTEM):
            return most + 1
        return max(0, len(messages) - i - (state not in ends)) * DELETE_COST

    def search(i: int, state: int, bound: int) -> bool:
        if i == len(messages) and state in ends:
            return True
        more = []
        for move in moves(messages, i, state):
            _, cost, *then = move
            if cost + least(*then) <= bound:
                path.append(move)
                if search(*then, bound - cost):
                    return True
                path.pop()
            more.append(cost + least(*then))
        failed[i, state] = min(more)
        return False

    while (bound := least(0, start)) <= most:
        if search(0, start, bound):
            return path
    return None


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each section the cheapest edits between every two states, as (start, end, cost, letters)."""
    for batch in batches:
        ways = []
        for messages, first, last in zip(*(batch.column(n).to_pylist() for n in ("messages", "first", "last"))):
            pairs = [(m["initial"], m["fault"]) for m in messages]
            found = []
            for start in [START] if first else range(4):
                for ends in [SOUND_ENDS] if last else [frozenset([s]) for s in range(4)]:
                    if (path := cheapest_edits(pairs, start, ends)) is not None:
                        end = path[-1][3] if path else start
                        found.append({"start": start, "end": end, "cost": sum(m[1] for m in path), "letters": "".join(m[0] for m in path)})
            ways.append(found)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("conv_id", "section", "messages")), pa.array(ways, kind)], ["conv_id", "section", "messages", "ways"])


def _chained(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The cheapest chain of each conversation's sections, which come in order; one row per edit."""
    rows = (r for b in batches for r in b.to_pylist())
    kinds = [("conv_id", id_type), ("position", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("at", pa.int64()), ("new_role", pa.string())]
    for conv, sections in groupby(rows, key=lambda r: r["conv_id"]):
        best = {START: (0, "", None)}  # by state: cost, letters, and the sections before as (section, way, those before it)
        for section in sections:
            found: dict[int, tuple] = {}
            ids = [(m["at"], m["initial"], m["fault"]) for m in section["messages"]]
            for way in section["ways"]:
                if way["start"] in best:
                    cost, letters, before = best[way["start"]]
                    new = (cost + way["cost"], letters + way["letters"], (ids, way, before))
                    if way["end"] not in found or new[:2] < found[way["end"]][:2]:
                        found[way["end"]] = new
            best = found
        chain, link = [], min(best.values(), key=lambda b: b[:2])[2]
        while link:
            chain.append(link[:2])
            link = link[2]
        position = 0
        for ids, way in reversed(chain):
            out, i, state, pairs = [], 0, way["start"], [m[1:] for m in ids]
            for letter in way["letters"]:
                _, cost, then, state = next(m for m in moves(pairs, i, state) if m[0] == letter)
                out.append((conv, position, letter, cost, ids[i][0] if then > i else None, ROLES[state] if letter in (INSERT, REROLE) else None))
                position, i = position + 1, then
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*out), kinds)], [n for n, _ in kinds])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Messages are taken by turn, those without one first, and within a
    turn by role and text. Each has at most one ``fault``: ``blank`` (no text but
    white space), ``duplicate`` (its role and text came earlier in the
    conversation) or ``truncated`` (no full stop, question or exclamation mark at
    its end). Roles count by their first letter.

    Returns one row per edit, in order of ``position``: ``conv_id``, ``edit`` (Keep,
    Rerole to user or assistant, Delete, or Insert an empty message), ``cost``, the
    message's ``turn``, ``old_role`` and ``fault``, and the new ``role`` and ``text``,
    which are null for deleted messages. Messages without a ``conv_id`` are one
    conversation; an empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = messages.sparkSession
    ship_package(spark)
    folder, order = run_folder(spark, "conversations"), ["conv_id", "turn", "role", "text"]
    (messages.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
     .withColumn("key", F.md5(F.to_json(F.struct("conv_id", "role", "text")))).write.parquet(folder))
    ordered = spark.read.parquet(folder)
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("at") > F.col("earliest"), "duplicate")
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    known = ordered.join(ordered.groupBy("key").agg(F.min("at").alias("earliest")), "key").withColumn("fault", fault).drop("key", "earliest")
    message = F.struct("at", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), "fault")
    whole = Window.partitionBy("conv_id")
    sections = (known.groupBy("conv_id", F.floor(F.col("at") / SECTION).alias("section")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
                .withColumn("first", F.col("section") == F.min("section").over(whole)).withColumn("last", F.col("section") == F.max("section").over(whole)))
    id_type = messages.schema["conv_id"].dataType
    conv = f"conv_id {id_type.simpleString()}"
    searched = sections.mapInArrow(_searched, f"{conv}, section bigint, messages array<struct<at:bigint,initial:string,fault:string>>, ways array<struct<start:int,end:int,cost:bigint,letters:string>>")
    arrow_type = to_arrow_type(id_type)
    edits = (searched.repartition("conv_id").sortWithinPartitions("conv_id", "section")
             .mapInArrow(lambda b: _chained(b, arrow_type), f"{conv}, position bigint, edit string, cost int, at bigint, new_role string"))
    left = F.col("edit") != DELETE
    return edits.join(known.drop("conv_id"), "at", "left").select(
        "conv_id", "position", "edit", "cost", "turn", F.col("role").alias("old_role"), "fault",
        F.when(left, F.coalesce("new_role", "role")).alias("role"), F.when(left, F.coalesce("text", F.lit(""))).alias("text"))
