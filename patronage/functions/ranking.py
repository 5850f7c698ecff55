"""Exact percentiles and order statistics without holding a column in one task.

``values_at_ranks`` finds the values at given 0-based ascending ranks. It
asks ``percentile_approx`` for values bracketing each rank, counts the rows
below each bracket, and brings only the distinct values inside the brackets
(with their counts) to the driver. Brackets with too many values are searched
in turn, so the driver gets a fixed number however large the table, and a value repeated by a third of the rows is still one entry.
``exact_percentiles`` uses it for linear-interpolation percentiles (numpy's
default and SQL's ``percentile_cont``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 20000
#: Most distinct values that are brought to the driver.
MOST_VALUES = 20_000


def _finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def _values(df: DataFrame, column: str | Column) -> DataFrame:
    col = F.col(column) if isinstance(column, str) else column
    return df.select(col.cast("double").alias("v")).where(_finite(F.col("v")))


def values_at_ranks(vals: DataFrame, n: int, lo_v: float, hi_v: float, ranks: list[int],
                    accuracy: int = _ACCURACY, margin_scale: int = 1) -> dict[int, float]:
    """Values at 0-based ascending ranks of the one-column frame ``vals`` (column ``v``)."""
    order = sorted(set(ranks))
    margin = 3.0 * margin_scale / accuracy
    lo_p = [max(0.0, k / n - margin) for k in order]
    hi_p = [min(1.0, (k + 1) / n + margin) for k in order]
    approx = vals.agg(
        F.percentile_approx("v", F.array(*[F.lit(p) for p in lo_p]), accuracy).alias("lo"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in hi_p]), accuracy).alias("hi"),
    ).collect()[0]
    lows = [lo_v if p == 0.0 else float(v) for p, v in zip(lo_p, approx["lo"])]
    highs = [hi_v if p == 1.0 else float(v) for p, v in zip(hi_p, approx["hi"])]
    in_any = None
    for lo, hi in zip(lows, highs):
        cond = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
        in_any = cond if in_any is None else (in_any | cond)
    if vals.where(in_any).select("v").distinct().limit(MOST_VALUES + 1).count() > MOST_VALUES:
        # Too many values lie near the ranks: search again within each bracket.
        out = {}
        for rank, lo, hi in zip(order, lows, highs):
            inside = vals.where(F.col("v").between(lo, hi))
            counts = vals.agg(F.count_if(F.col("v") < lo), F.count_if(F.col("v").between(lo, hi))).collect()[0]
            if not counts[0] <= rank < counts[0] + counts[1]:
                raise RuntimeError(f"could not bracket rank {rank}")
            out[rank] = values_at_ranks(inside, counts[1], lo, hi, [rank - counts[0]], accuracy)[rank - counts[0]]
        return out
    below = vals.agg(*[F.count_if(F.col("v") < F.lit(lo)).alias(f"b{i}") for i, lo in enumerate(lows)]).collect()[0]
    window = sorted((float(r["v"]), int(r["c"])) for r in
                    vals.where(in_any).groupBy("v").agg(F.count("*").alias("c")).collect())
    out: dict[int, float] = {}
    for i, rank in enumerate(order):
        seen = int(below[f"b{i}"])
        for v, c in window:
            if v < lows[i] or v > highs[i]:
                continue
            if rank < seen + c:
                out[rank] = v
                break
            seen += c
    missing = [k for k in order if k not in out]
    if missing:
        # The bracket missed (only possible if the sketch broke its error bound):
        # search again for those ranks with a ten times wider bracket.
        if margin_scale >= 1000:
            raise RuntimeError(f"could not bracket ranks {missing}")
        out.update(values_at_ranks(vals, n, lo_v, hi_v, missing, accuracy, margin_scale * 10))
    return out


def _summary(vals: DataFrame):
    r = vals.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    return int(r["n"]), r["lo"], r["hi"]


def exact_percentiles(df: DataFrame, column: str | Column, probs: list[float],
                      accuracy: int = _ACCURACY) -> list[float | None]:
    """Linear-interpolation percentiles of a numeric column (nulls and NaN ignored)."""
    vals = _values(df, column).persist()
    try:
        n, lo, hi = _summary(vals)
        if n == 0:
            return [None for _ in probs]
        needed = []
        for q in probs:
            k = int(math.floor((n - 1) * q))
            needed += [k, min(k + 1, n - 1)]
        at = values_at_ranks(vals, n, float(lo), float(hi), needed, accuracy)
    finally:
        vals.unpersist()
    out = []
    for q in probs:
        h = (n - 1) * q
        k = int(math.floor(h))
        v0, v1 = at[k], at[min(k + 1, n - 1)]
        out.append(v0 + (h - k) * (v1 - v0))
    return out


def order_statistic(df: DataFrame, column: str | Column, rank: int) -> float | None:
    """The value at 0-based ascending ``rank`` among the non-null values."""
    vals = _values(df, column).persist()
    try:
        n, lo, hi = _summary(vals)
        if n == 0 or rank < 0 or rank >= n:
            return None
        return values_at_ranks(vals, n, float(lo), float(hi), [rank])[rank]
    finally:
        vals.unpersist()


def _earlier_partitions(rows: DataFrame, sums: list[str]) -> DataFrame:
    """Totals of all partitions before each one: a table with one row per partition."""
    totals = sorted(rows.groupBy("__p").agg(*[F.sum(c).cast("double").alias(c) for c in sums]).collect(), key=lambda r: r["__p"])
    before, out = [0.0] * len(sums), []
    for r in totals:
        out.append((r["__p"], *before))
        before = [b + (r[c] or 0.0) for b, c in zip(before, sums)]
    return rows.sparkSession.createDataFrame(out, "__p int, " + ", ".join(f"`__before_{c}` double" for c in sums))


def running_totals(df: DataFrame, value: str, sums: list[str], descending: bool = False) -> DataFrame:
    """Inclusive running sums of ``sums`` in the order of ``value``.

    ``df`` holds one row per distinct value (aggregate first, so a repeated
    value is one row). The rows are sorted across all tasks; each partition
    takes its own running sums and adds the totals of the partitions before it,
    from a table with one row per partition.
    """
    ordering = F.col(value).desc() if descending else F.col(value).asc()
    # Persisted so that the totals and the sums see the same partitions.
    rows = df.orderBy(ordering).withColumn("__p", F.spark_partition_id()).persist()
    w = Window.partitionBy("__p").orderBy(ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.join(F.broadcast(_earlier_partitions(rows, sums)), "__p")
    return out.select(*df.columns, *[(F.sum(c).over(w) + F.col(f"__before_{c}")).alias(f"cum_{c}") for c in sums])


def positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, without one task holding the rows.

    The rows are range-partitioned by the order (a distributed sort), the
    rows of each sorted partition are counted (one number per partition),
    and each row's position is its number inside its partition plus the
    rows of the partitions before it. ``order`` must break all ties.
    """
    # Persisted so that the counts and the numbering see the same partitions.
    rows = df.orderBy(*order).withColumn("__p", F.spark_partition_id()).withColumn("__one", F.lit(1)).persist()
    w = Window.partitionBy("__p").orderBy(*order)
    out = rows.join(F.broadcast(_earlier_partitions(rows, ["__one"])), "__p")
    return out.select(*df.columns, (F.row_number().over(w) + F.col("__before___one")).cast("int").alias(name))
