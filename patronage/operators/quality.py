"""Input checks, data-contract reports and column profiles."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from patronage.sources.tables import ContractError


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ContractError(f"missing mandatory columns: {missing}")
    return df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Distinct rows without any null."""
    return df.dropna().distinct()


def require_input(df: DataFrame, columns: list[str], allow_empty: bool = False) -> DataFrame:
    """Reject input that lacks mandatory columns or has no rows (one small job)."""
    require_columns(df, columns)
    if not allow_empty and df.isEmpty():
        raise ContractError("input has no rows")
    return df


@dataclass(frozen=True)
class Rule:
    """One countable rule of a data contract: a name and a violation predicate."""
    name: str
    violated: object  # a boolean Column


@dataclass(frozen=True)
class Contract:
    columns: dict[str, str]                     # column -> Spark type name
    mandatory: list[str] = field(default_factory=list)
    rules: list[Rule] = field(default_factory=list)


def check_schema(df: DataFrame, contract: Contract) -> list[str]:
    """Names and types against the contract; raise when a mandatory column is missing."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in contract.mandatory if c not in types]
    if missing:
        raise ContractError(f"missing mandatory columns: {missing}")
    return [f"{c}: expected {t}, found {types[c]}" for c, t in contract.columns.items()
            if c in types and types[c] != t]


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Every rule counted over all rows in one aggregate; one row per rule."""
    mismatches = check_schema(df, contract)
    if mismatches:
        raise ContractError("type mismatch: " + "; ".join(mismatches))
    aggs = [F.count("*").alias("__rows")] + [F.count_if(r.violated).alias(r.name) for r in contract.rules]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', `{r.name}`" for r in contract.rules)
    return counts.selectExpr(f"stack({len(contract.rules)}, {stack}) as (rule, violations)", "__rows").select(
        "rule", F.col("violations").cast("bigint").alias("violations"),
        F.when(F.col("__rows") > 0, F.col("violations") / F.col("__rows")).alias("share"))


def null_profile(df: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Null count and share per column in one pass; over_limit flags columns above ``max_share``."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("__rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls)", "__rows").select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows")).alias("share"),
    ).withColumn("over_limit", F.coalesce(F.col("share") > F.lit(max_share), F.lit(False)))


def _numeric(schema: StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, NumericType)


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, distinct count, and for numeric columns mean, deviation, min, quartiles, max.

    Counts and moments are one aggregate over the table. Quartiles are exact
    (linear interpolation) but found by the bracketing search of
    ``exact_percentiles``, so no task holds a whole column. NaN counts as null.
    """
    from patronage.functions.ranking import exact_percentiles

    spark = df.sparkSession
    schema = df.schema
    aggs = []
    numeric = [c for c in df.columns if _numeric(schema, c)]

    def value(c: str):
        col = F.col(f"`{c}`").cast("double")
        return F.when(~F.isnan(col), col)

    # Moments are taken on values shifted by the column minimum: large values
    # such as ids lose digits in a variance otherwise.
    lows = df.agg(*[F.min(value(c)).alias(c) for c in numeric]).collect()[0] if numeric else {}
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        if c in numeric:
            v = value(c)
            shift = float(lows[c]) if lows[c] is not None else 0.0
            aggs += [F.count(v).alias(f"c{i}"), F.count_distinct(v).alias(f"d{i}"),
                     (F.avg(v - F.lit(shift)) + F.lit(shift)).alias(f"m{i}"),
                     F.stddev_samp(v - F.lit(shift)).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        else:
            aggs += [F.count(col).alias(f"c{i}"), F.count_distinct(col).alias(f"d{i}")]
    stats = df.agg(*aggs).collect()[0]
    rows = []
    for i, c in enumerate(df.columns):
        if c in numeric:
            q = exact_percentiles(df, F.col(f"`{c}`"), [0.25, 0.5, 0.75])
            rows.append((c, int(stats[f"c{i}"]), int(stats[f"d{i}"]), stats[f"m{i}"], stats[f"s{i}"],
                         stats[f"lo{i}"], q[0], q[1], q[2], stats[f"hi{i}"]))
        else:
            rows.append((c, int(stats[f"c{i}"]), int(stats[f"d{i}"])) + (None,) * 7)
    return spark.createDataFrame(rows, "column_name string, count bigint, n_distinct bigint, mean double, "
                                       "std double, min double, q25 double, q50 double, q75 double, max double")


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max], last bin closed; empty bins included.

    The range is two scalars fetched in one small aggregate; the bin counts are
    a partial aggregation, so no task ever holds the column.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    if rng["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins
    if hi == lo:
        idx = F.lit(0)
    else:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.select(idx.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                     .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
