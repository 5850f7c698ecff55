"""Bring a raw table of any layout to canonical columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.tables import ContractError


@dataclass(frozen=True)
class Target:
    """A canonical column: its name and type, whether it must be there, and what stands in where it isn't."""

    name: str
    kind: str
    mandatory: bool = False
    default: object = None


PLAYBACK = [Target("session_id", "bigint"), Target("customer_id", "string", mandatory=True), Target("event_timestamp", "timestamp_ntz", mandatory=True),
            Target("device_type", "string"), Target("buffering_duration_sec", "double"), Target("startup_time_sec", "double"),
            Target("bitrate_kbps", "int"), Target("error_count", "int"), Target("rebuffer_ratio", "double")]
ADVERTISING = [Target("impression_id", "string"), Target("customer_id", "string", mandatory=True), Target("event_timestamp", "timestamp_ntz", mandatory=True),
               Target("ad_id", "string"), Target("ad_type", "string"), Target("ad_completed", "int"), Target("ad_duration_sec", "int"), Target("cpm_usd", "double")]
SOCIAL_EDGES = [Target("source_node", "string", mandatory=True), Target("target_node", "string", mandatory=True), Target("weight", "double"), Target("edge_type", "string")]


def mapping_report(raw: DataFrame, targets: list[Target], mapping: dict[str, str] | None = None) -> list[tuple[str, str | None, str]]:
    """Where ``map_columns`` takes each target from: its name, the raw column, and mapped, defaulted or missing."""
    found = {c.lower(): c for c in raw.columns}
    source = {t.name: found.get((mapping or {}).get(t.name, t.name).lower()) for t in targets}
    return [(t.name, source[t.name], "mapped" if source[t.name] else "missing" if t.default is None else "defaulted") for t in targets]


def map_columns(raw: DataFrame, targets: list[Target], mapping: dict[str, str] | None = None, keep_others: bool = False) -> DataFrame:
    """Select the canonical columns of ``targets`` from a raw table, in one projection.

    ``mapping`` names the raw column of a target where it differs; names are compared
    without case. A value that can't be cast becomes null. A missing mandatory
    column is an error; any other is filled with its default. Defaults don't
    replace nulls of a column that exists. With ``keep_others``, raw columns that no
    target uses or is named like stay behind the canonical ones.
    """
    mapping = mapping or {}
    found = {c.lower(): c for c in raw.columns}
    source = {target: name for target, name, _ in mapping_report(raw, targets, mapping)}
    missing = [mapping.get(t.name, t.name) for t in targets if t.mandatory and not source[t.name]]
    if missing:
        raise ContractError(f"the table lacks mandatory columns: {sorted(missing)}")

    def column(t: Target) -> Column:
        raw_name = source[t.name]
        return (F.col(f"`{raw_name}`").try_cast(t.kind) if raw_name else F.lit(t.default).cast(t.kind)).alias(t.name)

    taken = {c for c in source.values() if c} | {found[t.name.lower()] for t in targets if t.name.lower() in found}
    return raw.select(*map(column, targets), *[F.col(f"`{c}`") for c in raw.columns if keep_others and c not in taken])
