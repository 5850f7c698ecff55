"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from patronage.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns, ``a`` and ``b``, of one orderable type; nulls are
    left out. Returns ``node`` and ``root`` for every node of a link between two
    different nodes.

    Links are redrawn in turns until nothing changes: first every node's larger
    neighbours are hung on its smallest neighbour, then its smaller ones. Both
    steps keep the components and at most the number of links. The smallest
    neighbour is a partial aggregate, and it is joined back as a table with one
    row per node, so a node with very many links is split like any skewed join
    key. Each turn is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")

    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        # larger: a node's neighbours above it move to its smallest neighbour; else its neighbours below it do
        sides = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = sides.filter(b > a) if larger else sides
        out = moved.join(least, "a").select(b.alias("a"), F.col("low").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("low").alias("b")))
        return out.filter(a != b).distinct()

    edges = links.select("a", "b").filter(a != b).distinct().checkpoint()
    seen = None
    while True:
        edges = hung(hung(edges, True), False).checkpoint()
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(a.alias("node"), b.alias("root"))
        seen = mark
