"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node reaches: columns ``node`` and ``root`` (long).

    Alternates two steps that replace a node's edges by edges to its smallest neighbour,
    until nothing changes; the number of steps grows with the logarithm of the longest
    path. Minima are aggregated before the shuffle and joined back, so a node with very
    many edges is spread over tasks. Each step is checkpointed in the shared folder.
    Edges with a NULL end and loops are ignored; no edges give no rows.
    """
    shared_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
             .where(F.col("u") > F.col("v")).distinct().checkpoint())
    before = _digest(pairs)
    while before[0]:
        pairs = _to_smallest(_to_smallest(pairs, larger=True), larger=False).checkpoint()
        after = _digest(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select("v").distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("root")))


def _digest(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")),
                    F.bit_xor(F.xxhash64("v", "u"))).first()
    return tuple(row)


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Join neighbours to the smallest node near them: the larger ones, or the others."""
    near = pairs
    if larger:
        near = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    if larger:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return out.where("u > v").distinct()
