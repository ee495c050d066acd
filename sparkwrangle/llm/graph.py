"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.sources.workspace import Workspace


def connected_components(edges: DataFrame, space: Workspace, name: str = "links") -> DataFrame:
    """``(id, component)`` for each id of an edge ``(a, b)``; the component is its smallest id.

    Alternating stars: every node sends its larger neighbours, then its smaller ones, to
    the smallest id it knows, until no edge moves; the number of steps grows with the
    logarithm of the longest path. Each step is one job that writes its edges to the
    shared folder, so a lost executor repeats one step at most. A node with very many
    neighbours is reduced by a partial minimum and a join, never gathered in one task.
    """

    def smallest(e: DataFrame) -> DataFrame:
        return e.join(e.groupBy("a").agg(F.min("b").alias("m")), "a")

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    e = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e = space.write_and_read(e, f"{name}-0")
    step, before, now = 0, None, state(e)
    while now != before:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = smallest(large)
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        step += 1
        e = space.write_and_read(small.select("x.a", "x.b").where("a != b").distinct(), f"{name}-{step}")
        before, now = now, state(e)
    return e.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        e.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
