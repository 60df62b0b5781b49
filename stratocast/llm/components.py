"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` that isn't its component's least, with that least node as ``component``.

    ``links`` has two columns of one orderable type, in any direction. Alternating star steps hang every
    node below ever smaller neighbours; the number of rounds grows with the logarithm of the longest
    chain, and no task or driver holds a component.
    """
    a, b = links.columns
    state, known = materialize(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("below"))), "links"), None
    while (now := _summary(state)) != known:
        known = now
        both = state.unionByName(state.select(F.col("below").alias("node"), F.col("node").alias("below")))
        least = both.groupBy("node").agg(F.min("below").alias("least"))
        large = both.join(least, "node").filter("below > node")
        large = large.select(F.col("below").alias("node"), F.least("least", "node").alias("below")).distinct()
        least = large.groupBy("node").agg(F.min("below").alias("least"))
        small = large.join(least, "node").select(F.col("below").alias("node"), F.col("least").alias("below"))
        state = materialize(_downward(small.unionByName(least.withColumnRenamed("least", "below"))), "links")
    return state.withColumnRenamed("below", "component")


def _downward(links: DataFrame) -> DataFrame:
    ordered = links.select(F.greatest("node", "below").alias("node"), F.least("node", "below").alias("below"))
    return ordered.filter("node <> below").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first())
