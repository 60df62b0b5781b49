"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and spread evenly over the unit interval: the
i-th of n rows stands at (i - 1/2) / n. Cutting the interleaved order into equal runs gives every
shard its proportion of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group, running_total, without


def stratified_shards(rows: DataFrame, shards: int = 8, source: str = "source", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0).

    Shard sizes differ by one row at most, and so do a source's rows from shard to shard, but for
    rounding. Null is a source of its own. The order depends on the seed and the rows' values only;
    equal rows are interchangeable. Input columns named ``shard`` or ``slot`` are replaced. An empty
    table stays empty; shards beyond the number of rows stay empty too.
    """
    kept = without(rows, ["shard", "slot"])
    labelled = kept.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in kept.columns)).alias("draw"),
    )
    keyed = materialize(labelled.withColumn("place", F.col("draw") / F.lit(2.0**64) + 0.5), "shard-draws")
    order = [F.col("place"), F.col("draw"), F.col("row")]
    ranked = running_total(keyed, ["stratum"], "place", order, F.lit(1), "rank")
    sizes = per_group(keyed.groupBy("stratum").agg(F.count("*").alias("size")), "stratum-sizes")
    spread = ranked.join(sizes, "stratum").select(
        "row", "stratum", ((F.col("rank") - 0.5) / F.col("size")).alias("place"), F.lit(0).alias("all")
    )
    merged = running_total(spread, ["all"], "place", [F.col("place"), F.col("stratum")], F.lit(1), "rank")
    total = keyed.groupBy().agg(F.count("*").alias("total"))
    at, n = F.col("rank") - 1, F.col("total")
    return (
        merged.join(F.broadcast(total))
        .withColumn("shard", F.floor(at * shards / n).cast("int"))
        .select("row.*", "shard", (at - F.ceil(F.col("shard") * n / shards)).cast("long").alias("slot"))
    )
