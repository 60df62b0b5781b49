"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected copies are in proportion to its weight, at a level that
gives its source the target; longer documents weigh more, as they hold more context. Whole copies are certain. For the fraction left, the
documents are ranked by random odds over inclusion odds, and the first ones are taken until the source's
target is met: a sample of fixed size with unequal probabilities, without a pass per draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group, running_total, without

#: Relative weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words in the mix over words in the corpus.
EPOCHS = 1.5
#: No document is taken more often than this.
MOST_COPIES = 2


def count_words(text: str = "text") -> Column:
    """Number of words between ASCII white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_weight(size: Column) -> Column:
    """A document's weight by its number of words: a fragment of 6 words has a third of that of a text of 500."""
    return F.log2(size + 2)


def targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS, most_copies: float = MOST_COPIES
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``, each source's words in the mix.

    Sources in code point order, null last, take ``weights`` in turn and share ``epochs`` times all words.
    No target exceeds ``most_copies`` times its source; the excess is shared again by weight until none does.
    That level is found in one sort: sources fill up in the order of size over weight.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighed = (
        sizes.withColumn("weight", F.get(cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
        .withColumn("full", F.col("source_size") * float(most_copies))
        .withColumn("budget", F.sum("source_size").over(everything) * float(epochs))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    # The first source that its share doesn't fill fixes the words per unit of weight for all after it.
    open_level = F.when(F.col("left") / F.col("sharing") * F.col("weight") < F.col("full"), F.col("left") / F.col("sharing"))
    leveled = weighed.withColumn("level", F.first(open_level, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0)))
    return leveled.select("source", "source_size", F.coalesce(F.least("full", F.col("level") * F.col("weight")), F.col("full")).alias("target"))


def _expected_copies(classes: DataFrame, most_copies: float) -> DataFrame:
    """``classes`` (``stratum``, ``weight``, ``rows``, ``words``, ``target``) with ``expected``, the copies of each of its rows.

    Copies are in proportion to the weight, but at most ``most_copies``. As in ``targets`` the classes fill up in turn, here from
    the largest weight on, and the first that doesn't sets the level of the rest.
    """
    filling = Window.partitionBy("stratum").orderBy(F.desc("weight"))
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("stratum")
    weighed = F.col("words") * F.col("weight")
    left = F.col("target") - F.coalesce(F.sum(F.col("words") * float(most_copies)).over(before), F.lit(0.0))
    sharing = F.sum(weighed).over(everything) - F.coalesce(F.sum(weighed).over(before), F.lit(0.0))
    level = F.when(F.col("sharing") > 0, F.greatest(F.col("left"), F.lit(0.0)) / F.col("sharing"))
    leveled = classes.withColumn("left", left).withColumn("sharing", sharing).withColumn("open", F.when(level * F.col("weight") < most_copies - 1e-9, level))
    level = F.first("open", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    expected = F.least(F.coalesce(level * F.col("weight"), F.lit(float(most_copies))), F.lit(float(most_copies)))
    return leveled.withColumn("expected", expected).drop("left", "sharing", "open")


def mix(
    rows: DataFrame,
    size: Column | None = None,
    source: str = "source",
    weight: Column | None = None,
    seed: int = 0,
    weights: tuple[float, ...] = WEIGHTS,
    epochs: float = EPOCHS,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    ``size`` counts a row's words (by default those of ``text``). ``weight`` favours rows within their source, by default
    as ``length_weight`` does; it is rounded to steps of about a fifth, and must be above 0. A source's taken words end within
    half a document of its target. Rows of size 0 add nothing to a source and are taken as their rank has it. Reruns agree:
    draws are hashes of the seed and the row. Input columns with the names of new ones are replaced; a null source is a
    source; an empty table stays empty.
    """
    new = ["size", "source_size", "target", "copies"]
    words = count_words() if size is None else size
    kept = without(rows, new)
    drawn_rows = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"),
        words.alias("size"),
        F.pow(F.lit(2.0), F.round(F.log2(length_weight(words) if weight is None else weight) * 4) / 4).alias("weight"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in kept.columns)).alias("draw"),
    )
    keyed = materialize(drawn_rows, "mix-draws")
    classes = materialize(keyed.groupBy("stratum", "source", "weight").agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-classes")
    sizes = classes.groupBy("stratum", "source").agg(F.sum("words").alias("source_size"))
    shares = targets(sizes.select("source", "source_size"), weights, epochs, most_copies).withColumnRenamed("source", "_source")
    shares = sizes.drop("source_size").join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    rates = _expected_copies(classes.drop("source").join(shares, "stratum"), most_copies)
    rates = rates.withColumn("whole", F.floor("expected")).withColumn("part", F.col("expected") - F.col("whole"))
    inclusion = F.when(F.col("part") > 0, F.col("part") / (1 - F.col("part")))
    rates = materialize(rates.withColumn("inclusion", inclusion).drop("expected", "words"), "mix-rates")
    drawing = rates.filter("part > 0").groupBy("stratum").agg(F.collect_list(F.struct("rows", "inclusion")).alias("drawing"), F.sum("rows").alias("drawn"))
    rates = rates.drop("rows").join(drawing, "stratum", "left")

    uniform = (F.col("draw") / F.lit(2.0**64) + 0.5) * (1 - 2e-9) + 1e-9
    # The share of the source's rows that are ranked before this one on average, so that places are spread evenly.
    odds = F.col("odds")
    rank = F.aggregate("drawing", F.lit(0.0), lambda sum, c: sum + c["rows"] * (odds * c["inclusion"] / (1 + odds * c["inclusion"])))
    drawn = (
        keyed.drop("source")
        .join(per_group(rates, "mix-drawing"), ["stratum", "weight"])
        .withColumn("uniform", uniform)
        .withColumn("odds", F.col("uniform") / (1 - F.col("uniform")) / F.col("inclusion"))
        # Rows without a fraction add nothing to the total, so they may stand anywhere.
        .withColumn("place", F.when(F.col("part") > 0, F.least(rank / F.col("drawn"), F.lit(1 - 1e-12))).otherwise(F.col("uniform")))
        .drop("drawing", "drawn", "inclusion", "uniform", "weight")
    )
    certain = drawn.groupBy("stratum").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    order = [F.col("place"), F.col("draw"), F.col("row")]
    optional = F.when(F.col("part") > 0, F.col("size")).otherwise(F.lit(0))
    ranked = running_total(drawn, ["stratum"], "place", order, optional, "reached").join(per_group(certain, "mix-certain"), "stratum")
    # A row is taken if the target lies beyond its middle.
    taken = (F.col("part") > 0) & (F.col("certain") + F.col("reached") - F.col("size") / 2 <= F.col("target"))
    copies = (F.col("whole") + taken.cast("int")).cast("int").alias("copies")
    return ranked.select("row.*", "size", "source_size", "target", copies)


def take_mix(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (``text``, ``source``), each as often as the mix takes it, with their columns unchanged."""
    whole = documents.select(F.struct("*").alias("row"), "source", count_words().alias("words"))
    mixed = mix(whole, size=F.col("words")).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
