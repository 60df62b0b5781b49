"""Mixing and sharding: the laws that their results keep."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratocast.llm import mixing, sharding
from stratocast.llm.frames import running_total


@pytest.fixture(scope="module")
def corpus(documents):
    sizes = {"b": 400, "a": 90, None: 31, "": 10}
    rows = [(s, n) for s, count in sizes.items() for n in range(count)]
    return documents([(i, " w" * (1 + n % 17), "en", s, 0) for i, (s, n) in enumerate(rows)])


def plain_targets(sizes, weights=(3, 1, 2), epochs=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = epochs * sum(sizes.values()), set()
    while True:
        rest = budget - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        share = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if share[s] > most * sizes[s] and s not in full}
        if not over:
            return share
        full |= over


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 100, "b": 5, "c": 900, None: 60}, {"x": 10, "y": 10}, {"x": 7}, {"a": 0, "b": 4, "c": 1000}):
        got = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(corpus):
    mixed = mixing.mix(corpus)
    rows = mixed.collect()
    assert len(rows) == corpus.count() and max(r.copies for r in rows) <= 2
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    again = mixing.mix(corpus.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mix(corpus.limit(0)).count() == 0


def test_mix_spreads_sources_that_are_taken_whole(corpus, monkeypatch):
    places = []

    def watched(rows, group, position, *rest):
        places.extend(rows.filter("part = 0").select(position).collect())
        return running_total(rows, group, position, *rest)

    monkeypatch.setattr(mixing, "running_total", watched)
    mixed = mixing.mix(corpus.filter("source = 'b'"), epochs=2.0)
    assert {r.copies for r in mixed.collect()} == {2}
    assert len(places) == 400 and max(Counter(int(p[0] * 10) for p in places).values()) < 80


def test_mix_prefers_heavier_rows(corpus):
    favoured = mixing.mix(corpus, weight=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0), epochs=0.3)
    # The small sources are taken twice as a whole, whatever their rows weigh.
    means = {r.even: r.copies for r in favoured.filter("target < 2 * source_size").groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.avg("copies").alias("copies")).collect()}
    assert means[True] > 2 * means[False]


def test_inclusion_follows_the_weights_and_slices_are_even(spark, monkeypatch):
    """Weights 1, 2 and 4 in one source; near a whole number of copies the odds of most rows are tiny."""
    places = []

    def watched(rows, group, position, *rest):
        places.extend(p for (p,) in rows.select(position).collect())
        return running_total(rows, group, position, *rest)

    monkeypatch.setattr(mixing, "running_total", watched)
    rows = spark.range(9000).select("id", F.lit("a").alias("source"), F.lit(10).cast("long").alias("n"), F.pow(F.lit(2.0), F.col("id") % 3).alias("w"))
    for epochs, want in ((0.7, {1: 0.3, 2: 0.6, 4: 1.2}), (1.4, {1: 0.733, 2: 1.467, 4: 2.0}), (0.0035, {1: 0.0015, 2: 0.003, 4: 0.006})):
        places.clear()
        mixed = mixing.mix(rows, size=F.col("n"), weight=F.col("w"), epochs=epochs).groupBy("w").agg(F.avg("copies").alias("copies")).collect()
        assert {r.w: r.copies for r in mixed} == {w: pytest.approx(e, abs=0.004 + 0.07 * min(e, 1)) for w, e in want.items()}
        assert len(places) == 9000 and max(Counter(int(p * 90) for p in places).values()) < 200


def test_taking_the_mix_keeps_columns(documents):
    named = documents([(i, "one two three") for i in range(30)]).withColumnRenamed("n_chars", "copies").withColumnRenamed("lang", "size")
    taken = mixing.take_mix(named.withColumn("target", F.lit("t")))
    assert taken.columns == ["doc_id", "text", "size", "source", "copies", "target"]
    assert {(r.size, r.copies, r.target) for r in taken.collect()} == {("en", 0, "t")} and taken.count() == 45


def test_shards_hold_the_mixture(corpus):
    shaded = corpus.withColumnRenamed("n_chars", "slot")
    rows = sharding.stratified_shards(shaded, shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(531))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source in ("b", "a", None, ""):
        per = Counter(r.shard for r in rows if r.source == source)
        assert max(per.values()) - min(per[s] for s in range(8)) <= 2


def test_shards_of_odd_tables(documents):
    same = documents([(1, "x"), (1, "x"), (None, None, None, None, None)])
    assert Counter(r.shard for r in sharding.stratified_shards(same, shards=2).collect()) == {0: 2, 1: 1}
    assert sharding.stratified_shards(documents([])).count() == 0
