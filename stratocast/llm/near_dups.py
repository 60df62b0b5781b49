"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes a set of five-word shingles, a signature and band keys. Texts with equal sets
   are one class from here on, so thousands of exact copies cost one row.
2. Classes that share a band key form families, found as connected components.
3. Within a family, signatures of classes that share a band key are compared batch by batch. A pair is dropped as soon as
   its similarity is over the threshold with less than the chosen miss probability; the rest are checked on their full sets.
   Of classes that links have joined already, one confirmed link is enough.
4. Confirmed links join into components.

A family's sets may outgrow a task. Such a family is dealt into blocks of bounded size, and each pair of
blocks is a task of its own, so every pair is still compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_128_digest

from stratocast.llm.components import connected_components
from stratocast.llm.frames import materialize, per_group, with_text_columns
from stratocast.llm.shingles import minhash, multipliers, shingles

#: Intersection over union from which two documents are linked, in percent.
SIMILARITY = 85
#: With 32 bands of 8 rows, a pair at the threshold shares no band with probability 0.00005.
BANDS, ROWS = 32, 8
#: Signature positions compared before each decision to drop a pair or go on.
BATCHES = (32, 64, 128, 256)
#: Chance at each decision that a dropped pair was similar enough.
MISS = 1e-6
#: Shingles of a family in one block: 32 MB of hashes.
BLOCK_SHINGLES = 4_000_000
#: Texts of a family in one block, which bounds the pairs of signatures that a task compares.
BLOCK_TEXTS = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sketcher():
    factors = multipliers(BANDS * ROWS)
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP

    def sketch(text: str | None):
        found = np.unique(shingles(text))
        if not len(found):
            return 0, None, None, None
        signature = minhash(found, factors)
        keys = seeds.copy()
        for row in signature.reshape(BANDS, ROWS).T:
            keys = (keys ^ row) * _STEP
            keys ^= keys >> np.uint64(32)
        low = (signature & np.uint32(0xFF)).astype(np.uint8)
        return len(found), xxh3_128_digest(found.tobytes()), keys.view(np.int64), low.tobytes()

    return sketch


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal positions of ``compared`` at which a pair may still reach ``similarity``.

    With a flat prior, the posterior chance of a match rate above p after m of n matches is that of at
    most m successes in n + 1 trials at p. Positions hold one byte, so 1 in 256 agree by chance.
    """
    p = similarity + (1 - similarity) / 256
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * p**m * (1 - p) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


def _linked(ids: list, blocks: list[int], signatures: np.ndarray, bands: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple]:
    """Each id with the first id of its group, for groups joined by links among these members."""
    least = [(n, least_matches(n, percent / 100, MISS)) for n in BATCHES]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(codes, np.cumsum(sizes)[:-1])
    held = np.zeros(codes.max() + 1, bool)
    group = np.arange(len(ids))
    block = np.array(blocks)
    across = block.min() != block.max()
    # For each band, the members in order of their key, and for each member where those with its key begin and where it stands.
    orders = np.argsort(bands, axis=0, kind="stable").T
    ranked = [bands[order, b] for b, order in enumerate(orders)]
    starts = np.stack([np.searchsorted(keys, bands[:, b]) for b, keys in enumerate(ranked)], axis=1).tolist()
    places = np.argsort(orders, axis=1).T.tolist()
    candidate = np.zeros(len(ids), bool)

    def linked(others: np.ndarray) -> np.ndarray:
        """Groups of those of ``others`` that share enough with the set now held."""
        if not len(others):
            return others
        common = np.add.reduceat(held[np.concatenate([members[j] for j in others])], np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
        return group[others[common * 100 >= (sizes[others] + size - common) * percent]]

    for i in range(1, len(ids)):
        size = sizes[i]
        for order, first, here in zip(orders, starts[i], places[i], strict=True):
            candidate[order[first:here]] = True
        rest = np.flatnonzero(candidate[:i])
        candidate[rest] = False
        near = (sizes[rest] * 100 >= size * percent) & (sizes[rest] * percent <= size * 100)
        if across:
            near &= block[rest] != block[i]
        rest, start, equal = rest[near], 0, 0
        for end, fewest in least:
            equal = equal + (signatures[rest, start:end] == signatures[i, start:end]).sum(axis=1)
            rest, equal, start = rest[equal >= fewest], equal[equal >= fewest], end
        if not len(rest):
            continue
        held[members[i]] = True
        # One link to a group is enough, so the likeliest member of each is checked first and the others only if it fails.
        rest = rest[np.argsort(-equal, kind="stable")]
        likeliest = np.unique(group[rest], return_index=True)[1]
        found = linked(rest[likeliest])
        rest = np.delete(rest, likeliest)
        found = np.r_[found, linked(rest[~np.isin(group[rest], found)])]
        held[members[i]] = False
        if len(found):
            group[np.isin(group, np.r_[found, group[i]])] = min(found.min(), group[i])
    return ((ids[i], ids[g]) for i, g in enumerate(group) if i != g)


def _verify(members: DataFrame, percent: int) -> DataFrame:
    """Links between members (``family``, ``task``, ``block``, ``id``, ``shingle_set``, ``signature``, ``bands``, ``text``) of each task.

    Rows of one id may hold several texts. Each signature is used with its own text, and repeated rows count once.
    """
    kind = members.schema["id"].dataType
    schema = StructType([StructField("a", kind), StructField("b", kind)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for piece in _pieces(batch) for row in piece.to_pylist())
        for _, task in groupby(rows, lambda row: (row["family"], row["task"])):
            ids, blocks, signatures, bands, sets, last = [], [], [], [], [], None
            for row in task:
                if (row["id"], row["shingle_set"]) == last:
                    continue
                found = np.unique(shingles(row["text"]))
                if xxh3_128_digest(found.tobytes()) != row["shingle_set"]:
                    continue
                last = row["id"], row["shingle_set"]
                ids.append(row["id"])
                blocks.append(row["block"])
                signatures.append(np.frombuffer(row["signature"], np.uint8))
                bands.append(row["bands"])
                sets.append(found)
            if len(ids) > 1:
                found = list(_linked(ids, blocks, np.stack(signatures), np.array(bands), sets, percent))
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=arrow)

    return members.mapInArrow(run, schema)


def _pieces(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _groups(texts: DataFrame, percent: int) -> DataFrame:
    """Each row of ``texts`` (``id``, ``text``) as ``id``, ``n_shingles``, ``shingle_set`` and ``reached``, the least id that links reach."""
    added = "n_shingles long, shingle_set binary, bands array<long>, signature binary"
    sketched = materialize(with_text_columns(texts, "text", added, _sketcher).drop("text"), "sketches")
    linkable = sketched.filter("n_shingles > 0 and id is not null")
    classes = materialize(linkable.groupBy("shingle_set").agg(F.min("id").alias("first")), "classes")

    firsts = linkable.join(classes.select(F.col("first").alias("id"), "shingle_set"), ["id", "shingle_set"], "left_semi")
    keys = firsts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead <> last")
    families = connected_components(keys.join(shared, "key").filter("id <> lead").select("id", "lead"))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    placed = firsts.select("id", "shingle_set", "n_shingles", "signature", "bands").join(families.withColumnRenamed("node", "id"), "id")
    placed = materialize(placed.withColumnRenamed("component", "family").dropDuplicates(["id", "shingle_set"]), "families")
    needed = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)
    blocks = placed.groupBy("family").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = (
        placed.drop("n_shingles")
        .join(blocks, "family")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
        .drop("blocks", "other")
    )
    members = texts.join(dealt, "id").repartition("family", "task").sortWithinPartitions("family", "task", "id", "shingle_set")
    components = connected_components(_verify(members, percent))

    reached = classes.join(components.withColumnRenamed("node", "first"), "first", "left")
    reached = reached.select("shingle_set", F.coalesce("component", "first").alias("reached"))
    sketched = sketched.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("shingle_set")).alias("shingle_set"))
    return sketched.join(reached, "shingle_set", "left").select("id", "n_shingles", "shingle_set", F.coalesce("reached", "id").alias("reached"))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = SIMILARITY) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    Documents whose shingle sets share at least ``percent`` of their union are linked, and
    ``component_id`` is the least id that links reach; ``kept`` marks the row that has this id. A text of
    under five words is one shingle. Null and wordless texts and null ids are linked with nothing and
    kept. Rows that repeat an id count as one document. An empty table gives an empty result.
    """
    groups = _groups(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), percent)
    kept = F.coalesce(F.col("id") == F.col("reached"), F.lit(True)).alias("kept")
    return groups.select(F.col("id").alias(id), "n_shingles", F.col("reached").alias("component_id"), kept)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without those whose text nearly repeats that of a kept one.

    Of each group of near copies the first row stays, by id and then by its text's hash. Texts are judged one by one, also
    where several have the same id. Rows without an id and those without words stay, but rows that repeat both id and text
    count once.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    named = documents.select(F.struct("*").alias("row"), key.alias("key"))
    groups = _groups(documents.select(key.alias("id"), "text"), SIMILARITY)
    gone = materialize(groups.filter("id <> reached").select(F.col("id").alias("key")).distinct(), "near-copies")
    repeated = named.filter("key is not null").groupBy("key").count().filter("count > 1").select("key").join(gone, "key", "left_anti")
    repeated = per_group(repeated, "repeated-rows")
    once = named.join(gone, "key", "left_anti").join(repeated, "key", "left_anti")
    return once.unionByName(named.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("row.*")
