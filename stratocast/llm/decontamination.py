"""Benchmark items found inside documents.

MinHash compares sets of like size best, but a test item is short and a document may be long. So items
are partitioned by size, and for each partition a document is read as overlapping windows of up to twice
that size. An item quoted anywhere then shares a good part of some window. Windows that agree
with an item under any hash function name candidates; the share of the item's shingles
that the whole document holds decides.

Both steps are joins of narrow tables: the keys of windows with those of items, then the shingles of candidates with those of
their items. Two bit filters of fixed size tell each task which keys and shingles occur in the benchmark at all, so that a document sends
out little else. Texts are never moved, and the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group, with_text_columns
from stratocast.llm.shingles import hashed, minhash, multipliers, shingles

#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
#: A quote at the threshold fills at least 0.19 of a window and escapes 48 hashes with probability 0.00004.
HASHES = 48
#: Each filter has 2 to this power bits (2 MB). A fuller one only lets more keys through to the joins.
FILTER_BITS = 24

_CHUNK = 1 << 13
_FACTORS = multipliers(HASHES, seed=2)


def _keys(least: np.ndarray, exponent: int) -> np.ndarray:
    """Size partition, hash function and least hash in one number, the hash in the low bits."""
    function = np.arange(len(least), dtype=np.uint64)[:, None] << np.uint64(32)
    return np.uint64(exponent << 40) | function | least


def _item_columns(text: str | None) -> tuple:
    """An item's shingles, its keys and the exponent of its size partition."""
    found = np.unique(shingles(text))
    if not len(found):
        return None, None, None
    exponent = (len(found) - 1).bit_length()
    return found.view(np.int64), _keys(minhash(found, _FACTORS)[:, None], exponent)[:, 0].view(np.int64), exponent


def _window_keys(values: np.ndarray, exponents: list[int]) -> Iterator[np.ndarray]:
    """Keys of a document's windows, for one size partition after the other."""
    size = 1 << exponents[0]
    chunk = max(_CHUNK, size)
    parts = (values[i : i + chunk] for i in range(0, len(values), chunk))
    least = np.concatenate([np.minimum.reduceat(hashed(p, _FACTORS), np.arange(0, len(p), size), axis=1) for p in parts], axis=1)
    for exponent in exponents:
        while size < 1 << exponent:
            least = np.minimum.reduceat(least, np.arange(0, least.shape[1], 2), axis=1)
            size *= 2
        yield _keys(np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least, exponent)


def _bit_filter(values: DataFrame) -> np.ndarray:
    """Which low ends occur among the numbers of a one-column table, as ``2 ** FILTER_BITS`` bits that Spark gathers."""
    low = F.col(values.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(low).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, found in parts.collect():
        start = (part - 1) * len(found)
        bits[start : start + len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _passing(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The distinct ``values`` that a filter lets through."""
    low = values & np.uint64((1 << FILTER_BITS) - 1)
    return np.unique(values[(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1])


def _digest(text: str):
    return F.sha2(F.col(text), 256)


def leaking_texts(texts: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """``(digest, item, shared, size)`` for each distinct text and benchmark text it holds, both named by their SHA-256.

    A benchmark text counts as held if at least ``CONTAINMENT`` of its distinct five-word shingles stand in the text. One
    under five words is one shingle, found only as a whole such text. Null and wordless texts match nothing.
    """
    distinct = benchmark.select(_digest(item_text).alias("item"), F.col(item_text).alias("shingles")).dropDuplicates(["item"])
    columns = "shingles array<long>, keys array<long>, exponent int"
    items = materialize(with_text_columns(distinct, "shingles", columns, lambda: _item_columns).where("exponent IS NOT NULL"), "benchmark")
    item_keys = items.select("item", F.explode("keys").alias("key"))
    item_shingles = items.select("item", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    exponents = sorted(r.exponent for r in items.select("exponent").distinct().collect())
    share = texts.sparkSession.sparkContext.broadcast
    filters = share((_bit_filter(item_keys.select("key")), _bit_filter(item_shingles.select("shingle"))))

    def search():
        key_bits, shingle_bits = filters.value

        def one(value: str | None) -> tuple:
            values = shingles(value)
            if not exponents or not len(values):
                return None, None
            keys = np.concatenate([_passing(k, key_bits) for k in _window_keys(values, exponents)])
            return (keys.view(np.int64), _passing(values, shingle_bits).view(np.int64)) if len(keys) else (None, None)

        return one

    # The keys take the place of the text, which needn't come back from Python.
    asked = texts.select(_digest(text).alias("digest"), F.col(text).alias("keys"))
    hits = materialize(with_text_columns(asked, "keys", "keys array<long>, shingles array<long>", search).where("keys IS NOT NULL"), "leak-hits")
    candidates = hits.select("digest", F.explode("keys").alias("key")).join(per_group(item_keys, "item-keys"), "key").select("digest", "item").distinct()
    held = hits.select("digest", F.explode("shingles").alias("shingle")).distinct()
    shared = candidates.join(item_shingles, "item").join(held, ["digest", "shingle"]).groupBy("digest", "item", "size").agg(F.count("*").alias("shared"))
    return shared.where(F.col("shared") >= CONTAINMENT * F.col("size")).select("digest", "item", "shared", "size")


def leaked_items(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item it holds: ``id``, ``item_id``, ``shared``, ``size``, ``containment``.

    Items with equal texts are all reported, and so are documents with equal texts.
    """
    found = per_group(leaking_texts(documents, benchmark), "leaks")
    named = found.join(benchmark.select("item_id", _digest("text").alias("item")), "item").drop("item")
    leaks = documents.select(id, _digest("text").alias("digest")).join(per_group(named, "named-leaks"), "digest")
    return leaks.select(id, "item_id", "shared", "size", (F.col("shared") / F.col("size")).alias("containment"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with their columns unchanged."""
    leaking = per_group(leaking_texts(documents, benchmark).select("digest").distinct(), "leaking-texts")
    rows = documents.select(F.struct("*").alias("row"), _digest("text").alias("digest"))
    return rows.join(leaking, "digest", "left_anti").select("row.*")
