"""A toxicity classifier that is steady when a text names another group.

A logistic model over the words of a text and their beginnings. For each labelled text that names a group of
people, a counterfactual copy names another one instead, and the fit penalises any change of score
between the two. So a neutral mention of a group isn't evidence, however often its name stood near abuse.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stratocast.llm.frames import with_text_columns

#: Names of groups in English, German, French and Spanish. In each line any name may stand for any other.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus"),
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes"),
)

#: Labelled texts that the model learns from at most; of more, those with the least hashes are taken.
MOST_TRAINING_TEXTS = 12_000
#: Features kept: those whose presence tells the labels apart best, in at least this many texts.
FEATURES = 4096
LEAST_TEXTS = 4
#: Weight of squared score changes under a swap of groups.
STEADINESS = 10.0

#: Lower-cases A-Z and turns other ASCII but digits and a-z into spaces.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_SWAPS = {
    name.encode(): line[(i + 1) % len(line)].encode() for line in IDENTITIES for i, name in enumerate(line)
}
_BEGINNINGS = (4, 5, 6)


def _features(word: bytes) -> list[int]:
    """Numbers of a word and of its beginnings, which inflected forms share."""
    parts = [word] + [word[:n] + b"*" for n in _BEGINNINGS if len(word) > n]
    return [xxh3_64_intdigest(part) & 0x7FFFFFFF for part in parts]


def _words(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(_PLAIN).split())


def _training_features():
    known = lru_cache(1 << 17)(_features)

    def packed(words: set[bytes]) -> bytes:
        return np.unique(np.array([f for w in words for f in known(w)], np.int32)).tobytes()

    def features(text: str | None):
        words = _words(text)
        swapped = {_SWAPS.get(w, w) for w in words}
        return packed(words), packed(swapped) if swapped != words else None

    return features


class ToxicityModel:
    """Weights of the chosen features and a bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.weights = dict(zip(features.tolist(), weights.tolist(), strict=True))
        self.bias = bias

    def scorer(self):
        """The function that gives a text's probability of label 1."""
        weights, bias = self.weights, self.bias

        @lru_cache(1 << 17)
        def telling(word: bytes) -> tuple[int, ...]:
            return tuple(f for f in _features(word) if f in weights)

        def score(text: str | None):
            found = {f for word in _words(text) for f in telling(word)}
            z = bias + sum(map(weights.__getitem__, sorted(found)))
            p = float(1 / (1 + np.exp(-np.clip(z, -50, 50))))
            return p, int(p >= 0.5)

        return score


def _fit(rows: list[tuple[bytes, bytes | None]], labels: np.ndarray, steadiness: float) -> ToxicityModel:
    texts = [np.frombuffer(row[0], np.int32) for row in rows]
    none = np.empty(0, np.int32)
    every, texts_with = np.unique(np.concatenate([*texts, none]), return_counts=True)
    in_toxic, counts = np.unique(np.concatenate([*(t for t, y in zip(texts, labels, strict=True) if y), none]), return_counts=True)
    toxic = np.zeros(len(every))
    toxic[np.searchsorted(every, in_toxic)] = counts
    share = labels.mean() if len(labels) else 0.0
    # How far a feature's toxic texts exceed or miss their expected number, in standard deviations.
    telling = np.abs(toxic - texts_with * share) / np.sqrt(texts_with * share * (1 - share) + 1e-9)
    telling[texts_with < LEAST_TEXTS] = 0
    chosen = np.sort(np.argsort(-telling, kind="stable")[:FEATURES])
    chosen = chosen[telling[chosen] > 3]
    kept = every[chosen]

    def entries(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(row, column) of each kept feature present."""
        found = [np.frombuffer(p, np.int32) for p in packed]
        rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
        present = np.concatenate([*found, none])
        here = np.isin(present, kept)
        return rows[here].astype(int), np.searchsorted(kept, present[here])

    r, c = entries([row[0] for row in rows])
    pairs = [row for row in rows if row[1]]
    (r1, c1), (r2, c2) = entries([row[0] for row in pairs]), entries([row[1] for row in pairs])
    n, k = max(len(rows), 1), len(kept)
    w, bias = np.zeros(k), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    # Adam over the whole sample: logistic loss, a small ridge, and the squared change under a swap.
    m, v = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, 401):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], n) + bias, -50, 50)))[: len(labels)]
        error = (p - labels) / n
        change = (np.bincount(r1, w[c1], len(pairs)) - np.bincount(r2, w[c2], len(pairs))) * 2 * steadiness / n
        slope = np.bincount(c, error[r], k) + np.bincount(c1, change[r1], k) - np.bincount(c2, change[r2], k) + 1e-4 * w
        slope = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(kept, w, float(bias))


def fit(labelled: DataFrame, steadiness: float = STEADINESS, most_texts: int = MOST_TRAINING_TEXTS) -> ToxicityModel:
    """A model learned from ``labelled`` (``text``, ``toxic`` 0 or 1); rows without a label are left out.

    Of more than ``most_texts`` rows, a share that is about as large is drawn by hashes of the texts.
    Without any labelled row every text scores the same.
    """
    rows = labelled.filter("toxic is not null").select("text", F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, most_texts / max(rows.count(), 1))
    drawn = rows.filter(F.xxhash64("text", F.lit(1)) / F.lit(2.0**64) + 0.5 <= share)
    found = with_text_columns(drawn, "text", "words binary, swapped binary", _training_features)
    table = found.select("toxic", "words", "swapped").collect()
    # Tasks may end in any order; sorted rows give the same sums, and so the same model, on every run.
    table.sort(key=lambda row: (bytes(row.words), row.toxic))
    return _fit([(row.words, row.swapped) for row in table], np.array([row.toxic for row in table]), steadiness)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability that a text is toxic, and ``predicted`` (1 from 0.5 on).

    Only the whole text counts. Null and empty texts score what a text without telling words does.
    """
    return with_text_columns(documents, text, "score double, predicted int", model.scorer)
