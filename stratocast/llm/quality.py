"""Quality rules whose cutoffs follow the corpus.

Every text gets a few measures. Mergeable quantile sketches of each measure are kept per language and
source; a group's own spread sets its cutoffs, so a source of terse tables isn't judged by the standards
of a source of essays. The fewer texts a source has, the more the spread of its whole language counts.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group, with_text_columns, without

MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Shares that grow as a text gets worse, and the least distance between the upper quartile and a cutoff.
#: The distance keeps a group in which nearly every text measures the same from rejecting ordinary texts.
SHARES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "duplicate_lines": ("n_dup_lines / greatest(n_words, 1)", 0.05),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.3),
    "word_length": ("word_chars / greatest(n_words, 1)", 4.0),
}

#: A cutoff lies this many interquartile ranges above the upper quartile.
RANGES = 3.0
#: With so many texts in a language, a source's own quartiles count as much as those of the whole language; with
#: three times as many, nine times as much.
LEAST_TEXTS = 10
#: Fixed rules that no cutoff relaxes.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

_SYMBOLS = re.compile(r"[#*$%&|<>]")


def _measure(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    encoded = text.encode()
    words = encoded.split()
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0
    chars = len(text) - sum(map(encoded.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in encoded.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return n, chars, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the measures of each whole text; a null text measures 0 throughout.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` non-blank lines equal to an earlier one, and ``n_repeat_words`` the words
    inside three-word windows that the text holds at least twice.
    """
    return with_text_columns(documents, text, MEASURED, lambda: _measure)


def _fixed_failure():
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Cutoffs per language and source: one row with a column for each of ``SHARES``.

    Texts that fail the fixed rules don't shape the cutoffs. Every other text counts.
    """
    counted = measured.filter(~_fixed_failure()).select(
        F.col(lang).alias("lang"), F.col(source).alias("source"), *(F.expr(share).alias(k) for k, (share, _) in SHARES.items())
    )
    by_source = materialize(
        counted.groupBy("lang", "source").agg(
            F.count("*").alias("texts"), *(F.kll_sketch_agg_double(k).alias(k) for k in SHARES)
        ),
        "quality-sketches",
    )
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in SHARES))

    def cutoff(name: str, least: float):
        own = 1 / (1 + F.pow(LEAST_TEXTS / F.col("texts"), F.lit(2.0)))
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
        low, high = (own * quantile(name, q) + (1 - own) * quantile(f"{name}_lang", q) for q in (0.25, 0.75))
        return (high + F.greatest(RANGES * (high - low), F.lit(least))).alias(f"most_{name}")

    joined = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select(
        F.col("s.lang").alias("lang"), "source", *(cutoff(name, least) for name, (_, least) in SHARES.items())
    )


def judge(measured: DataFrame, cutoffs: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``base_failed`` (a fixed rule fails) and ``kept``.

    A text is kept if it passes the fixed rules and none of its shares lies above its group's cutoff.
    Null languages and sources are groups like any other.
    """
    cutoffs = per_group(cutoffs.withColumnsRenamed({"lang": "_lang", "source": "_source"}), "quality-cutoffs")
    rows = without(measured, ["base_failed", "kept"]).withColumn("base_failed", _fixed_failure())
    same_group = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for name, (share, _) in SHARES.items():
        within &= F.expr(share) <= F.coalesce(F.col(f"most_{name}"), F.lit(float("inf")))
    joined = rows.join(cutoffs, same_group, "left").withColumn("kept", ~F.col("base_failed") & within)
    return joined.drop("_lang", "_source", *(f"most_{name}" for name in SHARES))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (``text``, ``lang``, ``source``) that pass, with their columns unchanged.

    An empty table stays empty; texts without words go; repeated rows share one fate.
    """
    slim = measure(documents.select("text", "lang", "source")).drop("text")
    whole = documents.select(F.struct("*").alias("row"), "lang", "source")
    return judge(measure(whole, "row.text"), thresholds(slim)).filter("kept").select("row.*")
