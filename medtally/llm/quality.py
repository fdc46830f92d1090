"""Quality rules whose cutoffs keep the loss of good documents under control.

A rule set drops documents of which any signal exceeds its cutoff.  The rule sets
are nested: each one adds or tightens one cutoff.  For each stratum they are tried
in this fixed order, and an exact binomial test on labelled good documents must
prove that a rule set as a whole drops no more good documents than allowed.  The
first one without proof ends the sequence, and the one before it is used.  As the
order is fixed beforehand, every test may use the stratum's full error level; only
the number of strata divides it.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import staged
from medtally.llm.words import WordHashes, sequence_hashes, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Base rule: most words, in percent, that may lie in repeated windows.
MAX_REPEATED_PERCENT = 30

#: Signals and the cutoffs that are tried, from lenient to strict.  Signs of damaged text
#: come first; repeats come last, since good texts have some and would end the sequence early.
SIGNALS = {
    "symbols_per_word": (1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "long_words": (40.0, 30.0, 20.0, 15.0, 12.0),
    "short_words": (0.8, 0.6, 0.5, 0.4, 0.3),
    "repeated_lines_per_word": (0.2, 0.1, 0.05, 0.02, 0.01),
    "repeated_words_share": (0.25, 0.2, 0.15, 0.1, 0.05),
}


def repeated_window_words(words: list[bytes], hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    found = sequence_hashes(hashes, window)
    _, place, count = np.unique(found, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(count[place] > 1)
    if not len(twice):
        return 0
    texts = [tuple(words[i : i + window]) for i in twice.tolist()]
    times = Counter(texts)
    covered = np.zeros(len(words) + 1, np.int64)
    for i, text in zip(twice.tolist(), texts, strict=True):
        if times[text] > 1:
            covered[i] += 1
            covered[i + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules use, over the whole text; zeros for null."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        known, rows = WordHashes(), []
        for text in texts:
            text = text or ""
            words = split_words(text)
            lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
            rows.append((
                len(words),
                len(text) - sum(map(text.count, " \t\n\r\v\f")),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_window_words(words, known.of(words)),
            ))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return measure(text)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def signals() -> dict[str, Column]:
    """Each signal grows as a text gets worse; texts without words have 0."""
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("n_words")), F.lit(0.0))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_lines_per_word": per_word("n_dup_lines"),
        "repeated_words_share": per_word("n_repeat_words"),
        "long_words": per_word("word_chars"),
        "short_words": F.coalesce(F.try_divide(F.col("n_words").cast("double"), F.col("word_chars")), F.lit(0.0)),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total = term = 1.0
    for i in range(k, 0, -1):  # terms relative to the one for k
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return min(1.0, math.exp(log_term + math.log(total)))


@dataclass
class RiskLimit:
    """At most ``max_loss`` of a stratum's good documents may go, with ``confidence``."""

    max_loss: float = 0.02
    confidence: float = 0.95


def rule_sets() -> list[dict[str, float]]:
    """Cutoffs by signal, each set stricter than the one before it by one cutoff."""
    sets: list[dict[str, float]] = [{}]
    for name, cutoffs in SIGNALS.items():
        sets += [sets[-1] | {name: cutoff} for cutoff in cutoffs]
    return sets[1:]


def exceeds_any(cutoffs: dict[str, float]) -> Column:
    """True where a signal exceeds its cutoff."""
    values = signals()
    return reduce(Column.__or__, [values[name] > cutoff for name, cutoff in cutoffs.items()], F.lit(False))


def select_cutoffs(measured: DataFrame, good: Column, stratum: Column, limit: RiskLimit) -> dict[str, dict[str, float]]:
    """Cutoff of each signal by stratum, from ``measured`` rows that are labelled good.

    Only counts for each stratum and rule set reach the driver.  A stratum has no
    entry if not even the most lenient rule set can be proven harmless there.
    """
    tried = rule_sets()
    counts = (
        measured.where(good & ~base_failed())
        .groupBy(F.coalesce(stratum, F.lit("")).alias("stratum"))
        .agg(F.count("*").alias("n"), *[F.count_if(exceeds_any(cutoffs)).alias(f"lost_{i}") for i, cutoffs in enumerate(tried)])
        .collect()
    )
    level = (1 - limit.confidence) / max(len(counts), 1)
    chosen: dict[str, dict[str, float]] = {}
    for row in counts:
        for i, cutoffs in enumerate(tried):
            if binomial_tail(row[f"lost_{i}"], row["n"], limit.max_loss) > level:
                break
            chosen[row["stratum"]] = cutoffs
    return chosen


def exceeds_cutoffs(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """True where a document's signal exceeds its stratum's cutoff."""
    fails = F.lit(False)
    for name, chosen in cutoffs.items():
        fails = fails | ((F.coalesce(stratum, F.lit("")) == name) & exceeds_any(chosen))
    return fails


def document_quality(spark: SparkSession, source_dir: str, limit: RiskLimit | None = None) -> DataFrame:
    """Measures and verdict of each row of ``documents``, with languages as strata."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    measured = docs.select("doc_id", "lang", text_measures(F.col("text")).alias("m")).select("doc_id", "lang", "m.*")
    measured = staged(measured, "text-measures")
    cutoffs = select_cutoffs(measured.join(labels, "doc_id"), F.col("quality") == 1, F.col("lang"), limit or RiskLimit())
    return measured.withColumn("base_failed", base_failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~exceeds_cutoffs(cutoffs, F.col("lang"))).alias("kept"),
    )
