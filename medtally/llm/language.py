"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  For every place of the codewords a
binary classifier compares how often character trigrams occur in the languages
marked +1 and in those marked -1.  A text goes to the language whose codeword is
nearest to the classifiers' answers, where a classifier weighs as much for a
language as it was right on labelled texts it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import release_memory

#: Trigrams are hashed to this many features.
FEATURES = 1 << 13
#: Most binary classifiers; few languages need fewer.
MAX_BITS = 63
#: A text is ambiguous if the two nearest codewords differ by less than this.
MIN_GAP = 0.02
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; all different splits if there are few."""
    splits = (1 << max(languages - 1, 0)) - 1
    draw = Random(languages)
    chosen = range(1, splits + 1) if splits <= MAX_BITS else [draw.randint(1, splits) for _ in range(MAX_BITS)]
    return np.array([[1 if split >> i & 1 else -1 for split in chosen] for i in range(languages)]).reshape(languages, len(chosen))


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed character trigrams of a whole text, lower-cased.

    None if the text is null or has no letter.
    """
    if not text or not _LETTER.search(text):
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(19), minlength=FEATURES)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit, +1 or -1
    odds: np.ndarray  # feature x bit, log odds of +1 against -1
    trust: np.ndarray  # language x bit, rows add up to 1

    def answers(self, counts: np.ndarray) -> np.ndarray:
        """Each classifier's answer between -1 (surely -1) and +1 (surely +1)."""
        used = np.flatnonzero(counts)
        return np.tanh(counts[used] @ self.odds[used] / 2)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is as near."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (self.trust * (1 - self.codes * self.answers(counts)) / 2).sum(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(np.clip(1 - loss[best], 0, 1)), bool(loss[second] - loss[best] < MIN_GAP)


def train(labelled: DataFrame, check: Column, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all labelled texts; rows where ``check`` holds only set the trust.

    Only one total for each language and feature reaches the driver.  Rows with a
    null language are left out; without any labelled text the model knows no language.
    """
    labelled = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), check.alias("check"))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch["lang"], batch["text"], strict=True):
                counts = trigram_counts(value)
                if counts is not None:
                    sums[language] = sums.get(language, 0) + counts / counts.sum()
        for language, total in sums.items():
            yield pd.DataFrame({"lang": language, "feature": np.arange(FEATURES), "share": total})[total > 0]

    rows = (
        labelled.where(~F.col("check")).mapInPandas(totals, "lang string, feature int, share double")
        .groupBy("lang", "feature").agg(F.sum("share").alias("share")).toPandas()
    )
    languages = sorted(set(rows["lang"]))
    shares = np.zeros((len(languages), FEATURES))
    shares[[languages.index(x) for x in rows["lang"]], rows["feature"]] = rows["share"]
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    smooth = shares + 0.01 / FEATURES
    mean = lambda side: side.T.astype(float) @ smooth / np.maximum(side.sum(axis=0), 1)[:, None]
    odds = (np.log(mean(codes > 0)) - np.log(mean(codes < 0))).T
    model = LanguageModel(languages, codes, odds, np.full(codes.shape, 1 / max(codes.shape[1], 1)))
    if not codes.size:
        return model

    def right_answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        right, seen = np.zeros(codes.shape), np.zeros(len(languages))
        for batch in batches:
            for language, value in zip(batch["lang"], batch["text"], strict=True):
                counts = trigram_counts(value)
                if counts is not None and language in languages:
                    i = languages.index(language)
                    right[i] += model.answers(counts) * codes[i] > 0
                    seen[i] += 1
        yield pd.DataFrame({"lang": languages, "right": list(right), "seen": seen})

    bits = F.posexplode("right").alias("bit", "right")
    found = (
        labelled.where("check").mapInPandas(right_answers, "lang string, right array<double>, seen double")
        .select("lang", "seen", bits).groupBy("lang", "bit").agg(F.sum("right"), F.sum("seen")).toPandas()
    )
    trust = np.full(codes.shape, 0.5)
    for language, bit, right, seen in found.itertuples(index=False):
        trust[languages.index(language), bit] = (right + 1) / (seen + 2)
    model.trust = trust / trust.sum(axis=1, keepdims=True)
    return model


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, judged by the whole text alone.

    A text that is null or has no letter gets ``und``, score 0, and is ambiguous.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score", "ambiguous"])
        release_memory()

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*[docs[c] for c in kept], predict(docs[text]).alias("__language")).select(*kept, "__language.*")


def fold(doc_id: str = "doc_id") -> Column:
    """One of four folds by the document's number; fold 2 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """Learn from folds 0 and 1 of a documents table and set the trust on fold 3."""
    return train(docs.where(fold() != 2), check=fold() == 3)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each row of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    predicted = with_language(docs.select("doc_id", "text"), learn_from_documents(docs))
    return predicted.select("doc_id", (fold() == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
