"""Drawing documents that resemble a target text collection.

Every run of one to three words falls into one of a fixed number of buckets.  A
bucket's gain says how much more often it occurs in the target texts than in the
corpus, and a document weighs as much as the gains of its runs.  Random noise with
a Gumbel distribution turns the highest scores into a sample without replacement,
whose chances are in proportion to the exponentials of the weights.

The score that the last drawn document has is found by counting jobs over the
stored scores that narrow the range down; no task ever sorts all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medtally.llm.storage import staged

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN = 3
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Parts into which each counting job divides the range of the cutoff.
SECTIONS = 32
#: Most drawn documents that one task puts in order.
ORDERED_ROWS = 1_000_000

#: ASCII letters and digits stay, capitals become small, all other ASCII characters separate words.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a whole text as UTF-8; characters beyond ASCII belong to words."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _zero_tables(longest: int) -> np.ndarray:
    """For 0 to ``longest`` zero bytes: what each byte of a CRC-32 becomes when they are appended."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(longest):
        tables.append((tables[-1] >> np.uint32(8)) ^ one[tables[-1] & np.uint32(255)])
    return np.array(tables)


_ZEROS = _zero_tables(48)


def append(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from the checksums of both parts and the second one's length."""
    first, left, at = first.copy(), lengths, np.arange(len(first))
    while len(at):
        step, value = np.minimum(left, len(_ZEROS) - 1), first[at]
        moved = _ZEROS[step, 0, value & 255]
        for place in (1, 2, 3):
            moved = moved ^ _ZEROS[step, place, value >> np.uint32(8 * place) & 255]
        first[at] = moved
        more = left > step
        at, left = at[more], (left - step)[more]
    return first ^ second


class WordChecksums(dict):
    """CRC-32 of each word, with its length in the upper bits, for at most ``limit`` distinct words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = zlib.crc32(word) | len(word) << 32
        return value


def feature_buckets(words: list[bytes], known: WordChecksums) -> np.ndarray:
    """The bucket of every run of 1 to ``RUN`` consecutive words, joined by single spaces."""
    packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    word, length = (packed & 0xFFFFFFFF).astype(np.uint32), packed >> 32
    space = np.uint32(zlib.crc32(b" "))
    runs = [word]
    for n in range(1, min(RUN, len(words))):
        before = runs[-1][:-1]
        before = append(before, np.full(len(before), space), np.ones(len(before), np.int64))
        runs.append(append(before, word[n:], length[n:]))
    return np.concatenate(runs) % np.uint32(BUCKETS)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Features of all texts in each bucket; tasks send one total for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordChecksums(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(text_words(value.as_py()), known), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": total})

    counts = np.zeros(BUCKETS, np.int64)
    totals = texts.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in totals.collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    all_target, all_corpus = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    ratio = lambda t, s: (t + 1.0) * all_corpus / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(float(t), float(s)))) for t, s in zip(target, corpus, strict=True)], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document every time."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def nth_largest(rows: DataFrame, value: Column, n: int) -> int:
    """The ``n``-th largest ``value`` (an integer column with at least ``n`` values)."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = (high - low) // SECTIONS + 1
        marks = list(range(low + step, high + 1, step)) or [high]
        counts = rows.agg(*[F.count_if(value >= mark) for mark in marks]).first()
        reached = sum(count >= n for count in counts)
        low, high = ([low] + marks)[reached], (marks + [high + 1])[reached] - 1
    return low


def with_scores(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", doc_id: str = "doc_id", seed: int = 42) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to each row of ``docs``.

    A null text has no features and weight 0; a row without an id has no score.
    New columns replace old ones of the same name.
    """
    gains = bucket_gains(bucket_counts(target, target_text), bucket_counts(docs, text))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordChecksums()
        for texts in batches:
            rows = []
            for value in texts:
                words = text_words(value)
                buckets = feature_buckets(words, known)
                rows.append((len(words), len(buckets), int(gains[buckets].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    kept = [docs[c] for c in docs.columns if c.lower() not in ("n_words", "n_features", "weight", "score")]
    weighed = docs.select(*kept, weigh(docs[text]).alias("__weighed")).select("*", "__weighed.*").drop("__weighed")
    return weighed.withColumn("score", F.col("weight") + noise(F.col(doc_id), seed))


def with_ranks(scored: DataFrame, percent: int = 5, min_words: int = MIN_WORDS, doc_id: str = "doc_id") -> DataFrame:
    """Add ``rank`` (from 1) to the ``percent`` highest scores, ties to smaller ids; the rest get null.

    Only rows with a score and at least ``min_words`` words count and are drawn.
    Repeated rows of the id at the limit are drawn together.  ``scored`` is read several
    times, so it should be a stored table.  A column ``rank`` is replaced.
    """
    scored = scored.drop("rank")
    able = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    last = nth_largest(able, F.col("score"), wanted)
    left = wanted - able.where(F.col("score") > last).count()
    last_id = -nth_largest(able.where(F.col("score") == last), -F.col(doc_id), left)
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last) | ((F.col("score") == last) & (F.col(doc_id) <= last_id)))
    drawn = F.coalesce(drawn, F.lit(False))
    order = [F.desc("score"), F.asc(doc_id)]
    parts = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + wanted // ORDERED_ROWS)
    ranged = staged(scored.where(drawn).repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()), "drawn-documents")
    sizes = ranged.groupBy("__part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    ranked = ranged.withColumn("__place", place).join(starts, "__part")
    ranked = ranked.select(*scored.columns, (F.col("__start") + F.col("__place")).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select("*", unranked))


def resembling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of each row of ``documents``, drawn to resemble ``benchmark``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = with_scores(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).drop("text")
    return with_ranks(staged(scored, "document-scores")).select("doc_id", "n_features", "weight", "score", "rank")
