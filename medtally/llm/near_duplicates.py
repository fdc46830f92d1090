"""Texts that share most of their word n-grams, found by MinHash banding.

Copies of one text are compared once.  The n-grams of each text are condensed to
minimum hashes, which are cut into bands; texts that agree in a band may be
similar.  The numbers of bands and of hashes in each are chosen so that a pair at
the threshold agrees in some band with the target recall.  Texts connected by
such agreements are then compared exactly, on their full n-gram sets, in blocks
whose pairs are counted within a task and never written out.

In a large corpus, agreements by chance can chain texts together that have little in
common.  Crowded groups are therefore banded again with more and longer bands, which
similar texts still share but chance rarely does, before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.groups import connected_groups
from medtally.llm.storage import release_memory, staged
from medtally.llm.words import WordHashes, mix, sequence_hashes, split_words

#: Texts and n-grams of a block, about; the n-gram sets of two blocks are compared in one task.
BLOCK_TEXTS = 256
BLOCK_NGRAMS = 1_000_000
#: Texts from which a candidate group is banded again, and the hashes in each of its longer bands.
CROWD_TEXTS = 16 * BLOCK_TEXTS
CROWD_ROWS = 12
#: N-grams that are counted at a time when two blocks are compared.
_COLUMNS = 4096
#: Texts whose n-gram sets a task holds before it hands them on.
_SET_ROWS = 500


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of word n-grams, and the share of such pairs to be found."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9995

    def bands_of(self, rows: int) -> int:
        """Bands of ``rows`` hashes that a pair at the threshold needs, to agree in one with the target recall."""
        return int(np.ceil(np.log(1 - self.recall) / np.log(1 - self.threshold**rows))) if self.threshold < 1 else 1

    def bands(self) -> tuple[int, int]:
        """Bands and hashes in each: the longest bands that need at most 200 hashes."""
        rows = next((rows for rows in range(12, 1, -1) if self.bands_of(rows) * rows <= 200), 1)
        return self.bands_of(rows), rows


def ngram_hashes(words: list[bytes], known: WordHashes, n: int) -> np.ndarray:
    """The distinct n-grams of a text, hashed and sorted; a shorter text is one n-gram."""
    return np.unique(sequence_hashes(known.of(words), min(n, len(words)))) if words else np.empty(0, np.uint64)


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of a text's minimum hashes."""
    factors = np.random.default_rng(11).integers(1 << 62, size=(bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    piece = max(1, 40_000 // len(least))  # small pieces stay in the processor's cache
    for i in range(0, len(ngrams), piece):
        np.minimum(least, (ngrams[i : i + piece] * factors).min(axis=1), out=least)
    least = mix(least).reshape(bands, rows)
    place = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    return mix((least * place).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Band hashes of each row's text, null for texts without words, and its number of n-grams."""

    @F.pandas_udf("bands array<long>, size long")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in batches:
            sets = (ngram_hashes(split_words(text), known, words) for text in texts)
            yield pd.DataFrame([(band_hashes(x, bands, rows) if len(x) else None, len(x)) for x in sets], columns=["bands", "size"])
        known.clear()
        release_memory()

    return docs.select("id", F.md5("text").alias("text_key"), signature("text").alias("signed")).select("id", "text_key", "signed.*")


def _connected_by_bands(texts: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the texts (id, bands) that agree in a band with others; each group has one root."""
    banded = texts.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    agreeing = banded.join(staged(first, "bands"), "band").where("id <> first").select("id", "first")
    return connected_groups(agreeing, "id", "first")


def candidate_groups(docs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """``id`` and ``root`` of texts that may be similar to another one of their group.

    ``docs`` has id and text; ``texts`` has the id and bands of each distinct text.
    """
    groups = _connected_by_bands(texts)
    crowds = staged(groups.groupBy("root").count().where(F.col("count") >= CROWD_TEXTS).select("root"), "crowds")
    if crowds.isEmpty():
        return groups
    crowded = docs.join(groups.join(crowds, "root").select("id"), "id")
    signed = _signatures(crowded, similarity.words, similarity.bands_of(CROWD_ROWS), CROWD_ROWS)
    return groups.join(crowds, "root", "left_anti").select("id", "root").union(_connected_by_bands(staged(signed, "crowd-signatures")))


def _compare(table: pa.Table) -> pa.Table:
    """Links of each text among two blocks of one group, and the local groups they form."""
    blocks = table["block"].to_numpy()
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        part = (column >= start) & (column < start + _COLUMNS)
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[row[part], column[part] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes - common
    linked = common >= table["threshold"][0].as_py() * either - 1e-3
    np.fill_diagonal(linked, False)
    if table["left"][0] != table["right"][0]:  # pairs within a block are counted where it meets itself
        counted = linked & (blocks[:, None] != blocks)
    else:
        counted = linked
    root = np.arange(len(sets))
    while True:  # the smallest row that each text is connected to
        nearer = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == root).all():
            break
        root = nearer
    return pa.table({"id": ids, "root": ids[root], "links": counted @ copies})


def similar_documents(docs: DataFrame, similarity: Similarity | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    ``n_links`` counts the other rows whose text is at least as similar as the
    threshold, copies of the same text included; rows connected by links have one
    ``class_id``, the smallest doc_id among them.  Texts that are null or have no
    word are linked to nothing and are their own class.  Rows without an id are
    left out, as nothing could name them.
    """
    similarity = similarity or Similarity()
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = staged(_signatures(docs, similarity.words, *similarity.bands()), "signatures")
    texts = signed.where("bands is not null").groupBy("text_key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("size").alias("size"))
    texts = staged(texts, "distinct-texts")
    candidates = candidate_groups(docs, texts, similarity)
    links = staged(_links(docs, texts, candidates, similarity), "links")
    roots = connected_groups(links, "id", "root")
    per_text = (
        texts.select("text_key", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(roots, "id", "left")
        .select("text_key", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return (
        signed.select("id", F.when(F.col("bands").isNotNull(), F.col("text_key")).alias("text_key"))
        .join(staged(per_text, "text-links"), "text_key", "left")
        .select(F.col("id").alias(doc_id), F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
    )


def _links(docs: DataFrame, texts: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Exact links among the texts of each candidate group: id, root and links."""
    members = candidates.join(texts.select("id", "copies", "size"), "id")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int")
    members = members.join(staged(members.groupBy("root").agg(blocks.alias("blocks")), "candidate-groups"), "root")
    blocks = F.col("blocks")
    members = staged(members.select("id", "root", "copies", "blocks", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block")), "candidates")

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in (whole.slice(i, _SET_ROWS) for whole in batches for i in range(0, whole.num_rows, _SET_ROWS)):
            sets = [ngram_hashes(split_words(x.as_py()), known, similarity.words).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], names=[*batch.schema.names[:-1], "ngrams"])
        known.clear()
        release_memory()

    wanted = docs.join(members, "id").select("id", "root", "copies", "blocks", "block", "text")
    wanted = wanted.mapInArrow(ngrams, "id long, root long, copies long, blocks int, block int, ngrams binary").dropDuplicates(["id"])
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = wanted.select("*", others).select(
        "id", "root", "copies", "block", "ngrams", F.lit(similarity.threshold).alias("threshold"),
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
    )
    return pairs.groupBy("root", "left", "right").applyInArrow(_compare, "id long, root long, links long")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of each row of ``documents``."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
