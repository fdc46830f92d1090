"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the documents that the one before it kept.  ``run`` writes each
stage's result to the shared folder and reads it again, so that a lost executor
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm import byte_bpe, language, mixing, near_duplicates, repeated_passages
from medtally.llm.storage import staged

#: Documents go if even the nearest language disagrees with this share of the evidence.
MIN_LANGUAGE_SCORE = 0.5


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Give Python tasks a thousand texts at a time, as texts can be long and each is held several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no known language; ``lang`` becomes the one found.

    If no document names its language, there is none to learn: all documents with letters stay as they are.
    """
    hand_over_in_small_batches(spark)
    model = language.learn_from_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model)
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    hand_over_in_small_batches(spark)
    classes = near_duplicates.similar_documents(docs)
    others = staged(classes.where("doc_id <> class_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier, keeping the layout of the rest; documents of which nothing is left go."""
    hand_over_in_small_batches(spark)
    kept = repeated_passages.without_repeated_passages(docs, layout=True).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    return (
        kept.withColumn("n_chars", F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
        .select(docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents, some more than once, so that sources, languages and topics get their target shares.

    The documents travel whole beside the columns that the draw adds, so none of their own is replaced.
    """
    drawn = mixing.with_draw(mixing.with_margins(docs.withColumn("__document", F.struct("*"))))
    return drawn.select(F.explode(F.array_repeat("__document", F.col("copies"))).alias("__document")).select("__document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    hand_over_in_small_batches(spark)
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoded = byte_bpe.with_token_ids(docs, tokens, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    count = (F.octet_length("token_ids") / 4).cast("long")
    return encoded.select("doc_id", "source", "lang", count.alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
