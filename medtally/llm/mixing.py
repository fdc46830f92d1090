"""Sampling a corpus so that sources, languages and topics get their target shares.

Token weights of all (source, language, topic) cells are raked by iterative
proportional fitting: they are scaled to one set of target shares after the
other until all hold at once.  A cell's weight sets how many copies of each of its
documents the sample gets on average: whole copies, and one more for a share of the
documents.  A hash of the id decides, so that the same documents are drawn every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medtally.llm.storage import staged

MARGINS = ("source", "lang", "topic")
#: Target shares are the present shares to this power, which lifts small groups.
FLATTEN = 0.9
#: Cells whose weights one task may scale.
CELLS_PER_TASK = 100_000
ROUNDS = 10
_TOKEN = r" ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++"


def text_topic(text: Column) -> Column:
    """A coarse kind of text, for tables that carry no topic of their own."""
    length = F.greatest(F.length(text), F.lit(1))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (
        F.when(text.isNull() | (F.length(text) == 0), "empty")
        .when(lines * 60 > length, "list")
        .when(length < 1000, "note")
        .when(length < 5000, "article")
        .otherwise("long read")
    )


def token_count(text: Column) -> Column:
    """Words, numbers, stretches of punctuation and of white space in a text; 0 for null.

    These are the parts that byte-level tokenizers cut a text into first, so a language
    weighs the same whether its letters take one, two or three bytes.
    """
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0)).cast("long")


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight``, the factor that brings each cell's tokens to the target shares.

    ``cells`` has the margin columns and ``tokens``; each target has its margin's
    column and ``share``.  Values without a target get weight 0, and targets without
    tokens are left out of the sum.
    """
    for margin, target in targets.items():
        target = target.select(F.col(margin).alias("__value"), F.col("share").alias(f"__{margin}"))
        cells = cells.join(target, cells[margin].eqNullSafe(target["__value"]), "left").drop("__value")
    cells = staged(cells.withColumn("raked", F.col("tokens").cast("double")), "mixing-cells")
    cells = cells.coalesce(1 + cells.count() // CELLS_PER_TASK)
    for _ in range(rounds):
        for margin in targets:
            total = F.sum("raked").over(Window.partitionBy(margin))
            cells = cells.withColumn("raked", F.coalesce(F.try_divide(F.col("raked") * F.col(f"__{margin}"), total), F.lit(0.0)))
    tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    weight = F.coalesce(F.try_divide(F.col("raked") * tokens, "tokens"), F.lit(0.0))
    return staged(cells.withColumn("weight", weight).drop(*[f"__{m}" for m in targets]), "mixing-weights")


def flattened_targets(cells: DataFrame, power: float = FLATTEN) -> dict[str, DataFrame]:
    """Target shares of each margin: present token shares to ``power``, scaled to add up to 1."""
    targets = {}
    for margin in MARGINS:
        lifted = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("lifted"))
        total = lifted.agg(F.sum("lifted")).first()[0] or 1.0
        targets[margin] = lifted.select(margin, (F.col("lifted") / total).alias("share"))
    return targets


def with_draw(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = 0.9, seed: int = 7) -> DataFrame:
    """Add ``weight``, ``rate`` and ``copies`` to rows with doc_id, tokens and the margins.

    ``keep`` is the size of the sample as a share of all tokens.  ``rate`` is the mean
    number of copies in a document's cell, and ``copies`` the document's own number.
    Cells that need more tokens than they have get documents more than once.
    Nulls form groups of their own.  Rows without tokens weigh nothing and are drawn
    like the rest of their cell.  New columns replace old ones of the same name.
    """
    docs = docs.drop("weight", "rate", "copies")
    cells = staged(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing-tokens")
    weights = rake(cells, targets or flattened_targets(cells)).select(*[F.col(m).alias(f"__{m}") for m in MARGINS], "weight")
    same = [docs[m].eqNullSafe(weights[f"__{m}"]) for m in MARGINS]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = docs.join(weights, same, "left").drop(*[f"__{m}" for m in MARGINS])
    more = chance < F.col("rate") - F.floor("rate")
    return drawn.withColumn("rate", F.col("weight") * keep).withColumn("copies", (F.floor("rate") + more.cast("int")).cast("int"))


def with_margins(docs: DataFrame) -> DataFrame:
    """Add ``tokens`` and, if the table has none of its own, ``topic``, both taken from the texts."""
    topic = F.col("topic") if "topic" in docs.columns else text_topic(F.col("text"))
    return docs.withColumn("tokens", token_count(F.col("text"))).withColumn("topic", topic)


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated weight and draw of each row of ``documents``."""
    docs = with_margins(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return with_draw(docs.select("doc_id", "source", "lang", "topic", "tokens"))
