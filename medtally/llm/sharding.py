"""Shards of nearly equal size by k-d tree partitioning.

The tree splits the table at weighted medians, each time along the widest
metadata dimension of the part at hand, until there are as many leaves as shards.
Documents with the same text stay together: the tree places distinct texts, each
with the total size of its copies.  All passes are aggregates; the driver holds
only the tree and, for each node, the sizes of a fixed number of bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medtally.llm.storage import staged

#: Bins along each dimension; a split falls between bins or divides one of them.
BINS = 256
#: Parts of a shard that are numbered by themselves, so that no task orders a whole shard.
SLOT_GROUPS = 64
DIMENSIONS = ("length", "source", "language")


def _spread(value: Column) -> Column:
    """A bin for each distinct value of a column of names."""
    return F.pmod(F.xxhash64(value), F.lit(BINS)).cast("int")


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes and 8 for the id) and ``text_crc32``; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.octet_length(text) + F.lit(8).cast("long")).withColumn("text_crc32", F.crc32(text))


def _median(bins: dict[int, int], share: float) -> tuple[int, float]:
    """The bin in which ``share`` of the total is reached, and how much of that bin is below."""
    wanted, below = share * sum(bins.values()), 0
    for place in sorted(bins):
        if below + bins[place] >= wanted:
            break
        below += bins[place]
    return place, (wanted - below) / max(bins[place], 1)


def grow_tree(texts: DataFrame, shards: int) -> Column:
    """The shard of each row of ``texts``: columns text_crc32, size and the dimensions' bins."""
    node, leaves = F.lit(0), {0: (0, shards)}  # node number -> first shard and number of shards
    tie = F.pmod(F.xxhash64("text_crc32"), F.lit(1 << 20))
    while any(count > 1 for _, count in leaves.values()):
        open_nodes = [n for n, (_, count) in leaves.items() if count > 1]
        placed = texts.withColumn("node", node).where(F.col("node").isin(open_nodes))
        bins: dict[tuple[int, str], dict[int, int]] = {}
        pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("bin")) for d in DIMENSIONS]))
        for row in placed.select("node", "size", pairs.alias("at")).groupBy("node", "at.dimension", "at.bin").agg(F.sum("size").alias("size")).collect():
            bins.setdefault((row["node"], row["dimension"]), {})[row["bin"]] = row["size"]
        splits = {}
        for n in open_nodes:
            if not any((n, d) in bins for d in DIMENSIONS):  # an empty part
                splits[n] = (DIMENSIONS[0], BINS, 0.0)
                continue
            widest = max(DIMENSIONS, key=lambda d: max(bins[n, d]) - min(bins[n, d]))
            splits[n] = (widest, *_median(bins[n, widest], (leaves[n][1] // 2) / leaves[n][1]))
        inside = F.lit(False)
        for n, (dimension, place, _) in splits.items():
            inside = inside | ((F.col("node") == n) & (F.col(dimension) == place))
        ties: dict[int, dict[int, int]] = {}
        for row in placed.where(inside).groupBy("node", F.floor(tie / 1024).alias("tie")).agg(F.sum("size").alias("size")).collect():
            ties.setdefault(row["node"], {})[row["tie"]] = row["size"]
        moved, after = node, {n: x for n, x in leaves.items() if n not in splits}
        for n, (dimension, place, share) in splits.items():
            edge, part = _median(ties.get(n, {0: 0}), share)
            low = (F.col(dimension) < place) | ((F.col(dimension) == place) & (tie < int((edge + part) * 1024)))
            first, count = leaves[n]
            after |= {2 * n + 1: (first, count // 2), 2 * n + 2: (first + count // 2, count - count // 2)}
            moved = F.when((node == n) & low, 2 * n + 1).when(node == n, 2 * n + 2).otherwise(moved)
        texts = staged(texts.withColumn("node", moved), "shard-tree")
        node, leaves = F.col("node"), after
    shard = F.lit(0)
    for n, (first, _) in leaves.items():
        shard = F.when(node == n, first).otherwise(shard)
    return texts.withColumn("shard", shard).select("text_crc32", "shard")


def heavy_texts(texts: DataFrame, shards: int) -> list[int]:
    """The checksums of texts whose copies fill a shard: those with more than an equal part of what is left."""
    left, found = texts.agg(F.sum("size")).first()[0] or 0, []
    for row in texts.orderBy(F.desc("size"), "text_crc32").limit(shards - 1).collect():
        if row["size"] * (shards - len(found)) <= left:
            break
        found.append(row["text_crc32"])
        left -= row["size"]
    return found


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, each row's place in its shard, without gaps.

    ``docs`` needs doc_id, lang, source and the columns of :func:`with_size`.  Nulls
    are values like others.  A text whose copies outweigh a shard fills one by itself,
    and the other texts share the other shards equally.
    """
    texts = docs.groupBy("text_crc32").agg(
        F.sum("size").alias("size"),
        F.least(F.lit(BINS - 1), (F.log2(F.max("size")) * 8).cast("int")).alias("length"),
        _spread(F.min("source")).alias("source"),
        _spread(F.min("lang")).alias("language"),
    )
    docs = docs.drop("shard", "slot")
    texts = staged(texts, "shard-texts")
    heavy = heavy_texts(texts, shards)
    own = texts.where(F.col("text_crc32").isin(heavy)).select("text_crc32", (shards - F.array_position(F.array(*map(F.lit, heavy)), F.col("text_crc32"))).cast("int").alias("shard"))
    leaves = grow_tree(texts.where(~F.col("text_crc32").isin(heavy)), shards - len(heavy))
    placed = docs.join(leaves.unionByName(own) if heavy else leaves, "text_crc32")
    placed = staged(placed.withColumn("__group", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_GROUPS)).cast("int")), "shards")
    counts = placed.groupBy("shard", "__group").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start"))
    order = Window.partitionBy("shard", "__group").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("__number", F.row_number().over(order))
    return numbered.join(starts, ["shard", "__group"]).withColumn("slot", F.col("__start") + F.col("__number") - 1).drop("__group", "__start", "__number")


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of each row of ``documents``, with shards of nearly equal bytes."""
    docs = with_size(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return with_shards(docs.select("doc_id", "lang", "source", "size", "text_crc32"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
