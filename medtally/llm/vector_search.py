"""Exact top-k search by inner product on a bit-sliced index.

The index holds one bitmap over all rows of a block for every bit of every
component.  A query's score for all rows at once is the sum of the bitmaps,
weighted by the bits of its own components, made with full adders.  The best
rows are then read off the sum's bitmaps, from the most significant one down;
of the rows that tie at the boundary, those with the smallest ids are taken.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a block's index, and queries that are asked of it by one task.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def _popcount(bits: np.ndarray) -> int:
    return int(np.bitwise_count(bits).sum())


class BitSlicedIndex:
    """Bitmaps of an integer matrix, whose rows are in order of their ids."""

    def __init__(self, values: np.ndarray):
        self.rows, width = values.shape
        self.low = values.min(axis=0)
        lifted = (values - self.low).astype(np.uint64)
        self.depth = max(int(lifted.max(initial=0)).bit_length(), 1)
        self.words = -(-self.rows // 64)
        self.slices = np.empty((width, self.depth, self.words), np.uint64)
        for bit in range(self.depth):
            self.slices[:, bit] = self.pack((lifted >> np.uint64(bit)).T & np.uint64(1))
        self.inverse = ~self.slices

    def pack(self, flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((*flags.shape[:-1], self.words * 8), np.uint8)
        packed[..., : -(-self.rows // 8)] = np.packbits(flags.astype(bool), axis=-1, bitorder="little")
        return packed.view(np.uint64)

    def unpack(self, bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bits.view(np.uint8), count=self.rows, bitorder="little"))

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of all rows' scores, least significant first, less a constant.

        A negative weight counts the inverted bits instead, which shifts all scores alike.
        """
        levels = defaultdict(list)
        for sign, side in ((1, self.slices), (-1, self.inverse)):
            weights = np.maximum(query * sign, 0)
            for place in range(int(weights.max(initial=0)).bit_length()):
                if len(used := np.flatnonzero(weights >> place & 1)):
                    for bit in range(self.depth):
                        levels[place + bit].append(side[used, bit])
        total, level = [], 0
        while level <= max(levels, default=-1):
            maps = np.concatenate(levels[level]) if levels[level] else np.zeros((1, self.words), np.uint64)
            while len(maps) > 1:  # three maps become a sum here and a carry one level up
                third = max(len(maps) // 3, 1)
                a, b = maps[:third], maps[third : 2 * third]
                c = maps[2 * third : 3 * third] if len(maps) > 2 else np.zeros_like(a)
                either = a ^ b
                levels[level + 1].append((a & b) | (either & c))
                maps = np.concatenate([either ^ c, maps[3 * third :]])
            total.append(maps[0])
            level += 1
        return total

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Rows with the ``k`` highest scores among the ``allowed`` bitmap's rows."""
        sure, level = np.zeros(self.words, np.uint64), allowed
        for bits in reversed(self.score_slices(query)):
            more = sure | (level & bits)
            found = _popcount(more)
            if found > k:
                level = level & bits
            else:
                sure, level = more, level & ~bits
                if found == k:
                    return self.unpack(sure)
        best = self.unpack(sure)
        return np.concatenate([best, self.unpack(level)[: k - len(best)]])


def top_k(queries: DataFrame, rows: DataFrame, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, ties to smaller ids.

    ``vector`` holds arrays of integers without nulls.  Rows with the query's own id are
    left out, and vectors are compared with those of the same length only.  A query
    without any other row has no result.  Returns query_id, rank (from 1), id and score.
    """
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    parts = [F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), F.size(vector).alias("width")]
    asked = queries.select(*parts, F.lit(True).alias("asks")).withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    held = rows.select(*parts, F.lit(False).alias("asks")).withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        width = table["width"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), width)
        found = []
        if not asks.all() and width:
            index, row_ids, values = BitSlicedIndex(vectors[~asks]), ids[~asks], vectors[~asks]
            for query_id, query in zip(ids[asks].tolist(), vectors[asks], strict=True):
                best = index.top(query, k, index.pack(row_ids != query_id))
                found += [(query_id, row_ids[i], values[i] @ query) for i in best.tolist()]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"query_id": columns[0], id: columns[1], "score": columns[2]})

    best = (
        asked.select(*held.columns).unionByName(held)
        .groupBy("row_block", "query_block", "width")
        .applyInArrow(search, f"query_id long, {id} long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id, "score")


def quantised(embedding: str, scale: int = 256) -> tuple:
    """Condition for a usable vector, and its components as floor(scale * x)."""
    usable = F.col(embedding).isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(usable, F.lit(False)), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """Top ``k`` rows of ``embeddings`` for every row whose id is divisible by ``every``."""
    usable, vector = quantised("embedding")
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable).select("vec_id", vector.alias("vector"))
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)
