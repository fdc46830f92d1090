"""Vectors compressed to short codes, one codebook entry for each part of a vector.

Codebooks are improved in turns: every part goes to its nearest entry, and every
entry moves to the mean of its parts.  All arithmetic is on integers, so results do
not depend on how the rows are spread over tasks.

Most parts keep their entry from turn to turn.  Each part therefore remembers how
near its second-nearest entry was and in which round that was measured.  As all
codebooks so far are kept, the distance that an entry has really moved since that
round is known; it is at most the sum of its single moves, and often much less.  Only
parts whose own entry is no longer surely nearest are compared with all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import staged
from medtally.llm.vector_search import quantised

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are limited to this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 24
#: Vectors that are compared with the codebooks at a time.
_ROWS = 2048

_STATE = "codes binary, second binary, stamp binary, error long"


def split_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Array (row, part, component) of a list column; short last parts are filled with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.clip(flat, -LARGEST, LARGEST).reshape(len(vectors), -1)
    width = -(-rows.shape[1] // parts)
    return np.pad(rows, ((0, 0), (0, parts * width - rows.shape[1]))).reshape(len(rows), parts, width)


def farthest_other_move(now: np.ndarray, then: np.ndarray) -> np.ndarray:
    """For each entry, how far any other entry of its codebook has moved between two rounds."""
    moved = np.sqrt(((now - then).astype(float) ** 2).sum(axis=1))
    if len(moved) < 2:
        return np.zeros(len(moved))
    order = np.argsort(moved)
    others = np.full(len(moved), moved[order[-1]])
    others[order[-1]] = moved[order[-2]]
    return others


class Codes:
    """Entry, second distance and its round for each part of some vectors."""

    def __init__(self, rows: int, parts: int):
        self.codes = np.zeros((rows, parts), np.uint8)
        self.second = np.zeros((rows, parts), np.float32)
        self.stamp = np.zeros((rows, parts), np.uint8)
        self.error = np.zeros(rows, np.int64)
        self.compared = 0

    def assign(self, vectors: np.ndarray, history: list[np.ndarray]) -> None:
        """Move every part to the nearest entry of the last codebook, ties to the lower index."""
        self.error[:] = 0
        for part in range(vectors.shape[1]):
            values, book, mine = vectors[:, part], history[-1][part], self.codes[:, part]
            if len(history) == 1:
                open_rows = np.arange(len(values))
            else:
                moves = np.array([farthest_other_move(book, then[part]) for then in history])
                own = np.sqrt(((values - book[mine]) ** 2).sum(axis=1).astype(float))
                bound = self.second[:, part] - moves[self.stamp[:, part], mine]
                # The margin covers the rounding of stored distances.
                open_rows = np.flatnonzero(own * (1 + 1e-5) + 1e-3 >= bound - 1e-5 * self.second[:, part])
            for rows in np.split(open_rows, range(_ROWS, len(open_rows), _ROWS)):
                distance = (values[rows] ** 2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * (values[rows] @ book.T)
                nearest = distance.argmin(axis=1)
                self.codes[rows, part] = nearest
                distance[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
                self.second[rows, part] = np.sqrt(distance.min(axis=1).astype(float)) if len(book) > 1 else np.inf
                self.stamp[rows, part] = len(history) - 1
            self.compared += len(open_rows)
            self.error += ((values - book[self.codes[:, part]]) ** 2).sum(axis=1)


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with their state after a comparison with the last codebook."""
    parts = len(history[0])
    kept = [c for c in rows.columns if c not in ("codes", "second", "stamp", "error")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = split_parts(batch["vector"], parts)
            state = Codes(batch.num_rows, parts)
            if len(history) > 1:
                for name in ("codes", "second", "stamp"):
                    held = getattr(state, name)
                    held[:] = np.frombuffer(b"".join(batch[name].to_pylist()), held.dtype).reshape(held.shape)
            state.assign(vectors, history)
            packed = [pa.array([row.tobytes() for row in held], pa.binary()) for held in (state.codes, state.second, state.stamp)]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in kept], *packed, pa.array(state.error)], names=[*kept, "codes", "second", "stamp", "error"]
            )

    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(assign, f"{types}, {_STATE}")


def _moved_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            values = np.pad(split_parts(batch["vector"], parts), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            np.add.at(sums, (codes + np.arange(parts) * entries).ravel(), values.reshape(-1, width + 1))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": used, "n": sums.ravel()[used]})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, n in rows.select("vector", "codes").mapInArrow(total, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def compress(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id: str = "vec_id", vector: str = "vector"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of integer vectors, and the final codebooks (part, entry, component).

    Adds ``codes`` (one byte for each part) and ``error`` (the squared distances, summed)
    to the other columns.  ``entries`` is at most 256.  The codebooks start from the
    vectors with the smallest ids; there are fewer entries if there are fewer vectors.
    Vectors that are null, empty or of another length than the first one are left out.
    """
    rows = rows.drop("codes", "second", "stamp", "error")
    rows = staged(rows.withColumnRenamed(vector, "vector").where(F.size("vector") > 0), "vectors")
    ids = [row[0] for row in rows.select(id).orderBy(id).limit(entries).collect()]
    if not ids:
        return rows.select(*[c for c in rows.columns if c != "vector"], F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    first = rows.where(F.col(id) <= ids[-1]).orderBy(id, "vector").limit(entries).select("vector").collect()
    length = len(first[0]["vector"])
    rows = rows.where(F.size("vector") == length)
    start = split_parts(pa.array([row["vector"] for row in first if len(row["vector"]) == length], pa.list_(pa.int64())), parts)
    history = [start.transpose(1, 0, 2)]
    for _ in range(rounds):
        rows = staged(_assigned(rows, history), "vector-codes")
        history.append(_moved_books(rows, history[-1]))
    return staged(_assigned(rows, history), "vector-codes").drop("vector", "second", "stamp"), history[-1]


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of each usable row of ``embeddings``, and the error of its label's rows."""
    usable, vector = quantised("embedding")
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable).select("vec_id", "label", vector.alias("vector"))
    coded, books = compress(rows)
    totals = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    joined = coded.join(totals.withColumnRenamed("label", "__label"), F.col("label").eqNullSafe(F.col("__label")))
    return joined.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
