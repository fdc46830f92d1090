"""Removal of word passages that occurred earlier in the corpus.

A window is a fixed number of consecutive words.  Consecutive windows that share
their minimiser (the word group with the smallest hash in the window) travel as
one packed stretch of text to the bucket of that minimiser.  Equal windows have
equal minimisers and therefore meet in one bucket, where sorting by document and
place finds each window's first occurrence exactly.

Very frequent word groups are ranked last, so that they are minimisers only where
a window has no other group, and a task sends equal stretches once: neither a
frequent phrase nor a crowd of copies fills a bucket.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import release_memory, staged
from medtally.llm.words import WordHashes, sequence_hashes, split_words, word_begins

WINDOW = 20
#: Words of a minimiser.
GROUP = 4
#: Bytes of text that belong to one bucket; stretches overlap, so it receives about three times as many.
BUCKET_BYTES = 8_000_000
#: Bytes of text whose stretches a task packs together.
PACK_BYTES = 16_000_000
#: Bytes of packed stretches that leave a task at a time, and stretches whose words are looked at together.
_SENT_BYTES = 1_000_000
_LOOKED_AT = 4096
#: Bytes of short texts whose words are hashed together.
_HASHED_BYTES = 250_000
#: Counters for word groups, and the share of all groups from which one is frequent.
_CELLS = 1 << 16
_FREQUENT = 1 / 4096

_STRETCH = pa.schema([("key", pa.uint64()), ("id", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()), ("words", pa.binary())])
_WORD = re.compile(rb"[^ \t\n\r\v\f]+")
_SPANS = "id long, start long, windows int"


class _Joined(NamedTuple):
    """Texts of one line each, joined by spaces: where words begin, and the number of words up to each text's end."""

    texts: list[tuple]
    line: bytes
    begins: np.ndarray
    ends: np.ndarray


def _joined(texts: Iterable[tuple]) -> Iterator[_Joined]:
    """Join short texts, the last item of each tuple, since working on each alone would cost more than its words."""
    some, size = [], 0
    for text in chain(texts, [None]):
        if text is not None:
            some.append(text)
            size += len(text[-1]) + 1
        if some and (text is None or size >= _HASHED_BYTES):
            line = b" ".join([x[-1] for x in some])
            begins = word_begins(line)
            yield _Joined([x[:-1] for x in some], line, begins, np.searchsorted(begins, np.cumsum([len(x[-1]) + 1 for x in some])))
            some, size = [], 0


def _within_texts(ends: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` consecutive words lie in one text; every text has as many words."""
    within = np.ones(ends[-1] - length + 1, bool)
    within[(ends[:-1, None] - np.arange(1, length)).ravel()] = False
    return within


def frequent_groups(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Which counters belong to frequent word groups, and the bytes of all texts.

    A group with the given share of all groups has half of it in tasks where it is at
    least half as frequent, so counters below that need not leave their task, and at
    most 2 / _FREQUENT of them reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cells, size = WordHashes(), np.zeros(_CELLS, np.int64), 0

        def lines() -> Iterator[tuple[bytes]]:
            nonlocal size
            for text in (text for batch in batches for text in batch["text"] if text.is_valid):
                words = text.as_buffer().to_pybytes().split()
                line = b" ".join(words)
                size += len(line) + 1 if words else 0
                if len(words) >= WINDOW:
                    yield (line,)

        for joined in _joined(lines()):
            groups = sequence_hashes(known.of_line(joined.line, joined.begins), GROUP)
            whole = _within_texts(joined.ends, GROUP)
            cells += np.bincount((groups[whole] & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS)
        often = np.flatnonzero(cells > cells.sum() * _FREQUENT / 2)
        found = {"cell": [*often.tolist(), -1, -2], "n": [*cells[often].tolist(), int(cells.sum()), size]}
        yield pa.RecordBatch.from_pydict(found, pa.schema([("cell", pa.int32()), ("n", pa.int64())]))
        known.clear()
        release_memory()

    counts = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = staged(counts, "word-groups")
    totals = {row["cell"]: row["n"] for row in counts.where("cell < 0").collect()}
    frequent = np.zeros(_CELLS, bool)
    rows = counts.where((F.col("cell") >= 0) & (F.col("n") >= F.lit(totals.get(-1, 0) * _FREQUENT / 2))).collect()
    frequent[[row["cell"] for row in rows]] = True
    return frequent, totals.get(-2, 0)


def stretches(hashes: np.ndarray, ends: np.ndarray, frequent: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each stretch of the texts that end before the words ``ends``."""
    groups = sequence_hashes(hashes, GROUP)
    high = np.uint64(0xFFFFFFFF00000000)
    rank = np.where(frequent[groups & np.uint64(_CELLS - 1)], high, (groups >> np.uint64(1)) & high) | np.arange(len(groups), dtype=np.uint64)
    least, width, wanted = rank, 1, window - GROUP + 1
    while width < wanted:  # the smallest rank, leftmost first, among ever more places
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = np.where(_within_texts(ends, window), (least & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    many = np.diff(start, append=len(place))
    inside = place[start] >= 0
    return groups[place[start[inside]]], start[inside], many[inside]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Join spans (id, start, windows) that follow each other without a gap."""
    if not len(spans):
        return spans
    opens = np.ones(len(spans), bool)
    opens[1:] = (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] != spans[:-1, 1] + spans[:-1, 2])
    first = np.flatnonzero(opens)
    return np.column_stack([spans[first, :2], np.add.reduceat(spans[:, 2], first)])


def _first_equal(digests: np.ndarray) -> np.ndarray:
    """The first row with the same two numbers, for each row."""
    order = np.lexsort(digests.T)
    opens = np.ones(len(order), bool)
    opens[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    first = np.empty_like(order)
    first[order] = order[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    return first


def _pack(texts: list[tuple[int, int, bytes]], known: WordHashes, frequent: np.ndarray, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """One compressed table of stretches for each bucket, a few at a time.

    Of equal stretches only the first travels; the others are known to be repeated
    and travel as spans without words.  ``texts`` is used up.
    """
    texts.sort(key=lambda x: x[:2], reverse=True)
    lines, parts = [], [np.empty((0, 9), np.int64)]
    for joined in _joined(texts.pop() for _ in range(len(texts))):  # stretches stay places in their texts until their bucket is written
        key, start, n = stretches(known.of_line(joined.line, joined.begins), joined.ends, frequent, window)
        text = np.searchsorted(joined.ends, start, side="right")
        number, mark = np.array(joined.texts, np.int64)[text].T
        place = mark + start - np.concatenate([[0], joined.ends])[text]
        a, b = joined.begins[start], joined.begins[start + n + window - 1] - 1
        digests = b"".join([xxhash.xxh3_128_digest(joined.line[i:j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)])
        parts.append(np.column_stack([number, place, n, key.view(np.int64), np.full(len(n), len(lines)), a, b, np.frombuffer(digests, np.int64).reshape(-1, 2)]))
        lines.append(joined.line)
    rows = np.concatenate(parts)
    del parts
    first = _first_equal(rows[:, 7:])
    new = first == np.arange(len(rows))
    spans = _merged(rows[(rows[:, :2] != rows[first, :2]).any(axis=1), :3])  # a text that came twice does not repeat itself
    rows = rows[new, :7]
    places = np.concatenate([rows[:, :2], spans[:, :2]])
    windows = np.concatenate([rows[:, 2], spans[:, 2]]).astype(np.int32)
    key = np.concatenate([rows[:, 3].view(np.uint64), (spans[:, 0] % buckets).astype(np.uint64)])
    found = np.concatenate([rows[:, 4:], np.zeros((len(spans), 3), np.int64)])
    bucket = key % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
    sent = lambda packs: pa.RecordBatch.from_arrays([pa.array([x for x, _ in packs], pa.int64()), pa.array([x for _, x in packs], pa.binary())], names=["bucket", "pack"])
    packs, size = [], 0
    for rows in np.split(order, edges[1:]) if len(order) else []:
        sink = pa.BufferOutputStream()
        part = [key[rows], places[rows, 0], places[rows, 1], windows[rows], [lines[i][a:b] for i, a, b in found[rows].tolist()]]
        with pa.ipc.new_stream(sink, _STRETCH, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(pa.table(part, schema=_STRETCH))
        packs.append((int(bucket[rows[0]]), sink.getvalue().to_pybytes()))
        size += len(packs[-1][1])
        if size >= _SENT_BYTES:
            yield sent(packs)
            packs, size = [], 0
    yield sent(packs)


def _repeated_in_bucket(packed: pa.Table, window: int) -> pa.Table:
    """Spans of windows in one bucket whose words start earlier as well."""
    table = pa.concat_tables(pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packed["pack"])
    key, number, start, windows = (table[name].to_numpy() for name in ("key", "id", "start", "windows"))
    stretch = table["words"].combine_chunks()
    del table
    known = pa.compute.equal(pa.compute.binary_length(stretch), 0).to_numpy(zero_copy_only=False)
    spans = [np.column_stack([number[known], start[known], windows[known]])]
    order = np.lexsort([start, number, key])
    order = order[~known[order]]
    same = key[order][1:] == key[order][:-1]
    met = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)
    order = order[met]  # a minimiser that came once has no window twice
    found, last, seen = array("q"), None, {}
    for part in np.split(order, range(_LOOKED_AT, len(order), _LOOKED_AT)):  # all words at once would take several times the memory
        for i, text in zip(part.tolist(), stretch.take(pa.array(part)).to_pylist(), strict=True):
            if key[i] != last:
                last, seen = key[i], {}
            words, document, place = text.split(), int(number[i]), int(start[i])
            for j in range(int(windows[i])):
                at = (document, place + j)
                if seen.setdefault(b" ".join(words[j : j + window]), at) != at:
                    found.extend((*at, 1))
    spans.append(np.array(found, np.int64).reshape(-1, 3))
    columns = _merged(np.concatenate(spans).astype(np.int64)).T
    return pa.table({"id": columns[0], "start": columns[1], "windows": columns[2].astype(np.int32)})


def _mark(line: bytes) -> int:
    """Tells different texts under one id apart; added to the places of words."""
    return (xxhash.xxh3_64_intdigest(line) & 0x3FFFFFFF) << 32


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that also start earlier: by document id, then by place."""
    frequent, size = frequent_groups(docs)
    buckets = 1 + size // BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, size = WordHashes(), [], 0
        for batch in batches:
            for number, value in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                words = value.as_buffer().to_pybytes().split()
                if len(words) >= window:
                    line = b" ".join(words)
                    texts.append((number, _mark(line), line))  # lists of words would take ten times the memory
                    size += len(line)
                if size >= PACK_BYTES:
                    yield from _pack(texts, known, frequent, window, buckets)
                    size = 0
        if texts:
            yield from _pack(texts, known, frequent, window, buckets)
        known.clear()
        release_memory()

    def repeated(table: pa.Table) -> pa.Table:
        spans = _repeated_in_bucket(table, window)
        release_memory()
        return spans

    packs = docs.where("id is not null and text is not null").select("id", "text").mapInArrow(pack, "bucket long, pack binary")
    return packs.groupBy("bucket").applyInArrow(repeated, _SPANS)


def cut_words(text: bytes, over: np.ndarray) -> bytes:
    """``text`` without each run of words marked in ``over``; everything around a run stays as it is."""
    edges = np.flatnonzero(np.diff(over.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    places = [word.span() for word in _WORD.finditer(text)]
    parts, end = [], 0
    for first, after in edges.tolist():
        parts.append(text[end : places[first][0]])
        end = places[after - 1][1]
    return b"".join([*parts, text[end:]])


def without_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", layout: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_words`` (joined by one space).

    With ``layout``, ``kept_text`` takes the place of ``kept_words``: the text itself,
    from which only the repeated passages are cut, with its line breaks and indentation.
    A word goes if a window that covers it also starts earlier.  Null texts have no
    words.  Rows without an id are kept whole and are not compared; repeated rows
    (same id and text) count as one document.  New columns replace old ones of the same name.
    """
    kept_name = "kept_text" if layout else "kept_words"
    docs = docs.drop("n_words", "n_removed", kept_name)
    named = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(named, window).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("__spans"))
    joined = docs.join(spans.withColumnRenamed("id", "__id"), F.col(doc_id).cast("long") == F.col("__id"), "left").drop("__id")

    @F.pandas_udf(f"n_words long, n_removed long, {kept_name} string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(texts, spans, strict=True):
            words = split_words(value)
            over = np.zeros(len(words), bool)
            if found is not None and len(found):
                mark, covered = _mark(b" ".join(words)), np.zeros(len(words) + 1, np.int64)
                for span in found:
                    start = span["start"] - mark
                    if 0 <= start < len(words):
                        covered[start] += 1
                        covered[start + span["windows"] + window - 1] -= 1
                over = np.cumsum(covered)[:-1] > 0
            if layout:
                kept = cut_words(value.encode("utf-8", "surrogatepass"), over) if over.any() else (value or "").encode("utf-8", "surrogatepass")
            else:
                kept = b" ".join(compress(words, (~over).tolist()))
            rows.append((len(words), int(over.sum()), kept.decode("utf-8", "surrogatepass")))
        release_memory()
        return pd.DataFrame(rows, columns=["n_words", "n_removed", kept_name])

    return joined.withColumn("__kept", keep(text, "__spans")).select(*[c for c in docs.columns], "__kept.*")


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from, and digest of the words left in, each row of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = without_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
