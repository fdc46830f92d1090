"""Word-piece counts by greedy longest match, without building the pieces.

The vocabulary becomes an automaton: a trie with failure links.  Where the trie
cannot be followed any further, the failure link leads to the state of the text
that is left after the longest pieces have been taken off, and a count stored
with the link says how many pieces those were.  Each character is looked at
once, however often the longest match has to be shortened.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_FILE = "piece_bpe_32k.model"
#: Stands before the first character of a word in vocabularies of this kind.
WORD_START = "▁"
#: Distinct words whose counts a task remembers.
_REMEMBERED = 400_000


class PieceAutomaton(dict):
    """Number of pieces of a word: ``automaton[word]``, remembered for frequent words.

    At each place the longest piece that fits is taken.  A character for which
    there is no piece counts as its UTF-8 bytes, as with byte fallback.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        pieces = {piece for piece in pieces if piece}
        self.edges: list[dict[str, int]] = [{}]
        worth = {0: 0}
        for piece in sorted(pieces | {c for piece in pieces for c in piece}):
            state = 0
            for c in piece:
                if c not in self.edges[state]:
                    self.edges[state][c] = len(self.edges)
                    self.edges.append({})
                state = self.edges[state][c]
            worth[state] = 1 if piece in pieces else len(piece.encode("utf-8", "surrogatepass"))
        self.link, self.popped = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, state in self.edges[parent].items():
                queue.append(state)
                if state in worth:
                    self.popped[state] = worth[state]
                else:  # take off what the parent's text begins with until the character fits
                    count, rest = self.popped[parent], self.link[parent]
                    while c not in self.edges[rest]:
                        count, rest = count + self.popped[rest], self.link[rest]
                    self.link[state], self.popped[state] = self.edges[rest][c], count

    def __missing__(self, word: str) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        count = state = 0
        for c in word:
            while state and c not in edges[state]:
                count += popped[state]
                state = link[state]
            if c in edges[state]:
                state = edges[state][c]
            else:
                count += len(c.encode("utf-8", "surrogatepass"))
        while state:
            count += popped[state]
            state = link[state]
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = count
        return count


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model: no control, unknown or byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


@lru_cache(maxsize=2)
def _automaton(pieces: tuple[str, ...]) -> PieceAutomaton:
    return PieceAutomaton(pieces)


def piece_counts(pieces: list[str], text: Column, word_start: str = WORD_START) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` for a column of whole texts.

    Words are separated by white space; a null or blank text has none.
    """
    vocabulary = tuple(pieces)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        automaton = _automaton(vocabulary)
        rows = []
        for text in texts:
            words = [word_start + word for word in (text or "").split()]
            rows.append((len(words), sum(map(automaton.__getitem__, words))))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return count(text)


def document_piece_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of each row of ``documents``."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", piece_counts(pieces, F.col("text")).alias("n")).select("doc_id", "n.*")
