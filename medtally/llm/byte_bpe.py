"""Byte-level BPE token ids through SentencePiece.

A byte-level BPE vocabulary (ranks in the ``.tiktoken`` format) becomes a
SentencePiece BPE model: every byte is written as one character, every token as
the piece of its mapped bytes, and a piece's score is its negative rank, so that
SentencePiece merges in the order of the ranks.  Texts are cut by the
vocabulary's split pattern first and each part is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from medtally.llm.storage import release_memory

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: White space of the split pattern.  No match of that pattern goes on from other
#: characters into white space, so texts may be cut there before they are matched.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Byte b is written as the character with code 256 + b.
_TO_CHARACTERS = {b: 256 + b for b in range(256)}
#: Distinct stretches of text whose ids a task remembers.
_REMEMBERED = 500_000
#: Characters of text that are encoded together, which bounds a task's memory.
_GROUP_CHARACTERS = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file, in order of their ranks (0, 1, 2, ...)."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [ranks[i] for i in range(len(ranks))]


def to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def to_bytes(piece: str) -> bytes:
    return bytes(ord(c) - 256 for c in piece)


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model; a token's id is its rank, <unk> comes last."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=to_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder over a model made by :func:`build_model`.

    Ids travel packed, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size() - 1))
        self.tokens = [to_bytes(piece) for piece in pieces]
        self.whole = {to_characters(token): (i,) for i, token in enumerate(self.tokens)}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.  New stretches of all texts are merged in one call."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        stretches = [_STRETCH.findall(text) for text in texts]
        self._learn({x for x in set().union(*stretches) if x not in self.known})
        return [b"".join(map(self.known.__getitem__, found)) for found in stretches]

    def _learn(self, stretches: set[str]) -> None:
        parts = {x: (x,) if x.lstrip(" ").isalpha() and x[1:2] != " " else self.pattern.findall(x) for x in stretches}
        pieces = {part: to_characters(part.encode("utf-8", "surrogatepass")) for found in parts.values() for part in found}
        # A part that is a token needs no merging.
        ids = {part: self.whole[piece] for part, piece in pieces.items() if piece in self.whole}
        merged = {part: piece for part, piece in pieces.items() if part not in ids}
        ids.update(zip(merged, self.model.encode(list(merged.values()), num_threads=1), strict=True))
        for stretch, found in parts.items():
            self.known[stretch] = array("I", ids[found[0]] if len(found) == 1 else [i for part in found for i in ids[part]]).tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(model, pattern)


def with_token_ids(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the packed token ids of each whole text; a null text counts as empty.

    With ``decoded``, also add the bytes that the ids decode to.  The process that
    encoded a text decodes it, so a task needs one Python process, not two.
    """
    model = build_model(tokens)

    @F.pandas_udf("ids binary, decoded binary" if decoded else "ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model, SPLIT_PATTERN)
        for texts in batches:
            texts = texts.fillna("")
            groups = texts.groupby(texts.str.len().cumsum() // _GROUP_CHARACTERS)
            found = pd.DataFrame({"ids": pd.Series([ids for _, group in groups for ids in codec.encode(list(group))], dtype=object)})
            yield found.assign(decoded=pd.Series(map(codec.decode, found["ids"]), dtype=object)) if decoded else found
        del codec
        _codec.cache_clear()
        release_memory()

    kept = [c for c in docs.columns if c.lower() not in (ids.lower(), (decoded or ids).lower())]
    added = [F.col("__encoded.ids").alias(ids), *([F.col("__encoded.decoded").alias(decoded)] if decoded else [])]
    return docs.withColumn("__encoded", encode(F.col(text))).select(*kept, *added)


def with_decoded_text(docs: DataFrame, tokens: list[bytes], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids count as none."""
    model = build_model(tokens)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = _codec(model, SPLIT_PATTERN)
        return pd.Series([codec.decode(x or b"") for x in packed], dtype=object)

    return docs.withColumn(decoded, decode(F.col(ids)))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 of ids and decoded text, for each row of ``documents``."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_token_ids(docs, tokens, decoded="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
