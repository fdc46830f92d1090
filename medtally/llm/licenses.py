"""Licences named or quoted in texts.

Plain phrases such as "mit license" are located word by word.  Besides, blocks of
consecutive words are joined with the wording of known licence notices: a notice is
found where a block holds at least a given share of its distinct words.  Blocks run
across line breaks, as notices are often wrapped, and overlap, so that every notice lies
whole in one of them.

The join is exact.  Words are ordered by their frequency in the whole corpus, rarest
first.  A block can only reach the share if it has one of the notice's first few words
(prefix filter), if it has enough of the notices' words at all (length filter), and if
after the first word in common enough words are left on both sides (positional filter).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medtally.llm.storage import staged

#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The wording of short licence notices, by label.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("public-domain", "this work is released into the public domain"),
]
#: Least share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

#: Characters between words: all ASCII characters other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each with one space before it and one at the end.

    ``lower`` also changes letters beyond ASCII; no phrase or notice has a letter
    that one of those could turn into, save the Kelvin sign, which is kept as it is.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), _BETWEEN, " ")


def _count_words(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def phrase_columns(spaced: Column) -> dict[str, Column]:
    """Number of phrases, words before the first and last one, and their labels."""
    found = reduce(Column.__or__, [F.contains(spaced, F.lit(f" {phrase} ")) for phrase in PHRASES])
    # The mark in front keeps the first part where a text begins with a phrase.
    parts = F.split(F.concat(F.lit("^"), spaced), f"(?= (?:{'|'.join(PHRASES)}) )")
    words = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    return {
        "n_base": F.when(found, F.size(parts) - 1).otherwise(0).cast("long"),
        "first_word": F.when(found, words(F.get(parts, F.lit(0)))).cast("long"),
        "last_word": F.when(found, _count_words(spaced) + 1 - words(F.element_at(parts, -1))).cast("long"),
        "base": F.array_compact(F.array(*[F.when(F.contains(spaced, F.lit(f" {phrase} ")), label) for phrase, label in PHRASES.items()])),
    }


def word_frequencies(docs: DataFrame, text: str, words: set[str]) -> dict[str, int]:
    """How often each of the given ``words`` occurs in all texts."""
    every = docs.select(F.explode(F.split(spaced_words(F.col(text)), " ")).alias("word"))
    counts = every.where(F.col("word").isin(sorted(words))).groupBy("word").count().collect()
    return dict.fromkeys(words, 0) | {row["word"]: row["count"] for row in counts}


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words as places in the global order, and what a block needs to hold."""

    label: str
    stride: int
    words: list[int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        return self.words[: len(self.words) - self.needed + 1]


def order_notices(notices: list[tuple[str, str]], frequency: dict[str, int], containment: float) -> tuple[list[str], list[Notice]]:
    """All notices' words, rarest first, and the notices by those places.

    Notices are compared with blocks of twice ``stride`` words, one every ``stride``, so a
    notice may have half as many other words in between.
    """
    order = sorted(frequency, key=lambda word: (frequency[word], word))
    place = {word: i for i, word in enumerate(order)}
    found = []
    for label, notice in notices:
        words = sorted({place[word] for word in notice.split()})
        stride = max(16, 1 << math.ceil(math.log2(1.5 * len(notice.split()))))
        found.append(Notice(label, stride, words, math.ceil(containment * len(words) - 1e-9)))
    return order, found


def word_blocks(spaced: Column, stride: int) -> Column:
    """Blocks of twice ``stride`` words, one every ``stride``; any run of ``stride`` words lies whole in one."""
    parts = F.regexp_extract_all(spaced, F.lit(f"(?: [^ ]++){{1,{stride}}}+"), 0)
    return F.zip_with(parts, F.slice(parts, 2, 1 << 30), lambda part, after: F.concat(part, F.coalesce(after, F.lit(""))))


def promising_blocks(spaced: Column, order: list[str], notices: list[Notice]) -> Column:
    """The blocks (stride and text) of a text that have a word of some notice's prefix."""
    every = []
    for stride in sorted({notice.stride for notice in notices}):
        rare = F.array(*[F.lit(order[i]) for i in sorted({i for notice in notices if notice.stride == stride for i in notice.prefix})])
        some = F.filter(word_blocks(spaced, stride), (lambda rare: lambda block: F.arrays_overlap(F.split(block, " "), rare))(rare))
        some = F.when(F.arrays_overlap(F.split(spaced, " "), rare), some).otherwise(F.array().cast("array<string>"))
        every.append(F.transform(some, (lambda stride: lambda block: F.struct(F.lit(stride).alias("stride"), block.alias("block")))(stride)))
    return F.concat(*every)


def join_notices(blocks: DataFrame, order: list[str], notices: list[Notice]) -> DataFrame:
    """``__row``, ``found`` (labels) and ``share`` (the greatest) for rows with a block that holds a notice.

    ``blocks`` has __row, place, stride and block.
    """
    spark = blocks.sparkSession
    places = staged(spark.createDataFrame(list(enumerate(order)), "at int, word string"), "notice-words")
    firsts = [(n.stride, at, i, n.needed, n.words, n.label) for n in notices for i, at in enumerate(n.prefix)]
    firsts = staged(spark.createDataFrame(firsts, "stride int, at int, i int, needed int, words array<int>, label string"), "notice-prefixes")
    words = blocks.select("__row", "place", "stride", F.explode(F.array_distinct(F.split("block", " "))).alias("word")).join(places, "word")
    held = words.groupBy("__row", "place", "stride").agg(F.array_sort(F.collect_list("at")).alias("held"))
    met = held.select("__row", "stride", "held", F.posexplode("held").alias("j", "at")).join(firsts, ["stride", "at"])
    left = F.least(F.size("words") - F.col("i"), F.size("held") - F.col("j"))  # words from the common one on, on both sides
    common = F.size(F.array_intersect("held", "words"))
    shares = met.where((F.size("held") >= F.col("needed")) & (left >= F.col("needed"))).withColumn("common", common).where("common >= needed")
    return shares.groupBy("__row").agg(F.collect_set("label").alias("found"), F.max(F.col("common") / F.size("words")).alias("share"))


def with_licenses(docs: DataFrame, text: str = "text", notices: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Word counts, phrase places, ``base_labels``, ``labels`` and ``score`` in place of the text.

    ``score`` is the greatest share of a notice that a block of words holds, and 0 if none is
    found.  A null text counts as empty.  New columns replace old ones of the same name.
    """
    docs = docs.drop("n_words", "n_base", "first_word", "last_word", "base", "base_labels", "labels", "score")
    notices = notices or NOTICES
    order, ordered = order_notices(notices, word_frequencies(docs, text, {word for _, notice in notices for word in notice.split()}), containment)
    kept = [c for c in docs.columns if c != text]
    spaced = docs.withColumn("__spaced", spaced_words(F.col(text)))
    scanned = spaced.select(
        *kept,
        _count_words(F.col("__spaced")).alias("n_words"),
        *[column.alias(name) for name, column in phrase_columns(F.col("__spaced")).items()],
        promising_blocks(F.col("__spaced"), order, ordered).alias("__blocks"),
        F.monotonically_increasing_id().alias("__row"),
    )
    scanned = staged(scanned, "license-blocks")
    blocks = scanned.where(F.size("__blocks") > 0).select("__row", F.posexplode("__blocks").alias("place", "b")).select("__row", "place", "b.*")
    joined = scanned.drop("__blocks").join(staged(join_notices(blocks, order, ordered), "license-notices"), "__row", "left")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        *kept, "n_words", "n_base", "first_word", "last_word",
        listed(F.col("base")).alias("base_labels"),
        listed(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in each row of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
