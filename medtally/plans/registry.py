"""Finding registry entries that describe the same person under different numbers.

Entries are compared only if their names and birth dates are nearly the same: equal words
in any order with birth dates at most a day apart, or equal birth dates with names one
character apart.  How much each agreement says is learned from the registry itself.
Chance agreement follows from how common the values are; how often entries of one person
agree is found by expectation maximisation over the counts of agreement patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medtally.sources.staging import parquet_stage_write

FIELDS = ("name", "born", "gender", "address", "facility")
#: Entries that may share a name and birth date before these say too little by themselves.
COMMON = 200
ROUNDS = 50


def _clean(column: str) -> Column:
    text = F.lower(F.trim(column))
    return F.when(text != "", text)


def entries(patients: DataFrame) -> DataFrame:
    """The compared values of every entry that has a name and a birth date, without case and outer spaces."""
    values = patients.select(
        F.col("patient_id").alias("id"), _clean("patient_name").alias("name"), F.col("birth_date").alias("born"),
        _clean("gender").alias("gender"), _clean("address_line").alias("address"), F.col("facility_code").alias("facility"),
    )
    return values.where("name IS NOT NULL AND born IS NOT NULL")


def _keys() -> Column:
    """Hashes that two entries share if their names and birth dates are nearly the same."""
    words = F.array_join(F.array_sort(F.split("name", r"\s+")), " ")
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1))
    )
    typed = F.transform(F.array_append(shorter, F.col("name")), lambda name: F.xxhash64(F.lit("typed"), name, "born"))
    moved = F.array(*[F.xxhash64(F.lit("words"), words, F.date_sub("born", days)) for days in (0, 1)])
    return F.array_distinct(F.concat(typed, moved))


def compared_pairs(rows: DataFrame, staging: str) -> DataFrame:
    """``id_a``, ``id_b`` and the level of agreement in each field, for all pairs worth comparing.

    Levels of ``name``: 0 equal, 1 the same words in another order, 2 one character apart; of
    ``born``: 0 equal, 1 a day apart; of the others: 0 equal, 1 different, 2 missing.
    """
    keyed = parquet_stage_write(rows.select("*", F.explode(_keys()).alias("key")), f"{staging}/keys")
    sizes = parquet_stage_write(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), f"{staging}/shared-keys")
    # A key that very many entries share is narrowed down to one facility and address.
    narrowed = F.when(F.col("n") > COMMON, F.xxhash64("key", "facility", "address")).otherwise(F.col("key"))
    shared = keyed.join(sizes, "key").select("id", narrowed.alias("key"), F.struct(*FIELDS).alias("v"))
    a, b = shared.select("key", F.col("id").alias("id_a"), F.col("v").alias("a")), shared.select("key", F.col("id").alias("id_b"), F.col("v").alias("b"))
    words = lambda side: F.array_sort(F.split(f"{side}.name", r"\s+"))
    name = (
        F.when(F.col("a.name") == F.col("b.name"), 0).when(words("a") == words("b"), 1).when(F.levenshtein("a.name", "b.name") == 1, 2)
    )
    other = lambda field: F.when(F.col(f"a.{field}") == F.col(f"b.{field}"), 0).when(F.col(f"a.{field}") != F.col(f"b.{field}"), 1).otherwise(2)
    pairs = a.join(b, "key").where("id_a < id_b").select(
        "id_a", "id_b", name.alias("name"), F.abs(F.date_diff("a.born", "b.born")).alias("born"), *[other(f).alias(f) for f in FIELDS[2:]]
    )
    return parquet_stage_write(pairs.where("name IS NOT NULL AND born <= 1").dropDuplicates(["id_a", "id_b"]), f"{staging}/pairs")


def chance_agreement(rows: DataFrame) -> list[list[float]]:
    """For each field, how likely two entries of different people are at each level."""
    total = max(rows.count(), 1)
    same = []
    for field in FIELDS:
        counts = rows.where(F.col(field).isNotNull()).groupBy(field).count()
        same.append((counts.agg(F.sum((F.col("count") / total) ** 2)).first()[0] or 0.0) + 1 / total**2)
    name, born, *others = same
    length = rows.agg(F.avg(F.length("name"))).first()[0] or 1.0
    # A name has about as many neighbours as characters, and a date has two.
    return [[name, name, name * length], [born, 2 * born], *[[p, 1 - p, 1.0] for p in others]]


def match_probabilities(patterns: dict[tuple, int], chance: list[list[float]], people: int) -> dict[tuple, float]:
    """Probability that the pairs of each agreement pattern are one person each.

    A missing value says nothing either way.
    """
    pairs = max(people * (people - 1) / 2, 1.0)
    share = min(sum(patterns.values()) / pairs, 0.5)
    same = [[0.9, *[0.1 / (len(levels) - 1)] * (len(levels) - 1)] for levels in chance]
    found: dict[tuple, float] = {}
    for _ in range(ROUNDS):
        for pattern in patterns:
            one, two = share, 1 - share
            for field, level in enumerate(pattern):
                if field < 2 or level < 2:
                    one, two = one * same[field][level], two * chance[field][level]
            found[pattern] = one / (one + two)
        matches = sum(n * found[pattern] for pattern, n in patterns.items())
        share = max(matches / pairs, 1e-12)
        for field, levels in enumerate(same):
            known = range(len(levels) if field < 2 else 2)
            counts = [sum(n * found[p] for p, n in patterns.items() if p[field] == level) + 0.5 for level in known]
            levels[: len(counts)] = [count / sum(counts) for count in counts]
    return found


def patient_links(patients: DataFrame, staging: str, least: float = 0.5) -> DataFrame:
    """Pairs of entries that describe one person with a probability of at least ``least``.

    Entries without a name or birth date are linked to nothing.
    """
    rows = entries(patients)
    pairs = compared_pairs(rows, staging)
    patterns = {tuple(row)[:-1]: row["count"] for row in pairs.groupBy(*FIELDS).count().collect()}
    found = match_probabilities(patterns, chance_agreement(rows), rows.count())
    schema = ", ".join(f"{field} int" for field in FIELDS) + ", match_probability double"
    worth = parquet_stage_write(pairs.sparkSession.createDataFrame([(*p, x) for p, x in found.items()], schema), f"{staging}/patterns")
    return pairs.join(worth, list(FIELDS)).where(F.col("match_probability") >= least).select("id_a", "id_b", "match_probability")
