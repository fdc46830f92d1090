from datetime import date, datetime

from pyspark.sql import types as T


def rows(spark, schema: T.StructType, records: list[dict]):
    """A DataFrame of ``schema`` from dicts; absent columns are null."""
    data = [tuple(rec.get(f.name) for f in schema.fields) for rec in records]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def bag(df_or_rows):
    """Rows as a multiset, so results compare without ordering (nulls included)."""
    from collections import Counter

    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(r) for r in items)
