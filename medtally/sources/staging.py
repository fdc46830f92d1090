"""Delimited-text staging that round-trips every value.

Staged files carry one header line and are always read back with a declared
schema.  The options keep outer spaces, tell empty strings from nulls, keep
microseconds and let quoted values span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

WRITE_OPTIONS = {**_COMMON, "emptyValue": '""', "quoteAll": "false"}
READ_OPTIONS = {**_COMMON, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def _text_columns(schema: T.StructType) -> set[str]:
    return {field.name for field in schema if isinstance(field.dataType, T.StringType)}


def csv_stage_write(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text with one header line per file.

    A text's leading backslash is doubled, so that no text equals the null marker.
    """
    texts = _text_columns(df.schema)
    quoted = lambda c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c)
    df = df.select(*[quoted(df[f"`{c}`"]).alias(c) if c in texts else df[f"`{c}`"] for c in df.columns])
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_stage_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged text with ``schema``; the header line is skipped, never inferred."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    texts = _text_columns(schema)
    plain = lambda c: F.when(F.startswith(c, F.lit("\\")), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return df.select(*[plain(df[f"`{c}`"]).alias(c) if c in texts else df[f"`{c}`"] for c in df.columns])


def parquet_stage_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Stage ``df`` as Parquet and return the staged copy with its row count.

    The count is an observed metric of the write itself, so no second job
    scans the staged rows to count them.
    """
    from pyspark.sql import Observation
    seen = Observation("staged")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(seen.get.get("rows", 0))
    return df.sparkSession.read.schema(df.schema).parquet(path), rows


def parquet_stage_write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame over the staged copy.

    Later writes read the staged copy, so the source is scanned once and every
    target receives the same rows even if the source changes meanwhile.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
