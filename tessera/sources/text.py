"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value string``) per line of the text files under ``path``,
    blank lines included.

    Only a line feed ends a line; one carriage return directly before it (a
    CRLF file) is dropped, any other carriage return stays in the value.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
