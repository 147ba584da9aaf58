"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference and makes a missing or
mistyped column fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Posts as delivered by a feed; tweet_id repeats on redeliveries.
TWEETS_SCHEMA = (
    "tweet_id bigint, user_id bigint, user_name string, geo string, tweet string, "
    "lang string, created_at timestamp, received_at timestamp"
)
# Hand-kept city-to-state lookup; cities may repeat.
CITY_STATES_SCHEMA = "city string, state string"
# Adjacency text, one row per line of the crawl files.
LINK_LINES_SCHEMA = "line_id bigint, source_file string, line string"
# LIBSVM text, one row per line.
POINT_LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "city_states": CITY_STATES_SCHEMA,
    "link_lines": LINK_LINES_SCHEMA,
    "point_lines": POINT_LINES_SCHEMA,
}

TWEET_COLUMNS = [
    "tweet_id", "user_id", "user_name", "geo", "tweet", "lang", "created_at", "received_at",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet`` with its
    declared schema (tables without one are read with the file's schema)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
