"""Sessions of authors' posts, kept while the feed arrives.

A streaming query hands over new post files in order of receipt.  Each batch adds
its new posts to a table of posts, joins those that came in time with the sessions
still open, and delivers the sessions that no later post can extend.

Both tables have a version for each batch, written as one complete attempt.  A
batch reads only earlier versions, so one that is run again after a stop gives the
same rows, and none is lost or counted twice.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.config import complete_attempt, list_folders, new_attempt
from tessera.functions.timeutil import utc_day
from tessera.operators.dedup import first_per_key

SESSIONS = "user_id bigint, started_at timestamp, ended_at timestamp, posts bigint"
_STORED_SESSIONS = f"{SESSIONS}, closed boolean"
_STORED_POSTS = "tweet_id bigint, user_id bigint, created_at timestamp, received_at timestamp, in_time boolean, day date"
# Posts this long after one another belong to different sessions.
GAP = timedelta(minutes=30)
# Posts received later than this after they were written are set aside, as are
# those received before they were written.
LATEST = timedelta(hours=24)


def _versions(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The complete versions of a table, oldest first."""
    names = sorted(name for name in list_folders(spark, table) if name.startswith("version="))
    earlier = [name for name in names if before is None or int(name.removeprefix("version=")) < before]
    found = (complete_attempt(spark, f"{table}/{name}") for name in earlier)
    return [path for path in found if path is not None]


def _read(spark: SparkSession, versions: list[str], schema: str) -> DataFrame:
    """The rows of some versions; each is a table of its own, with its partitions."""
    tables = [spark.read.schema(schema).parquet(path) for path in versions]
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def join_sessions(pieces: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """``pieces`` of sessions (``user_id, started_at, ended_at, posts``) joined
    where one starts less than ``gap`` after the end of those before it."""
    by_start = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        pieces.withColumn("_end", F.max("ended_at").over(earlier))
        .withColumn("_new", F.when(F.col("started_at") < F.col("_end") + F.lit(gap), 0).otherwise(1))
        .withColumn("_session", F.sum("_new").over(so_far))
        .groupBy("user_id", "_session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("posts").alias("posts"))
        .drop("_session")
    )


def start_sessions(spark: SparkSession, source: str, schema: str, work: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start reading the post files under ``source``, oldest first, and process what
    is there now.  Progress and tables live under ``work``; started again with the
    same folder, the query goes on where it stopped."""

    def fold(batch: DataFrame, number: int) -> None:
        add_posts(spark, batch, number, work)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false").parquet(source)
    return (
        stream.select("tweet_id", "user_id", "created_at", "received_at")
        .writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(fold)
        .trigger(availableNow=True)
        .start()
    )


def add_posts(spark: SparkSession, batch: DataFrame, number: int, work: str) -> None:
    """Fold batch ``number`` into the tables under ``work``.  A post is its first
    delivery; later ones agree with it on the time of writing, so only stored days
    that occur in the batch are searched for them."""
    version = f"version={number:012d}"
    if complete_attempt(spark, f"{work}/sessions/{version}") is not None:
        return
    in_time = F.col("received_at").between(F.col("created_at"), F.col("created_at") + F.lit(LATEST))
    first = first_per_key(batch, ["tweet_id"], [F.col("received_at")]).select(
        "*", in_time.alias("in_time"), utc_day(F.col("created_at")).alias("day")
    )
    known = _versions(spark, f"{work}/posts", number)
    if known:
        days = [row["day"] for row in first.select("day").distinct().collect()]
        stored = _read(spark, known, _STORED_POSTS).where(F.col("day").isin(days))
        first = first.join(stored.select("day", "tweet_id"), ["day", "tweet_id"], "left_anti")
    posts = new_attempt(f"{work}/posts/{version}")
    first.write.partitionBy("day").parquet(posts)

    received = batch.agg(F.max("received_at")).first()[0]
    added = spark.read.schema(_STORED_POSTS).parquet(posts).where("in_time").select(
        "user_id", F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"), F.lit(1).cast("bigint").alias("posts")
    )
    joined = join_sessions(open_sessions(spark, work, number).unionByName(added))
    # whatever comes next was received later, and written at most LATEST before that
    closed = F.lit(False) if received is None else F.col("ended_at") + F.lit(GAP + LATEST) <= F.lit(received)
    joined.withColumn("closed", closed).write.parquet(new_attempt(f"{work}/sessions/{version}"))


def open_sessions(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """Sessions that a post in time could still extend."""
    return _read(spark, _versions(spark, f"{work}/sessions", before)[-1:], _STORED_SESSIONS).where("not closed").drop("closed")


def delivered_sessions(spark: SparkSession, work: str) -> DataFrame:
    """Sessions that are over."""
    return _read(spark, _versions(spark, f"{work}/sessions"), _STORED_SESSIONS).where("closed").drop("closed")


def posts_set_aside(spark: SparkSession, work: str) -> DataFrame:
    """Posts that came too late, or before they were written."""
    posts = _read(spark, _versions(spark, f"{work}/posts"), _STORED_POSTS)
    return posts.where("not in_time").drop("in_time", "day")
