"""Jobs over the post feed and the city-to-state lookup.

Every job is ``job(spark, tables_dir) -> DataFrame`` and reads the tables
``tweets`` and ``city_states`` from ``tables_dir``.  A post matches a lookup
row when ``geo`` equals ``city`` exactly; null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import BROADCAST_MAX_ROWS, list_folders, new_work_path
from tessera.functions.timeutil import seconds_between, utc_day
from tessera.operators import incremental as inc
from tessera.operators import lookup as lk
from tessera.operators.dedup import first_per_key
from tessera.operators.ordering import top_n
from tessera.operators.spelling import nearest_listed
from tessera.sources import json_files
from tessera.sources.tables import CITY_STATES_SCHEMA, TWEET_COLUMNS, TWEETS_SCHEMA, read_table

# The SQL form of the state count.  Posts are reduced to one row per city
# value before the join, so the skewed post side never meets the lookup row
# by row; the result equals the plain join-then-count.
POSTS_PER_STATE_SQL = """
WITH per_city AS (
    SELECT t.geo, count(*) AS n
    FROM tweets t
    WHERE t.geo IS NOT NULL
    GROUP BY t.geo
)
SELECT c.state, sum(p.n) AS count
FROM city_states c, per_city p
WHERE p.geo = c.city
GROUP BY c.state
"""

# Post rows with their state, as a comma join with aliases and a WHERE
# equality.  {hint} is filled with a broadcast hint once the lookup's row
# count is known to be small.
POSTS_WITH_STATE_SQL = """
SELECT {hint} t.tweet_id, t.user_id, t.user_name, t.geo, t.tweet, t.lang,
       t.created_at, t.received_at, c.state
FROM tweets t, city_states c
WHERE t.geo = c.city
"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "tweets"), read_table(spark, tables_dir, "city_states")


def register_views(spark: SparkSession, tables_dir: str) -> None:
    """Register ``tweets`` and ``city_states`` as session views, replacing
    any views of those names."""
    posts, cities = _inputs(spark, tables_dir)
    posts.createOrReplaceTempView("tweets")
    cities.createOrReplaceTempView("city_states")


def tweet_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts read back through the registered ``tweets`` view."""
    register_views(spark, tables_dir)
    return spark.table("tweets")


def tweets_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per state: matching (post row, lookup row) pairs counted by the
    lookup's state (a null state is a group of its own)."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.count_by_lookup(posts, cities, "geo", "city", ["state"])


def tweets_by_state_from_json(spark: SparkSession, posts_folder: str, cities_folder: str) -> DataFrame:
    """:func:`tweets_by_state` from two folders of JSON files: posts and the
    city lookup, as objects on lines or in top-level arrays."""
    posts = json_files.read_json(spark, posts_folder, TWEETS_SCHEMA)
    cities = json_files.read_json(spark, cities_folder, CITY_STATES_SCHEMA)
    return lk.count_by_lookup(posts, cities, "geo", "city", ["state"])


def tweets_by_state_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts as :func:`tweets_by_state`, as one SQL statement over
    the registered views."""
    register_views(spark, tables_dir)
    return spark.sql(POSTS_PER_STATE_SQL)


def tweets_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (post row, matching lookup row) pair: the post columns and the
    lookup's state."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.lookup_join(posts, cities, "geo", "city").select(*TWEET_COLUMNS, "state")


def tweets_lookup_join_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-to-state join in SQL over the registered views."""
    register_views(spark, tables_dir)
    small = spark.table("city_states").count() <= BROADCAST_MAX_ROWS
    hint = "/*+ BROADCAST(c) */" if small else ""
    return spark.sql(POSTS_WITH_STATE_SQL.format(hint=hint))


def tweets_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows per raw ``geo`` value, null and empty string included."""
    posts = read_table(spark, tables_dir, "tweets")
    return posts.groupBy("geo").agg(F.count(F.lit(1)).alias("count"))


def tweets_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 post rows by ``tweet_id``, then ``received_at``."""
    posts = read_table(spark, tables_dir, "tweets")
    return top_n(posts, [F.col("tweet_id"), F.col("received_at")], 20)


def city_states_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 lookup rows by city, then state (nulls first)."""
    cities = read_table(spark, tables_dir, "city_states")
    return top_n(cities, [F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first()], 20)


def tweets_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows that no lookup row matches (null and empty cities included)."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.unmatched(posts, cities, "geo", "city").select(
        "tweet_id", "user_id", "geo", "created_at", "received_at"
    )


def lookup_duplicate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities listed on two or more lookup rows."""
    cities = read_table(spark, tables_dir, "city_states")
    return lk.repeated_keys(cities, "city", "state", "rows", "states", "has_null_state")


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: its first delivery (smallest ``received_at``)."""
    return first_per_key(posts, ["tweet_id"], [F.col("received_at")])


def tweets_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redeliveries and exact repeats."""
    return dedup_posts(read_table(spark, tables_dir, "tweets"))


def tweets_by_state_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per state.  All copies of a post share its city, so the
    posts reduce to distinct (tweet_id, geo) pairs -- a map-side reduction --
    before they are counted through the lookup."""
    posts, cities = _inputs(spark, tables_dir)
    distinct_posts = posts.select("tweet_id", "geo").distinct()
    return lk.count_by_lookup(distinct_posts, cities, "geo", "city", ["state"])


def tweets_by_state_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per state among matched posts."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.distinct_by_lookup(posts, cities, "geo", "city", ["state"], "user_id", "users")


def approx_distinct_users_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per state, from one sketch per state."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.approx_distinct_by_lookup(
        posts, cities, "geo", "city", ["state"], "user_id", "users_estimate"
    )


def tweets_by_state_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs per UTC day of writing and state."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.count_by_lookup(
        posts, cities, "geo", "city", ["state"], fact_groups={"day": utc_day(F.col("created_at"))}
    )


def top_cities_by_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listed cities with the most post rows."""
    posts, cities = _inputs(spark, tables_dir)
    per_city = lk.keys_with_counts(posts, cities, "geo", "city", "posts")
    return top_n(per_city, [F.col("posts").desc(), F.col("city").asc()], 10)


def tweet_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of writing: rows, and approximate median and 99th
    percentile of delivery delay in seconds.

    ``percentile_approx`` keeps a bounded summary per day (relative rank
    error 1/accuracy = 1e-4) and returns observed values.
    """
    posts = read_table(spark, tables_dir, "tweets")
    delays = posts.select(
        utc_day(F.col("created_at")).alias("day"),
        seconds_between(F.col("created_at"), F.col("received_at")).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.99], 10_000)
    return delays.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def json_roundtrip(spark: SparkSession, posts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``posts`` as JSON arrays and as JSON lines under ``folder`` and
    read both back with the posts schema; returns (array form, line form)."""
    json_files.write_json_arrays(posts, f"{folder}/arrays")
    json_files.write_json_lines(posts, f"{folder}/lines")
    return (
        json_files.read_json(spark, f"{folder}/arrays", TWEETS_SCHEMA),
        json_files.read_json(spark, f"{folder}/lines", TWEETS_SCHEMA),
    )


def row_fingerprint(df: DataFrame) -> tuple:
    """Equal for tables of equal rows in any order, and as good as never for
    others."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row), F.sum(row % 1_000_003 * (row % 998_244_353))).first())


def tweets_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts after a round trip through JSON array files; stops if the same
    posts read back from JSON lines differ."""
    posts = read_table(spark, tables_dir, "tweets")
    from_arrays, from_lines = json_roundtrip(spark, posts, new_work_path(spark, "tweets-json"))
    if row_fingerprint(from_arrays) != row_fingerprint(from_lines):
        raise ValueError("posts read from JSON arrays and from JSON lines differ")
    return from_arrays


def geo_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post city values that miss the lookup only by spaces or case, with the
    listed city they resemble and the post rows they lose: a repair list for
    the hand-kept lookup (Unicode form differences are not folded)."""
    posts, cities = _inputs(spark, tables_dir)
    return lk.near_misses(posts, cities, "geo", "city", "rows")


def city_spelling_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt city values of the posts with the listed city that they most likely
    mean, one or two characters away, and their post rows; several rows where
    listed cities are equally near."""
    posts, cities = _inputs(spark, tables_dir)
    values = posts.where("geo is not null").groupBy("geo").agg(F.count(F.lit(1)).alias("posts"))
    return nearest_listed(values, cities, "geo", "city").select("geo", "city", "distance", "posts")


# ---------------------------------------------------------------------------
# Batches of the feed by day of receipt


class ReceivedBatches:
    """The feed split by UTC day of receipt, in one pass, into folders under a
    new work folder; each batch then reads its own folder only."""

    def __init__(self, posts: DataFrame, folder: str | None = None):
        self._spark = posts.sparkSession
        self.folder = folder or new_work_path(self._spark, "posts-by-receipt")
        posts.withColumn("received", utc_day(F.col("received_at"))).write.partitionBy("received").parquet(self.folder)
        names = list_folders(self._spark, self.folder)
        self.days = sorted(name.removeprefix("received=") for name in names if name.startswith("received="))

    def on(self, day: str) -> DataFrame:
        """Posts received on ``day`` (ISO date)."""
        return self._spark.read.schema(TWEETS_SCHEMA).parquet(f"{self.folder}/received={day}")


def count_by_state_in_batches(
    spark: SparkSession, tables_dir: str, store: str, stop_after: int | None = None
) -> DataFrame:
    """Maintain per-state post counts under ``store`` by merging one day of
    receipt at a time; committed days are never merged again.  Returns the
    stored counts."""
    posts, cities = _inputs(spark, tables_dir)
    batches = ReceivedBatches(posts.select("geo", "received_at"))
    counts = inc.CountStore(spark, store, ["state"], "state string, count bigint")
    small_lookup = cities.count() <= BROADCAST_MAX_ROWS

    def merge(day: str) -> None:
        counts.merge(day, lk.count_by_lookup(batches.on(day), cities, "geo", "city", ["state"], broadcast=small_lookup))

    inc.apply_batches(spark, store, batches.days, merge, stop_after)
    return counts.table()


def tweets_by_state_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state counts built batch by batch in a new store."""
    return count_by_state_in_batches(spark, tables_dir, new_work_path(spark, "state-counts"))


STORED_POSTS_SCHEMA = TWEETS_SCHEMA + ", day date"


def upsert_posts_by_day(
    spark: SparkSession, tables_dir: str, store: str, stop_after: int | None = None
) -> DataFrame:
    """Maintain a post table under ``store`` (one row per ``tweet_id``,
    partitioned by UTC day written) by merging one day of receipt at a time:
    new ids are inserted with their first delivery of the batch, stored ids
    are left alone.  Returns the stored table."""
    batches = ReceivedBatches(read_table(spark, tables_dir, "tweets"))
    table = f"{store}/posts"

    def merge(day: str) -> None:
        batch = dedup_posts(batches.on(day)).withColumn("day", utc_day(F.col("created_at")))
        inc.insert_new(table, spark, batch, "tweet_id", "day", STORED_POSTS_SCHEMA)

    inc.apply_batches(spark, store, batches.days, merge, stop_after)
    if not inc.has_partitions(spark, table):
        return spark.createDataFrame([], STORED_POSTS_SCHEMA)
    return spark.read.schema(STORED_POSTS_SCHEMA).parquet(table)


def tweets_daily_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table built by daily merges in a new store."""
    return upsert_posts_by_day(spark, tables_dir, new_work_path(spark, "posts-by-day"))


def count_by_state_from_stream(
    spark: SparkSession, source: str, cities: DataFrame, work: str, files_per_batch: int = 4
) -> DataFrame:
    """Keep per-state counts of the post files arriving under ``source`` up to
    date with a streaming query whose state and progress live under
    ``work``; process what has arrived and return the current counts.
    Calling it again with the same ``work`` continues where it stopped."""
    from tessera.streaming.state_counts import latest_counts, start_counts_by_lookup

    query = start_counts_by_lookup(
        spark, source, TWEETS_SCHEMA, cities, "geo", "city", ["state"],
        checkpoint=f"{work}/checkpoint", output=f"{work}/output", files_per_batch=files_per_batch,
    )
    query.awaitTermination()
    return latest_counts(spark, f"{work}/output", "state string, count bigint")


# Jobs whose result is also written as plain SQL in sql/<name>.sql (job name
# -> file name); the tests compare the two.
REFERENCE_SQL = {
    "tweets_by_state": "posts_per_state",
    "tweets_by_state_sql": "posts_per_state",
    "tweets_by_state_incremental": "posts_per_state",
    "tweets_lookup_join": "posts_with_state",
    "tweets_lookup_join_sql": "posts_with_state",
    "tweet_views": "all_posts",
    "tweets_json_roundtrip": "all_posts",
    "tweets_by_geo": "posts_per_raw_city",
    "tweets_preview": "first_posts",
    "city_states_preview": "first_lookup_rows",
    "tweets_unmatched": "unmatched_posts",
    "lookup_duplicate_cities": "repeated_cities",
    "tweets_dedup": "first_deliveries",
    "tweets_daily_upsert": "stored_posts_by_day",
    "tweets_by_state_dedup": "distinct_posts_per_state",
    "tweets_by_state_distinct_users": "authors_per_state",
    "tweets_by_state_daily": "posts_per_state_and_day",
    "top_cities_by_tweets": "top_cities",
    "geo_near_misses": "near_miss_cities",
}
