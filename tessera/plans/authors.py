"""Jobs about what people post about, and about the authors of posts.

Every job is ``job(spark, tables_dir) -> DataFrame`` over ``tweets`` and
``city_states``.  Posts are the first deliveries, one row per ``tweet_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import broadcast_if_small, new_work_path
from tessera.functions.timeutil import utc_day
from tessera.operators import kmeans as km
from tessera.operators import lookup as lk
from tessera.operators.bursts import bursts
from tessera.operators.communities import communities
from tessera.operators.ordering import number_rows
from tessera.operators.pagerank import STANDARD
from tessera.operators.skew import join_group_values
from tessera.plans.links import FINAL_ONLY_SAVE_EVERY, rank_adjacency
from tessera.plans.points import K, SEED, cached
from tessera.plans.posts import dedup_posts
from tessera.sources.tables import TWEETS_SCHEMA, read_table
from tessera.streaming import sessions

# A # after white space or at the start, then letters, marks, digits or _.
HASHTAG = r"(?<![^ \t\n\r])#([\p{L}\p{M}\p{Nd}_]+)"
MOST_USED = 10


def _hashtags() -> Column:
    """The distinct hashtags of ``tweet`` in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all("tweet", F.lit(HASHTAG), 1), F.lower))


def _posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return dedup_posts(read_table(spark, tables_dir, "tweets").select("tweet_id", "received_at", *columns))


def hashtags_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each state (a null state is a group), by
    the number of posts with the hashtag in any case; ties by hashtag."""
    tagged = _posts(spark, tables_dir, "geo", "tweet").select("geo", F.explode(_hashtags()).alias("hashtag"))
    states = read_table(spark, tables_dir, "city_states").distinct()
    counts = lk.count_by_lookup(tagged, states, "geo", "city", ["state"], {"hashtag": F.col("hashtag")}, "posts")
    order = Window.partitionBy("state").orderBy(F.col("posts").desc(), "hashtag")
    ranked = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= MOST_USED)
    return ranked.select("state", "position", "hashtag", "posts")


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of days on which a hashtag was used unusually often, measured
    against its share of all posts, to see what was trending when."""
    posts = read_table(spark, tables_dir, "tweets").select(
        "tweet_id", "received_at", utc_day(F.col("created_at")).alias("day"), _hashtags().alias("hashtags")
    )
    # an empty hashtag, which no text has, stands for every post of a day
    marks = F.concat(F.array(F.lit("")), F.coalesce("hashtags", F.array()))
    path = new_work_path(spark, "hashtags-by-day")
    counts = dedup_posts(posts).select("day", F.explode(marks).alias("hashtag")).groupBy("hashtag", "day")
    counts.agg(F.count(F.lit(1)).alias("posts")).write.parquet(path)
    uses = spark.read.parquet(path)
    return bursts(uses.where("hashtag <> ''"), uses.where("hashtag = ''").drop("hashtag"), "hashtag")


def author_home_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state that most of an author's posts come from (ties: the first by
    name), to place posts without a city; authors without a located post have
    no row.  A post whose city is listed in two states counts in both."""
    states = (
        read_table(spark, tables_dir, "city_states")
        .where("city is not null and state is not null")
        .groupBy(F.col("city").alias("geo"))
        .agg(F.collect_set("state").alias("states"))
    )
    located = (
        _posts(spark, tables_dir, "user_id", "geo")
        .groupBy("user_id", "geo")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(broadcast_if_small(states), "geo")
    )
    per_state = located.select("user_id", "n", F.explode("states").alias("state")).groupBy("user_id", "state").agg(F.sum("n").alias("posts"))
    home = per_state.groupBy("user_id").agg(F.min(F.struct(-F.col("posts"), "state", "posts")).alias("home"))
    totals = located.groupBy("user_id").agg(F.sum("n").alias("located_posts"))
    return home.join(totals, "user_id").select("user_id", "home.state", "home.posts", "located_posts")


def _mentions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All authors (``node``), and ``user_name, node`` for every time that a post
    names an author as ``@name``, between white space and exactly."""
    posts = _posts(spark, tables_dir, "user_name", "tweet")
    names = posts.select(F.col("user_name").alias("node")).distinct()
    words = posts.select("user_name", F.explode(F.split("tweet", r"[ \t\n\r]")).alias("word")).where(F.startswith("word", F.lit("@")))
    mentions = words.select("user_name", F.expr("substring(word, 2)").alias("node"))
    path = new_work_path(spark, "author-mentions")
    join_group_values(mentions, names, ["node"], "left_semi").write.parquet(path)
    return names, spark.read.parquet(path)


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by who mentions them: textbook PageRank, 30 rounds, over
    the links from a post's author to every author named in it as ``@name``
    (between white space, exactly); with the mentions each one receives."""
    names, mentions = _mentions(spark, tables_dir)
    adjacency = names.select("node", F.array().cast("array<string>").alias("out_links")).unionByName(
        mentions.select(F.col("user_name").alias("node"), F.array("node").alias("out_links"))
    )
    ranks = rank_adjacency(adjacency, mode=STANDARD, save_every=FINAL_ONLY_SAVE_EVERY).ranks()
    received = mentions.groupBy("node").agg(F.count(F.lit(1)).alias("mentions"))
    return ranks.join(received, "node", "left").select(
        F.col("node").alias("user_name"), F.coalesce("mentions", F.lit(0)).alias("mentions"), "rank"
    )


def author_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of authors who mention one another more than chance would have it,
    named by their first author, with the modularity of the whole division.  How
    often two authors mention each other, either way, is the weight between them;
    an author without such mentions is alone."""
    names, mentions = _mentions(spark, tables_dir)
    ids = number_rows(names.where("node is not null"), [F.col("node")], "id")
    pairs = (
        mentions.where("user_name <> node")
        .groupBy(F.least("user_name", "node").alias("x"), F.greatest("user_name", "node").alias("y"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    for name, number in (("x", "a"), ("y", "b")):
        pairs = join_group_values(pairs, ids.select(F.col("node").alias(name), F.col("id").alias(number)), [name])
    found, modularity = communities(pairs.select("a", "b", "weight"))
    placed = ids.join(found, "id", "left").select("node", F.coalesce("community", "id").alias("community"))
    # ids follow the names, so the smallest id of a community is its first name
    firsts = ids.select(F.col("id").alias("community"), F.col("node").alias("first"))
    return join_group_values(placed, firsts, ["community"]).select(
        F.col("node").alias("user_name"), F.col("first").alias("community"), F.lit(modularity).alias("modularity")
    )


def author_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, features``: the share of an author's posts written in each
    UTC hour of the day."""
    hour = F.pmod(F.floor(F.unix_micros("created_at") / 3_600_000_000), F.lit(24))
    posts = _posts(spark, tables_dir, "user_id", "created_at").select("user_id", hour.alias("hour"))
    shares = [F.avg((F.col("hour") == h).cast("double")) for h in range(24)]
    return posts.groupBy("user_id").agg(F.array(*shares).alias("features"))


def author_segments(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Authors grouped by the hours at which they post: each cluster's number
    of authors and centre.  Every author's cluster is written to a table in the
    work folder, from the same fit."""
    with cached(author_hours(spark, tables_dir)) as authors:
        model = km.fit(authors, k, SEED)
        table = new_work_path(spark, "author-segments")
        km.predict(model, authors).select("user_id", F.col("prediction").alias("cluster")).write.parquet(table)
    sizes = spark.read.parquet(table).groupBy("cluster").agg(F.count(F.lit(1)).alias("authors"))
    return km.centres_frame(spark, km.centres(model)).join(sizes, "cluster").select("cluster", "authors", "center")


def author_sessions_from_stream(spark: SparkSession, source: str, work: str, files_per_batch: int = 4) -> DataFrame:
    """Runs of an author's posts with less than 30 minutes between them, from the
    post files that arrive under ``source`` in order of receipt: those that are
    over, and those still open after the files there are now.  Posts received over
    24 hours late, or before they were written, are in no session; they are in
    :func:`tessera.streaming.sessions.posts_set_aside`.  Calling it again with the
    same ``work`` folder continues where it stopped."""
    sessions.start_sessions(spark, source, TWEETS_SCHEMA, work, files_per_batch).awaitTermination()
    return sessions.delivered_sessions(spark, work).unionByName(sessions.open_sessions(spark, work))


# Jobs whose result is also written as plain SQL in sql/<name>.sql (job name
# -> file name); the tests compare the two.
REFERENCE_SQL = {
    "hashtags_by_state": "top_hashtags",
    "author_home_states": "home_states",
}
