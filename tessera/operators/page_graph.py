"""Structure of a link graph: triangles, cores, strong components, hubs and
authorities, and what lies within a few clicks.

All of them work on a :class:`PageGraph`: pages numbered from the most linked
one on, and links between numbers.  Rounds are written as tables in the work
folder, which cuts the lineage and survives the loss of executors.  A hot page
costs no task more than its share: sums are partial before the shuffle, and
joins either broadcast one row for each page, if those are few, or split hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.config import BROADCAST_MAX_ROWS, new_work_path
from tessera.functions.adjacency import line_node, line_out_links, line_tokens
from tessera.operators.ordering import number_rows
from tessera.operators.skew import join_group_values

# Rounds of hubs and authorities between two saved ones; sums grow by at most
# the square of the number of links in a round, so doubles don't overflow.
ROUNDS_PER_SAVE = 5
# 2^11 registers estimate a number within 2.3% (standard error).
SKETCH_SIZE = 11
# So many of the most linked pages have their sketches (2 kB at most) sent to all tasks.
HUBS = 10_000


def saved(df: DataFrame, name: str, measure: Column | None = None, path: str | None = None) -> tuple[DataFrame, object]:
    """``df`` written as a table and read again, and the value of the aggregate
    ``measure`` over its rows, taken while they were written.  ``path`` is a new
    folder in the work folder, by default one named ``name``."""
    spark = df.sparkSession
    path = path or new_work_path(spark, name)
    seen = Observation()
    watched = df.observe(seen, (F.count(F.lit(1)) if measure is None else measure).alias("value"))
    watched.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), seen.get["value"]


@dataclass
class PageGraph:
    """``pages``: ``id, page, neighbours``, ids from 1 by falling number of
    neighbours.  ``links``: distinct ``src, dst`` between different pages."""

    pages: DataFrame
    links: DataFrame
    few_pages: bool

    def look_up(self, rows: DataFrame, values: DataFrame, key: str, found: int | None = None) -> DataFrame:
        """``rows`` with the ``values`` (numbers, at most one row for each page)
        of their page ``key``; rows without any are left out.  ``found`` is the
        number of ``values``, if known: a few are broadcast in any graph."""
        if self.few_pages or (found is not None and found <= BROADCAST_MAX_ROWS):
            return rows.join(F.broadcast(values), key)
        return join_group_values(rows, values, [key])

    def neighbour_pairs(self) -> DataFrame:
        """``a, b``, each pair of neighbours once; ``b`` has at least as many
        neighbours as ``a``."""
        return self.links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()

    def for_all_pages(self, values: DataFrame, *columns: Column) -> DataFrame:
        """One row for each page: ``page`` and ``columns`` over the page's row in
        ``values``, all null where there is none."""
        return self.pages.join(values, "id", "left").select("page", *columns)


def build_page_graph(lines: DataFrame, line_col: str = "line") -> PageGraph:
    """The graph of adjacency text.  Empty tokens name no page, so a line that
    starts with one links nothing, though its other tokens are pages."""
    line = F.col(line_col)
    tokens = lines.select(F.explode(line_tokens(line)).alias("page")).where("page <> ''").distinct()
    links, _ = saved(
        lines.select(line_node(line).alias("source"), F.explode(line_out_links(line)).alias("target"))
        .where("source <> '' and target <> '' and source <> target")
        .distinct(),
        "page-links",
    )
    either_way = links.select(F.least("source", "target").alias("x"), F.greatest("source", "target").alias("y")).distinct()
    counts = either_way.select(F.explode(F.array("x", "y")).alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("neighbours"))
    known = tokens.join(counts, "page", "left").select("page", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"))
    # equally linked pages in an order that has nothing to do with their links
    order = [F.col("neighbours").desc(), F.xxhash64("page"), F.col("page")]
    pages, count = saved(number_rows(known, order, "id"), "pages")
    for name, number in (("source", "src"), ("target", "dst")):
        links = join_group_values(links, pages.select(F.col("page").alias(name), F.col("id").alias(number)), [name]).drop(name)
    links, _ = saved(links, "numbered-links")
    return PageGraph(pages, links, count <= BROADCAST_MAX_ROWS)


def triangles(graph: PageGraph) -> DataFrame:
    """``page, neighbours, triangles, clustering``: pairs of a page's neighbours
    that are neighbours too, and their share of all pairs of its neighbours.

    Each page keeps only the neighbours with more neighbours than itself, which
    are at most the square root of twice all pairs, however linked it is.  A
    triangle shows once, where the lists of two neighbours overlap.
    """
    ahead = graph.neighbour_pairs().groupBy("a").agg(F.collect_list("b").alias("ahead"))
    ahead, _ = saved(ahead, "better-linked-neighbours")
    sides = ahead.select("a", "ahead", F.explode("ahead").alias("b"))
    met = join_group_values(sides, ahead.select(F.col("a").alias("b"), F.col("ahead").alias("beyond")), ["b"])
    closed = met.select("a", "b", F.array_intersect("ahead", "beyond").alias("common")).where(F.size("common") > 0)
    found = F.size("common")
    corners = F.concat(
        F.array(_corner(F.col("a"), found), _corner(F.col("b"), found)),
        F.transform("common", lambda page: _corner(page, F.lit(1))),
    )
    counts = closed.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("n"))
    n, neighbours = F.coalesce("n", F.lit(0)), F.col("neighbours")
    pairs = neighbours.cast("double") * (neighbours - 1) / 2
    return graph.for_all_pages(
        counts, "neighbours", n.alias("triangles"), F.when(neighbours > 1, n / pairs).otherwise(0.0).alias("clustering")
    )


def _corner(page: Column, n: Column) -> Column:
    return F.struct(page.alias("id"), n.cast("bigint").alias("n"))


def core_numbers(graph: PageGraph) -> DataFrame:
    """``page, core``: the largest k for which the page belongs to a set of
    pages with k neighbours each within the set.

    Every page starts at its number of neighbours and takes, round by round, the
    largest h for which h neighbours stand at h or more; that settles at the
    core numbers (Lü et al., "The H-index of a network node and its relation to
    degree and coreness", 2016).  Neighbours are counted by value, so a hub has a
    row for each value and not for each neighbour.  Only pages whose value fell
    tell their neighbours, as changes to these counts, and only who hears of one
    looks at its counts again.  Values above a page's own number of neighbours are
    all the same to it, so most pages hear little of what happens between hubs.
    """
    spark = graph.pages.sparkSession
    pairs, _ = saved(graph.neighbour_pairs(), "neighbour-pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both, _ = saved(join_group_values(both, graph.pages.select(F.col("id").alias("a"), F.col("neighbours").alias("most")), ["a"]), "neighbours")
    folder = new_work_path(spark, "neighbour-counts")
    news = graph.pages.where("neighbours > 0").select(F.col("id").alias("b"), F.lit(None).cast("bigint").alias("was"), F.col("neighbours").alias("core"))
    for turn in count():
        told = join_group_values(both, news, ["b"]).where("was is null or core < most")
        told = told.select("a", F.inline(F.array(_counted("core", 1), _counted("was", -1))))
        changes = told.where("core is not null").groupBy("a", "core").agg(F.sum("n").alias("n")).where("n <> 0")
        changes.write.parquet(f"{folder}/turn={turn}")
        counts = spark.read.schema("a bigint, core bigint, n bigint, turn int").parquet(folder)
        # read alone, so that Spark knows how few they are
        heard = spark.read.schema("a bigint").parquet(f"{folder}/turn={turn}").distinct()
        before = F.sum(F.when(F.col("turn") < turn, F.col("n")).otherwise(0))
        looked = counts.join(heard, "a", "left_semi").groupBy("a", "core").agg(F.sum("n").alias("n"), before.alias("before"))
        # before the first round a page stood at its number of neighbours
        was = _h_index("before") if turn else F.sum("n")
        fell = _from_the_top(looked, "n", "before").groupBy(F.col("a").alias("b")).agg(was.alias("was"), _h_index("n").alias("core"))
        news, moves = saved(fell.where("core < was"), "fallen-cores")
        if not moves:
            break
    last = _from_the_top(counts.groupBy("a", "core").agg(F.sum("n").alias("n")), "n")
    cores = last.groupBy(F.col("a").alias("id")).agg(_h_index("n").alias("core"))
    return graph.for_all_pages(cores, F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def _counted(core: str, n: int) -> Column:
    """``n`` neighbours more at the value ``core``, or at the most that matters."""
    value = F.when(F.col(core).isNotNull(), F.least(core, "most"))
    return F.struct(value.alias("core"), F.lit(n).cast("bigint").alias("n"))


def _from_the_top(counts: DataFrame, *names: str) -> DataFrame:
    """``counts`` of ``a``'s neighbours by value, with ``<name>_up``: how many
    stand at this value or more."""
    down = Window.partitionBy("a").orderBy(F.col("core").desc())
    return counts.select("*", *[F.sum(name).over(down).alias(f"{name}_up") for name in names])


def _h_index(name: str) -> Column:
    return F.max(F.least("core", f"{name}_up"))


def strong_components(graph: PageGraph) -> DataFrame:
    """``page, component, size``: pages that reach one another along links,
    named by the smallest page id among them.

    First goes the component of the most linked page, as a giant one holds most
    links: the pages that can be reached from it and reach it, each of them met
    once in each direction.  No other component has pages both inside and outside
    of what can be reached, or of what reaches it, so only links between pages that
    agree in both are left.

    There every page learns the smallest number among the pages that reach it, and
    among those that it reaches.  Where the two are the same page, it is in that
    page's component.  Two pages of one component agree in both numbers, so links
    between others are dropped, and the rest goes on in the same way.
    """
    met = _met_from(graph, 1)
    both_ways = F.col("after") & F.col("before")
    settled = met.where(both_ways).select("id", F.lit(1).cast("bigint").alias("root"))
    others = graph.pages.select("id").join(met, "id", "left").select("id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("after", "before")])
    others, found = saved(others.where(~both_ways), "pages-outside")
    left = graph.links
    for end in ("src", "dst"):
        left = graph.look_up(left, others.select(F.col("id").alias(end), F.struct("after", "before").alias(f"{end}_met")), end, found)
    left = left.where("src_met = dst_met").select("src", "dst")
    while True:
        left, count = saved(_between_linked_both_ways(graph, left), "links-on-cycles")
        if not count:
            break
        reach = _smallest_reachable(graph, left)
        found = reach.where("above = below").select("id", F.col("above").alias("root"))
        settled = settled.unionByName(found)
        open_pages = reach.where("above <> below")
        for end in ("src", "dst"):
            ends = open_pages.select(F.col("id").alias(end), F.struct("above", "below").alias(f"{end}_seen"))
            left = graph.look_up(left, ends, end)
        left = left.where("src_seen = dst_seen").select("src", "dst")
    rooted, _ = saved(
        graph.pages.join(settled, "id", "left").select("page", F.coalesce("root", "id").alias("root")), "rooted-pages"
    )
    names = rooted.groupBy("root").agg(F.min("page").alias("component"), F.count(F.lit(1)).alias("size"))
    return join_group_values(rooted, names, ["root"]).select("page", "component", "size")


def _met_from(graph: PageGraph, page: int) -> DataFrame:
    """``id, after, before`` for the pages that can be reached from the page with
    the number ``page`` (``after``) or reach it (``before``), itself included."""
    spark = graph.pages.sparkSession
    # one search for both directions: pages have negative numbers on the way back
    steps = graph.links.select(F.col("src").alias("at"), F.col("dst").alias("to")).unionByName(
        graph.links.select((-F.col("dst")).alias("at"), (-F.col("src")).alias("to"))
    )
    folder = new_work_path(spark, "met-pages")
    news = graph.pages.where(F.col("id") == page).select(F.explode(F.array("id", -F.col("id"))).alias("at"))
    for turn in count():
        news, found = saved(news, "met-pages", None, f"{folder}/turn={turn}")
        met = spark.read.schema("at bigint, turn int").parquet(folder).select("at")
        if not found:
            break
        news = graph.look_up(steps, news, "at", found).select(F.col("to").alias("at")).distinct().join(met, "at", "left_anti")
    return met.groupBy(F.abs("at").alias("id")).agg(F.bool_or(F.col("at") > 0).alias("after"), F.bool_or(F.col("at") < 0).alias("before"))


def _between_linked_both_ways(graph: PageGraph, links: DataFrame) -> DataFrame:
    """The links between pages that are linked from somewhere and link on; no
    others lie on a cycle."""
    sources = links.select(F.col("src").alias("dst")).distinct()
    targets = links.select(F.col("dst").alias("src")).distinct()
    return graph.look_up(graph.look_up(links, sources, "dst"), targets, "src").select("src", "dst")


def _smallest_reachable(graph: PageGraph, links: DataFrame) -> DataFrame:
    """``id, above, below`` for the pages of ``links``: the smallest number among
    the pages that reach the page, and among those that it reaches, itself
    included.  Only pages whose numbers moved tell their neighbours."""
    state = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = state.select("id", F.col("id").alias("above"), F.col("id").alias("below"), F.lit(True).alias("moved"))
    none = F.lit(None).cast("bigint")
    while True:
        news = state.where("moved")
        down = graph.look_up(links, news.select(F.col("id").alias("src"), "above"), "src")
        up = graph.look_up(links, news.select(F.col("id").alias("dst"), "below"), "dst")
        heard = (
            state.select("id", "above", "below", F.col("above").alias("was_above"), F.col("below").alias("was_below"))
            .unionByName(down.select(F.col("dst").alias("id"), "above", none.alias("below"), none.alias("was_above"), none.alias("was_below")))
            .unionByName(up.select(F.col("src").alias("id"), none.alias("above"), "below", none.alias("was_above"), none.alias("was_below")))
        )
        best = heard.groupBy("id").agg(*[F.min(c).alias(c) for c in ("above", "below", "was_above", "was_below")])
        moved = (F.col("above") < F.col("was_above")) | (F.col("below") < F.col("was_below"))
        state, moves = saved(best.select("id", "above", "below", moved.alias("moved")), "reachable", F.count_if("moved"))
        if not moves:
            return state


def hubs_and_authorities(graph: PageGraph, rounds: int = 30) -> DataFrame:
    """``page, hub, authority`` after ``rounds`` rounds from hub 1 for every page:
    authority is the sum of hub over the pages that link to it, then hub the sum
    of authority over the pages that it links to.  The squares of each column sum
    to 1; both are 0 everywhere if there is no link, or no round."""
    authority = None
    hub = graph.pages.select(F.col("id").alias("src"), F.lit(1.0).alias("hub"))
    for done in range(1, rounds + 1):
        authority = graph.look_up(graph.links, hub, "src").groupBy("dst").agg(F.sum("hub").alias("authority"))
        if done % ROUNDS_PER_SAVE == 0 or done == rounds:
            authority, largest = saved(authority, "authorities", F.max("authority"))
            authority = authority.select("dst", (F.col("authority") / F.lit(largest or 1.0)).alias("authority"))
        hub = graph.look_up(graph.links, authority, "dst").groupBy("src").agg(F.sum("authority").alias("hub"))
    if authority is None:
        return graph.pages.select("page", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))
    hub, hub_squares = saved(hub, "hubs", F.sum(F.col("hub") * F.col("hub")))
    squares = authority.agg(F.sum(F.col("authority") * F.col("authority"))).first()[0]
    scores = hub.withColumnRenamed("src", "id").join(authority.withColumnRenamed("dst", "id"), "id", "full")
    scaled = [
        F.coalesce(F.col(name) / F.lit((total or 1.0) ** 0.5), F.lit(0.0)).alias(name)
        for name, total in (("hub", hub_squares), ("authority", squares))
    ]
    return graph.for_all_pages(scores, *scaled)


def within_clicks(graph: PageGraph, clicks: int = 3) -> DataFrame:
    """``page, reached``: an estimate of how many pages, itself included, can be
    reached from the page by following at most ``clicks`` links.  Each round
    merges the sketches of the pages that a page links to."""
    itself = graph.pages.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    own, nearest = [
        pairs.groupBy("src").agg(F.hll_sketch_agg("dst", SKETCH_SIZE).alias("reach")) for pairs in (itself, graph.links.unionByName(itself))
    ]
    reach = nearest if clicks else own
    for _ in range(1, clicks):
        reach, _ = saved(reach, "pages-within-clicks")
        reach = _one_click_more(graph, reach, own)
    reached = F.hll_sketch_estimate("reach").cast("double").alias("reached")
    numbers, _ = saved(reach.select(F.col("src").alias("id"), reached), "pages-reached")
    return graph.for_all_pages(numbers, "reached")


def _one_click_more(graph: PageGraph, reach: DataFrame, own: DataFrame) -> DataFrame:
    """``src, reach``: a sketch of just the page merged with those of the pages that it
    links to.  The most linked pages have many links and large sketches, so theirs
    go to every task once and not to each page that links there."""
    beyond = reach.withColumnRenamed("src", "dst")
    to_hub = F.col("dst") <= HUBS
    # none of the other pages has so many links that one task would have most of them
    others = graph.links.where(~to_hub).join(beyond.where(~to_hub), "dst").select("src", "reach")
    merged = own.unionByName(others).groupBy("src").agg(F.hll_union_agg("reach").alias("reach"))
    hubs = graph.links.where(to_hub).repartition("src").join(F.broadcast(beyond.where(to_hub)), "dst")
    hubs = hubs.groupBy("src").agg(F.hll_union_agg("reach").alias("hubs"))
    both = F.when(F.col("hubs").isNull(), F.col("reach")).otherwise(F.hll_union("reach", "hubs"))
    return merged.join(hubs, "src", "left").select("src", both.alias("reach"))
