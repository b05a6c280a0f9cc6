"""Recommend product pages using an item-to-item model.

Two pages are linked when a user views them consecutively, which produces one link per view instead
of one per pair in the user's history. The model combines these links with overall popularity.
Scoring identifies pages by their popularity ``rank``, a much more compact key than the URL.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from trailhouse.functions.events import all_not_null
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.pages import filter_page_views
from trailhouse.operators.ranking import top_per_group
from trailhouse.operators.skew import HotKeys, lookup_join
from trailhouse.session import parallelism
from trailhouse.workspace import materialized

_POPULAR_PAGES_PER_BLOCK = 16
_FIRST_DEPTH, _DEEPENING = 64, 16
_LINKS_PER_BUNDLE = 128
_OFFERS_PER_TASK = 1_000_000
_MAX_EXTRA_CANDIDATES = 512
_FLOAT_TOLERANCE = 1e-12
_CANDIDATE_COLUMNS = ("rank", "share", "relatedness")


def recommend_pages(
    facts: DataFrame,
    train_until: datetime,
    count: int = 10,
    product_marker: str = "/p/",
) -> DataFrame:
    """Return the top ``count`` product pages that each user had not viewed before ``train_until``.

    A page's ``score`` is its mean relatedness to the user's viewed pages plus its popularity share.
    The result is the exact top-k over all pages and links.
    """
    views = (
        filter_page_views(facts)
        .filter(all_not_null("user_id") & col("page").contains(product_marker))
        .filter(col("event_time") < train_until)
        .select("user_id", "event_time", "page")
    )
    hot_keys = HotKeys.find(views, ["user_id"])
    seen = materialized(
        apply_per_key(views, ["user_id"], _get_seen_pages, hot_keys), "seen"
    )
    pages = materialized(_rank_by_popularity(seen), "popularity")
    seen = materialized(_replace_page_with_rank(seen, pages, "page", "origin"), "seen")
    links = materialized(
        _build_page_links(
            apply_per_key(views, ["user_id"], _with_adjacent_views, hot_keys), pages
        ),
        "links",
    )

    shortlist_outputs = zip(*_generate_shortlists(seen, links, pages, count))
    lower_bounds, lookup_keys = (
        reduce(DataFrame.union, dfs) for dfs in shortlist_outputs
    )
    remaining_links = lookup_join(lookup_keys, links, ["origin", "rank"]).filter(
        "place > depth"
    )
    candidates = lower_bounds.union(remaining_links.select(*lower_bounds.columns))
    top_candidates = _select_top_candidates(candidates, count)
    return lookup_join(top_candidates, pages, ["rank"]).select(
        "user_id", "position", "page", "score"
    )


def _get_seen_pages(views: DataFrame, windows: KeyWindows) -> DataFrame:
    return windows.with_total(
        views.select("user_id", "page").distinct(), "n_seen", lit(1)
    )


def _with_adjacent_views(views: DataFrame, windows: KeyWindows) -> DataFrame:
    return windows.with_neighbours(views.distinct(), ["event_time", "page"])


def _rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Return each page's ``share`` of distinct user-page pairs and its 1-based ``rank`` by share."""
    pages = seen.groupBy("page").count()
    ranked = KeyWindows().with_running(
        pages, ["count", "page"], "rank", lit(1), descending=True
    )
    return ranked.select("page", "rank", (col("count") / seen.count()).alias("share"))


def _replace_page_with_rank(
    df: DataFrame, pages: DataFrame, page: str, rank: str
) -> DataFrame:
    return lookup_join(df, pages.select("page", "rank").toDF(page, rank), [page]).drop(
        page
    )


def _build_page_links(linked_views: DataFrame, pages: DataFrame) -> DataFrame:
    """Link each ``origin`` to its related pages, with ``relatedness`` summing to 1 per origin.

    ``place`` ranks an origin's links by descending relatedness. Place 0 is a self-link whose null
    relatedness marks the page as already seen.
    """
    transitions = linked_views.withColumn(
        "neighbour", explode(array("previous.page", "next.page"))
    )
    counts = (
        transitions.filter("page != neighbour").groupBy("page", "neighbour").count()
    )
    counts = lookup_join(
        _replace_page_with_rank(counts, pages, "neighbour", "origin"), pages, ["page"]
    )

    def rank_links(df: DataFrame, windows: KeyWindows) -> DataFrame:
        with_totals = windows.with_total(df, "total", col("count"))
        return windows.with_running(
            with_totals, ["count", "rank"], "place", lit(1), descending=True
        )

    ranked = apply_per_key(
        materialized(counts.drop("page"), "moves"), ["origin"], rank_links
    )
    links = ranked.selectExpr(
        "origin", "rank", "share", "place", "count / total AS relatedness"
    )
    return links.union(pages.selectExpr("rank", "rank", "share", "0", "NULL"))


def _generate_shortlists(
    seen: DataFrame, links: DataFrame, pages: DataFrame, count: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each iteration's shortlisted candidates and the lookup keys for their unread links.

    Popular pages link to almost every other page, so following all links would approach a cross
    join of users and pages. Instead, links are read to a limited depth, giving a lower bound on each
    score. Each origin's strongest unread link gives an upper bound, which prunes pages that cannot
    reach the top ``count``. A user is resolved once fewer extra candidates remain than the depth,
    since looking up their links then costs no more than the scan did. Other users continue at a
    greater depth.
    """
    block_id = floor((col("rank") - 1) / _POPULAR_PAGES_PER_BLOCK).alias("block")
    popular_bundles = _bundle_candidates(
        pages.withColumn("relatedness", lit(0.0)), block_id
    )
    bundle_id = floor(col("place") / _LINKS_PER_BUNDLE).alias("part")
    depth = _FIRST_DEPTH
    while True:
        length = count + min(depth, _MAX_EXTRA_CANDIDATES)
        last_block = floor((col("n_seen") + length - 1) / _POPULAR_PAGES_PER_BLOCK)
        users = seen.select("user_id", "n_seen").distinct()
        user_blocks = users.withColumn("block", explode(sequence(lit(0), last_block)))
        link_bundles = _bundle_candidates(
            links.filter(col("place") <= depth), "origin", bundle_id
        )
        bundles = lookup_join(seen, link_bundles, ["origin"]).unionByName(
            lookup_join(user_blocks, popular_bundles, ["block"]),
            allowMissingColumns=True,
        )
        next_links = lookup_join(
            seen, links.filter(col("place") == depth + 1), ["origin"]
        )
        unread_bounds = next_links.groupBy("user_id").agg(
            expr("sum(relatedness / n_seen) AS unread")
        )
        candidate_dfs = _offers(bundles, seen.count(), depth)
        shortlists = [
            _shortlist_candidates(df, unread_bounds, count, length)
            for df in candidate_dfs
        ]
        shortlists = materialized(reduce(DataFrame.union, shortlists), "shortlists")

        resolved = shortlists.filter("NOT is_open")
        candidate_ranks = resolved.select("user_id", "shortlist.rank")
        lookup_keys = lookup_join(
            next_links.select(*seen.columns), candidate_ranks, ["user_id"]
        )
        yield (
            resolved.select("user_id", "n_seen", inline("shortlist")),
            lookup_keys.withColumn("rank", explode("rank")).withColumn(
                "depth", lit(depth)
            ),
        )
        if shortlists.filter("is_open").isEmpty():
            return
        seen = lookup_join(seen, shortlists.filter("is_open"), ["user_id"], "left_semi")
        seen = materialized(seen, "seen")
        depth *= _DEEPENING


def _bundle_candidates(candidates: DataFrame, *keys: Column | str) -> DataFrame:
    """Pack candidates into one row per key, with one array per column to minimize shuffle size."""
    bundles = candidates.groupBy(*keys).agg(
        collect_list(struct(*_CANDIDATE_COLUMNS)).alias("offers")
    )
    return bundles.withColumns(
        {name: col("offers")[name] for name in _CANDIDATE_COLUMNS}
    ).drop("offers")


def _offers(bundles: DataFrame, n_pairs: int, depth: int) -> list[DataFrame]:
    """Explode bundles into candidate rows, separately for users with short and long histories.

    Short histories are repartitioned by user first, so their candidates are aggregated and ranked
    without another shuffle. Long histories stay distributed across tasks to avoid skew.
    """
    bundles = bundles.select("user_id", "n_seen", *_CANDIDATE_COLUMNS)
    has_long_history = col("n_seen") * depth > _OFFERS_PER_TASK
    min_partitions = n_pairs * min(depth, _MAX_EXTRA_CANDIDATES) // _OFFERS_PER_TASK
    n_partitions = max(min_partitions, parallelism(bundles.sparkSession))
    splits = bundles.filter(~has_long_history).repartition(
        n_partitions, "user_id"
    ), bundles.filter(has_long_history)
    return [
        df.select("user_id", "n_seen", inline(arrays_zip(*_CANDIDATE_COLUMNS)))
        for df in splits
    ]


def _shortlist_candidates(
    candidates: DataFrame, unread_bounds: DataFrame, count: int, length: int
) -> DataFrame:
    """Build each user's ``shortlist``: the current top ``count`` pages and any that could overtake them.

    If even the page at position ``length`` could, ``is_open`` is true and the shortlist is null.
    """

    def score_at(position: int) -> Column:
        return F.max(when(col("position") == position, col("score")))

    top_by_user = _select_top_candidates(candidates, length).groupBy(
        "user_id", "n_seen"
    )
    candidate_lists = top_by_user.agg(
        collect_list(struct(*_CANDIDATE_COLUMNS)).alias("best"),
        coalesce(score_at(count), lit(0)).alias("to_beat"),
        score_at(length).alias("last"),
    )
    min_score = col("to_beat") - coalesce("unread", lit(0)) - _FLOAT_TOLERANCE
    is_unresolved = (all_not_null("unread") & (col("last") >= min_score)).eqNullSafe(
        True
    )
    shortlist = F.filter("best", lambda x: _score(x.relatedness, x.share) >= min_score)
    result_cols = is_unresolved.alias("is_open"), when(~is_unresolved, shortlist).alias(
        "shortlist"
    )
    return candidate_lists.join(unread_bounds, "user_id", "left").select(
        "user_id", "n_seen", *result_cols
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    total_relatedness = F.sum("relatedness").alias("relatedness")
    scored = (
        candidates.groupBy("user_id", "n_seen", "rank", "share")
        .agg(bool_or(isnull("relatedness")).alias("seen"), total_relatedness)
        .filter("NOT seen")
        .withColumn("score", _score(col("relatedness"), col("share")))
    )
    return top_per_group(scored, ["user_id"], [desc("score"), "rank"], count)


def _score(relatedness: Column, share: Column) -> Column:
    return relatedness / col("n_seen") + share
