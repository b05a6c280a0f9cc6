"""Exact page co-occurrence counts within sessions.

With a self-join on session, a crawler's session would generate a quadratic number of pairs in a
single task. Two techniques avoid this skew while keeping the counts exact:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if two pages share ``m`` sessions, at least
  one is not among the ``m - 1`` longest sessions of either page. Each page's longest sessions are
  therefore excluded from candidate generation and only checked against the resulting candidates.
* Tiling: the remaining pages of a session are paired in bounded-size tiles spread across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from trailhouse.functions.events import all_not_null
from trailhouse.operators.ordered import KeyWindows, apply_per_key
from trailhouse.operators.pages import filter_page_views
from trailhouse.operators.ranking import top_per_group
from trailhouse.operators.skew import lookup_join
from trailhouse.session import parallelism
from trailhouse.workspace import materialized

_PAIR_COLUMNS = ["number_a", "number_b"]


def page_affinities(
    facts: DataFrame, min_sessions: int = 3, tile_size: int = 64
) -> DataFrame:
    """Return page pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    views = (
        filter_page_views(facts)
        .filter(all_not_null("session_id"))
        .select("session_id", "page")
    )
    unique_views = materialized(
        apply_per_key(views, ["session_id"], _with_session_length), "seen"
    )
    is_long_session = col("length") > tile_size
    pages = materialized(
        unique_views.groupBy("page")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_sessions)
        .join(
            _longest_sessions(unique_views.filter(is_long_session), min_sessions - 1),
            "page",
            "left",
        )
        .withColumn("number", monotonically_increasing_id()),
        "pages",
    )
    session_pages = lookup_join(unique_views.filter("length > 1"), pages, ["page"])
    prefix_rows = session_pages.filter(
        "aside IS NULL OR NOT array_contains(aside, session_id)"
    )
    pairs = _count_pairs_by_tile(prefix_rows, tile_size)
    pairs = _join_page_column(pairs, pages.filter(all_not_null("aside")), "aside")
    # Most pairs can be pruned: they would miss the threshold even if all excluded sessions matched.
    excluded = array_union(coalesce("aside_a", array()), coalesce("aside_b", array()))
    pairs = pairs.withColumn("sessions", excluded).drop("aside_b")
    pairs = materialized(
        pairs.filter(col("n_both") + size("sessions") >= min_sessions), "pairs"
    )

    matches = _match_excluded_sessions(pairs, session_pages.filter(is_long_session))
    frequent_pairs = (
        pairs.unionByName(matches, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n_both").alias("n_both"))
        .filter(col("n_both") >= min_sessions)
    )
    session_count = unique_views.select("session_id").distinct().count()
    return (
        _join_page_column(
            frequent_pairs, pages.withColumn("it", struct("page", "n")), "it"
        )
        .selectExpr("least(it_a, it_b) AS a", "greatest(it_a, it_b) AS b", "n_both")
        .selectExpr(
            "a.page AS page_a", "b.page AS page_b", "n_both", "a.n AS n_a", "b.n AS n_b"
        )
        .withColumn("lift", col("n_both") / col("n_a") / col("n_b") * session_count)
    )


def _join_page_column(pairs: DataFrame, pages: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``pages`` to both sides of each pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        lookup = pages.select("number", column).toDF(
            f"number_{side}", f"{column}_{side}"
        )
        pairs = lookup_join(pairs, lookup, [f"number_{side}"], "left")
    return pairs


def _with_session_length(views: DataFrame, windows: KeyWindows) -> DataFrame:
    return windows.with_total(views.distinct(), "length", lit(1))


def _longest_sessions(unique_views: DataFrame, limit: int) -> DataFrame:
    """Collect up to ``limit`` of each page's longest sessions into the ``aside`` column."""
    longest = top_per_group(
        unique_views, ["page"], [desc("length"), "session_id"], limit
    )
    return longest.groupBy("page").agg(collect_list("session_id").alias("aside"))


def _count_pairs_by_tile(session_pages: DataFrame, tile_size: int) -> DataFrame:
    """Count page pairs by hashing each session's pages into bands, with one tile per band pair."""
    n_bands = ceil(col("length") / tile_size)
    tile_assignments = session_pages.select(
        "session_id",
        "number",
        pmod(xxhash64("number"), n_bands).alias("band"),
        explode(sequence(lit(0), n_bands - 1)).alias("other"),
    ).withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
    # Set the partition count explicitly because tiles are small but explode into many rows.
    tiles = (
        tile_assignments.repartition(
            parallelism(session_pages.sparkSession), "session_id", "low", "high"
        )
        .groupBy("session_id", "low", "high")
        .agg(
            expr("collect_list(number) FILTER (WHERE band = low) AS low_pages"),
            expr("collect_list(number) FILTER (WHERE band = high) AS high_pages"),
        )
    )
    return (
        tiles.withColumn("one", explode("low_pages"))
        .withColumn("another", explode("high_pages"))
        .filter("low < high OR one < another")
        .selectExpr(
            "least(one, another) AS number_a", "greatest(one, another) AS number_b"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("n_both"))
    )


def _match_excluded_sessions(pairs: DataFrame, session_pages: DataFrame) -> DataFrame:
    """Return one row per pair and session that was excluded for one page and contains the other."""
    other_page = expr("if(array_contains(aside_a, session_id), number_b, number_a)")
    candidates = pairs.withColumn("session_id", explode("sessions"))
    candidates = candidates.select(
        *_PAIR_COLUMNS, "session_id", other_page.alias("number")
    )
    matches = lookup_join(
        candidates, session_pages, ["session_id", "number"], "left_semi"
    )
    return matches.withColumn("n_both", lit(1))
