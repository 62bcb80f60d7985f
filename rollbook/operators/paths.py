"""Path algorithms for a directed graph with ``src`` and ``dst`` edge columns.

Each iteration is materialized to scratch storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.pairs import item_limit, large_groups, many_to_many
from rollbook.operators.skew import get_group_limit, skew_safe_join
from rollbook.sources.scratch import get_materialized_count, materialize_counted

# Cap on path lengths, which double every iteration on a cycle. No real chain approaches this value.
_INFINITE_DISTANCE = 1 << 40


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable ``src``, ``dst`` pair with its shortest-path ``distance`` in hops.

    Uses path doubling: once all distances up to n are known, each new shortest path of up to 2n hops
    is a path of exactly n hops followed by a known path. The number of iterations is therefore
    logarithmic in the longest distance.
    """
    paths, frontier_count = materialize_counted(
        edges.distinct().withColumn("distance", F.lit(1))
    )
    max_distance, spark = 1, edges.sparkSession
    while frontier_count:
        prefixes = paths.where(f"distance = {max_distance}").selectExpr(
            "src", "dst AS via"
        )
        suffixes = paths.selectExpr(
            "src AS via", "dst", f"distance + {max_distance} AS distance"
        )
        fits_in_one_task = frontier_count * get_materialized_count(
            paths
        ) <= get_group_limit(spark) * item_limit(paths)
        hot_nodes = None if fits_in_one_task else large_groups(suffixes, ["via"])
        extended_paths = many_to_many(prefixes, suffixes, ["via"], hot_nodes)
        all_paths = paths.unionByName(extended_paths.drop("via"))
        max_distance *= 2
        paths, frontier_count = materialize_counted(
            all_paths.groupBy("src", "dst").agg(F.min("distance").alias("distance")),
            F.col("distance") == max_distance,
            replacing=paths,
        )
    return paths


def longest_chains(edges: DataFrame) -> DataFrame:
    """Return the longest path length (``depth``) from each ``node`` that has an outgoing edge.

    The depth is null if the node can reach a cycle. Each node tracks its longest path so far (a link
    with a null ``dst``) and open links to unresolved nodes. Each iteration closes links to resolved
    nodes and skips over nodes with a single open link (pointer jumping), so the link count never
    grows and a linear chain halves in length. Links still open at convergence lead into a cycle.
    """
    links = edges.distinct().selectExpr("src", "dst", "1L AS length")
    closed_count = 1
    while closed_count:
        target_state = links.groupBy(F.col("src").alias("via")).agg(
            F.expr("count(dst) AS open_links"),
            F.expr("max(dst) AS next"),
            F.expr("max(length) FILTER (WHERE dst IS NOT NULL) AS next_length"),
            F.expr("max(length) FILTER (WHERE dst IS NULL) AS found"),
        )
        open_links = links.where("dst IS NOT NULL").withColumnRenamed("dst", "via")
        advanced_links = skew_safe_join(
            open_links, target_state, "via", "left"
        ).selectExpr(
            "src",
            "coalesce(open_links, 0) = 0 AS closed",
            f"""stack(2,
                NULL, least(length + coalesce(found, 0), {_INFINITE_DISTANCE}),
                IF(open_links > 1, via, next),
                IF(open_links > 1, length, least(length + coalesce(next_length, 0), {_INFINITE_DISTANCE}))
            ) AS (dst, length)""",
        )
        resolved_links = links.where("dst IS NULL").withColumn("closed", F.lit(False))
        links, closed_count = materialize_counted(
            advanced_links.unionByName(resolved_links)
            .groupBy("src", "dst")
            .agg(F.max("length").alias("length"), F.max("closed").alias("closed")),
            F.col("closed"),
            replacing=links,
        )
    depth = F.expr("IF(count(dst) = 0, CAST(max(length) AS INT), NULL) AS depth")
    return links.groupBy(F.col("src").alias("node")).agg(depth)
