"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank of each distinct ``node`` over distinct ``src`` to ``dst`` edges.

    Scores start at 1. Dangling nodes distribute their score to all nodes, preserving the total.

    Redistributed mass is uniform, like the initial scores. The result is therefore a weighted sum of
    walks, where walk k is a uniform score propagated k steps along the edges. The walks shrink
    quickly in a graph with few cycles, and their weights can be derived from their total mass, so
    the full score table is built once rather than on every iteration.
    """
    out_degrees = edges.groupBy("src").agg(F.count("*").alias("fan_out"))
    edges = materialize(skew_safe_join(edges, out_degrees, "src"))
    walk = nodes.selectExpr("node", "1D AS mass", "0 AS step")
    walks = [walk]
    mass_totals = [float(nodes.count())]
    while len(mass_totals) <= iterations and mass_totals[-1]:
        steps = range(
            len(mass_totals),
            min(len(mass_totals) + _ITERATIONS_PER_CHECKPOINT, iterations + 1),
        )
        pending_walks = []
        for step in steps:
            walk = (
                skew_safe_join(edges, walk.selectExpr("node AS src", "mass"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.expr("sum(mass / fan_out) AS mass"), F.lit(step).alias("step"))
            )
            pending_walks.append(walk)
        metric_exprs = {
            f"step_{step}": F.expr(f"sum(IF(step = {step}, mass, 0))") for step in steps
        }
        checkpoint, metrics = materialize_with_metrics(
            union_all(pending_walks), **metric_exprs
        )
        mass_totals += [metrics[name] or 0.0 for name in metric_exprs]
        walks.append(checkpoint)
        walk = checkpoint.where(F.col("step") == steps[-1])
    mass_totals += [0.0] * (iterations + 1 - len(mass_totals))
    weight = F.lit(_walk_weights(mass_totals, damping))[F.col("step")]
    return (
        union_all(walks)
        .groupBy("node")
        .agg(F.sum(F.col("mass") * weight).alias("score"))
    )


def _walk_weights(mass_totals: list[float], damping: float) -> list[float]:
    weights = [1.0]
    for _ in mass_totals[1:]:
        propagated_mass = damping * sum(
            weight * total for weight, total in zip(weights, mass_totals[1:])
        )
        uniform_weight = 1 - propagated_mass / max(mass_totals[0], 1)
        weights = [uniform_weight, *(damping * weight for weight in weights)]
    return weights
