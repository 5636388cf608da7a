"""Frequency-weighted dependency graphs that are robust to infrequent noise.

The measures are those of the Heuristics Miner (Weijters, van der Aalst and de Medeiros, 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.scaling.ordering import Lead, Lag
from traceloom.scaling.scratch import materialize


def compute_dependencies(logs: EventLogs) -> DataFrame:
    """Compute `n_steps`, `n_returns` and `dependency` per log and directly-follows pair.

    The dependency is (forward - reverse) / (forward + reverse + 1), using the step counts in each
    direction. `n_returns` counts the length-two loops (src, dst, src) and (dst, src, dst).
    """
    annotated = logs.annotate(src=Lag("activity"), next=Lead("activity"))
    # Count both directions in one row to avoid a self-join.
    undirected_pairs = (
        annotated.filter("src IS NOT NULL")
        .groupBy(
            *logs.keys,
            F.expr("least(src, activity) a"),
            F.expr("greatest(src, activity) b"),
        )
        .agg(
            F.expr("count_if(src <= activity) AS ab"),
            F.expr("count_if(src > activity) AS ba"),
            F.expr("count_if(src = next) AS n_returns"),
        )
    )
    unpivot_expr = "stack(2, a, b, ab, ba, b, a, ba, ab) AS (src, dst, n_steps, n_back)"
    pairs = undirected_pairs.selectExpr(*logs.keys, unpivot_expr, "n_returns").filter(
        "n_steps > 0"
    )
    dependency = F.expr("(n_steps - n_back) / (n_steps + n_back + 1)")
    return pairs.withColumn("dependency", dependency).drop("n_back")


def build_dependency_graph(logs: EventLogs, threshold_percent: int = 90) -> DataFrame:
    """Return the edges of each log's dependency graph, with the first matching `reason`.

    strong      the dependency is at least `threshold_percent`
    short_loop  the length-two loop measure n / (n + 1) is at least `threshold_percent`
    best        the dependency is positive and is the highest among the edges leaving `src` or
                among those entering `dst`, excluding self-loops
    """
    pairs = with_best = materialize(compute_dependencies(logs))
    candidates = pairs.filter("src <> dst AND dependency > 0")
    for endpoint in "src", "dst":
        best = candidates.groupBy(*logs.keys, endpoint).agg(
            F.max("dependency").alias(f"best_of_{endpoint}")
        )
        with_best = with_best.join(
            best.hint("rebalance"), [*logs.keys, endpoint], "left"
        )
    reason = f"""CASE WHEN dependency >= {threshold_percent} / 100 THEN 'strong'
                      WHEN src = dst THEN null
                      WHEN n_returns / (n_returns + 1) >= {threshold_percent} / 100 THEN 'short_loop'
                      WHEN dependency IN (best_of_src, best_of_dst) THEN 'best' END AS reason"""
    with_reason = with_best.selectExpr(
        *logs.keys, "src", "dst", "n_steps", "dependency", reason
    )
    return with_reason.filter("reason IS NOT NULL")
