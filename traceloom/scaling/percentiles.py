"""Exact percentiles per group, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.scaling.ordering import GroupSum, RunningSum, annotate
from traceloom.scaling.scratch import materialize


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return `n`, `mean`, `max` and `percentiles` of `value_col` per group, plus totals of `sums`.

    Percentiles use the nearest-rank method: percentile P of n values is at ascending rank
    ceil(P * n / 100). Values are counted first, so only distinct values are sorted. `value_col`
    must not contain nulls.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_n"), *sum_exprs)
    )
    ranked = annotate(
        histogram, keys, [value_col], _rank=RunningSum("_n"), _total=GroupSum("_n")
    )
    percentile_exprs = [
        F.expr(f"min(if(_rank * 100 >= _total * {percent}, {value_col}, null))").alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.expr(f"sum(double({value_col}) * _n) / sum(_n)").alias("mean"),
        F.max(value_col).alias("max"),
        *percentile_exprs,
        *sum_exprs,
    )
