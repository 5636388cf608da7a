"""Train and save predictors, score running cases, and cluster cases."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.documents import pnml_document
from traceloom.functions.times import day_start_ms
from traceloom.functions.wire import CASE_KEYED
from traceloom.operators import prediction
from traceloom.operators.alpha import discover_nets
from traceloom.operators.clustering import cluster_cases
from traceloom.operators.logs import EventLogs
from traceloom.operators.windows import to_single_log
from traceloom.scaling.limits import scale_partitions_for
from traceloom.scaling.scratch import materialize, write_table
from traceloom.sources.inputs import read_feed_events, read_logs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionTask:
    """A predictor and the function `read(spark, source)` that loads its input rows.

    `actual` is a SQL expression for the label, null for rows that cannot be used for training.
    `is_running` is a SQL predicate that selects the rows to score.
    """

    predictor: prediction.Predictor
    read: Callable[[SparkSession, str], DataFrame]
    actual: str
    is_running: str


def _read_archive_events(spark: SparkSession, source: str) -> DataFrame:
    return prediction.build_event_contexts(read_logs(spark, source))


def _read_feed_traces(spark: SparkSession, source: str) -> DataFrame:
    return prediction.build_trace_contexts(
        to_single_log(read_feed_events(spark, source, CASE_KEYED))
    )


TASKS = {
    "next-activity": PredictionTask(
        prediction.NEXT_ACTIVITY, _read_archive_events, "next", "next IS NULL"
    ),
    "remaining-time": PredictionTask(
        prediction.REMAINING_TIME,
        _read_archive_events,
        "if(next IS NOT NULL AND remaining_ms >= 0, remaining_ms, null)",
        "next IS NULL",
    ),
    "outcome": PredictionTask(
        prediction.OUTCOME, _read_feed_traces, "if(n_events > 3, outcome, null)", "true"
    ),
}


def train_predictor(
    spark: SparkSession, task: str, source: str, folder: str, cutoff_day: str
) -> DataFrame:
    """Learn `next-activity` or `remaining-time` from an archive, or `outcome` from a case feed.

    Traces that had fully arrived before `cutoff_day` (UTC) train, and the others test. The model is
    saved as `<folder>/model`, and its quality beside the baseline's as `<folder>/quality`. Returns
    the test rows with `actual`, `predicted` and `baseline`.
    """
    task_spec = _get_task(task)
    predictor = task_spec.predictor
    df = task_spec.read(spark, source).withColumn("actual", F.expr(task_spec.actual))
    examples = materialize(df.filter("actual IS NOT NULL"))
    is_train = F.col("last_arrival_ms") < day_start_ms(cutoff_day)
    # Each example is counted once per level.
    with scale_partitions_for(examples, copies=len(predictor.levels)):
        model = write_table(predictor.fit(examples.filter(is_train)), f"{folder}/model")
        scored = materialize(predictor.predict(examples.filter(~is_train), model))
    metrics = write_table(
        _compute_metrics(scored, predictor.is_numeric), f"{folder}/quality"
    )
    logger.info("%s on held-out traces: %s", task, metrics.first().asDict())
    return scored


def score_cases(
    spark: SparkSession, task: str, source: str, folder: str, target: str
) -> DataFrame:
    """Score the current state of each case in `source` with the saved model, writing a new table."""
    task_spec = _get_task(task)
    running_cases = task_spec.read(spark, source).filter(task_spec.is_running)
    scored = task_spec.predictor.predict(
        running_cases, spark.read.parquet(f"{folder}/model")
    )
    id_cols = [name for name in ("log_id", "case_id") if name in scored.columns]
    return write_table(scored.select(*id_cols, "predicted"), target)


def cluster_and_mine(
    spark: SparkSession, source: str, folder: str, n_clusters: int = 8
) -> DataFrame:
    """Cluster the cases of a case-keyed feed and mine one net per cluster.

    Creates the tables `<folder>/cases` and `<folder>/nets`, and returns the cases table.
    """
    feed = to_single_log(read_feed_events(spark, source, CASE_KEYED))
    cases = write_table(cluster_cases(feed.events, n_clusters), f"{folder}/cases")
    events = feed.events.join(cases.select("case_id", "cluster_id"), "case_id")
    nets = discover_nets(EventLogs(events, ["cluster_id"], feed.order))
    write_table(nets.withColumn("pnml", pnml_document()), f"{folder}/nets")
    return cases


def _get_task(name: str) -> PredictionTask:
    if name not in TASKS:
        raise ValueError(f"unknown task {name}; choose from {', '.join(TASKS)}")
    return TASKS[name]


def _compute_metrics(scored: DataFrame, is_numeric: bool) -> DataFrame:
    """Return one row with `n_rows`, the metric name (`measure`), and `model` and `baseline` scores."""
    if is_numeric:
        metric_name = "median absolute error"
        metric_sql = "approx_percentile(abs({} - actual), 0.5)"
    else:
        metric_name = "accuracy"
        metric_sql = "avg(int({} <=> actual))"
    return scored.selectExpr(
        "count(*) AS n_rows",
        f"'{metric_name}' AS measure",
        f"double({metric_sql.format('predicted')}) AS model",
        f"double({metric_sql.format('baseline')}) AS baseline",
    )
