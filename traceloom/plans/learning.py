"""Machine learning queries: prediction, anomaly scoring, clustering, similarity and drift."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.jobs.learning import cluster_and_mine, train_predictor
from traceloom.operators import alpha, drift, markov, nets, similarity
from traceloom.plans.dataset import Dataset, table_path
from traceloom.scaling.limits import scale_partitions_for
from traceloom.scaling.scratch import new_scratch_path

# Traces that had fully arrived before this day form the training set; the rest form the test set.
CUTOFF_DAY = "2024-04-01"


def next_activity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next activity for each event of the held-out cases."""
    source = table_path(data_dir, "process_events")
    model_dir = new_scratch_path(spark, "predictor")
    predictions = train_predictor(spark, "next-activity", source, model_dir, CUTOFF_DAY)
    return predictions.select("log_id", "case_id", "pos", "actual", "predicted")


def remaining_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual remaining time for each event of the held-out cases."""
    source = table_path(data_dir, "process_events")
    model_dir = new_scratch_path(spark, "predictor")
    predictions = train_predictor(
        spark, "remaining-time", source, model_dir, CUTOFF_DAY
    )
    predicted_expr = "coalesce(double(predicted), 0D) AS predicted_ms"
    return predictions.selectExpr(
        "log_id", "case_id", "pos", "actual AS actual_ms", predicted_expr
    )


def case_outcome_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final activity of each held-out case in the feed from its first three."""
    source = table_path(data_dir, "case_records")
    model_dir = new_scratch_path(spark, "predictor")
    predictions = train_predictor(spark, "outcome", source, model_dir, CUTOFF_DAY)
    return predictions.select("case_id", "actual", "predicted")


def trace_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the case-keyed feed's cases and write a net per cluster; return one row per case."""
    source = table_path(data_dir, "case_records")
    return cluster_and_mine(
        spark, source, new_scratch_path(spark, "clusters"), n_clusters=8
    )


def unusual_trace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trace by its surprisal under its log's Markov transition probabilities."""
    return markov.compute_trace_surprisal(Dataset(spark, data_dir).archive())


def expected_remaining_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of remaining steps after each activity, per log."""
    return markov.expected_remaining_steps(Dataset(spark, data_dir).archive())


def similar_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of logs whose directly-follows pairs have at least 70% Jaccard similarity."""
    return similarity.similar_logs(Dataset(spark, data_dir).archive(), percent=70)


def process_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logs into connected components, linked by at least 50% directly-follows similarity."""
    return similarity.process_families(Dataset(spark, data_dir).archive(), percent=50)


def drift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which each log's process drifted, with the most indicative step."""
    return drift.drift_points(Dataset(spark, data_dir).archive())


def stable_period_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover one net per log and stable period between drift points."""
    logs = Dataset(spark, data_dir).archive()
    period_logs = drift.split_by_stable_period(logs, drift.drift_points(logs))
    with scale_partitions_for(period_logs.events):
        period_nets = alpha.discover_nets(period_logs)
    return period_nets.select(
        "log_id", "period_no", "n_events", *nets.net_list_columns()
    )
