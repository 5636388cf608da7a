"""Queries that profile the archived logs: traces, activity relations and timing."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.jobs import archive
from traceloom.operators import per_log, relations, sketches, structure, timing, traces
from traceloom.plans.dataset import Dataset, table_path
from traceloom.scaling.scratch import new_scratch_path, materialize


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trace table with each event's seq, time and activity; return one row per trace."""
    source = table_path(data_dir, "process_events")
    return archive.write_traces(
        spark, source, new_scratch_path(spark, "traces")
    ).selectExpr(
        "log_id",
        "case_id",
        "n_events",
        "events.activity AS activities",
        "array_min(events.seq) AS first_seq",
        "array_max(events.seq) AS last_seq",
    )


def assemble_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log with its size and XES header fields."""
    return traces.summarize_logs(Dataset(spark, data_dir).archive())


def xes_event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its XES attributes and its position in the trace."""
    return traces.to_xes_attributes(Dataset(spark, data_dir).archive())


def export_xes_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each log as one XES file; return one row per trace written."""
    source = table_path(data_dir, "process_events")
    return archive.export_xes(spark, source, new_scratch_path(spark, "xes"))


def interleave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cases of each log into a single feed ordered by event time."""
    return traces.interleave_events(Dataset(spark, data_dir).archive())


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each log's trace variants, ranked by case count."""
    source = table_path(data_dir, "process_events")
    return archive.write_variants(spark, source, new_scratch_path(spark, "variants"))


def sample_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible random sample of 20 whole cases from each log."""
    return traces.sample_traces(Dataset(spark, data_dir).archive(), per_log=20)


def per_log_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom per-log analysis that computes variant entropy and peak concurrent cases."""
    return per_log.compute_entropy_and_concurrency(Dataset(spark, data_dir).archive())


def approx_log_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per log and day, then estimate each log's distinct cases and variants."""
    source = table_path(data_dir, "process_events")
    target = new_scratch_path(spark, "sketches")
    return sketches.estimate_log_sizes(archive.write_sketches(spark, source, target))


def log_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each activity occurs, starts a trace and ends a trace, per log."""
    return relations.count_activities(Dataset(spark, data_dir).archive())


def directly_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and distinct cases of each directly-follows pair."""
    return relations.count_directly_follows(Dataset(spark, data_dir).archive())


def causal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly-follows pairs that occur in one direction only."""
    logs = Dataset(spark, data_dir).archive()
    follows = materialize(
        relations.get_follows_pairs(relations.build_step_table(logs), logs.keys)
    )
    return relations.get_causal_pairs(follows, logs.keys)


def footprint_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ordered activity pair in a log as causal, reverse, parallel or unrelated."""
    return relations.build_footprint_matrix(Dataset(spark, data_dir).archive())


def eventually_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases in which one activity is followed by another at any distance."""
    return relations.eventually_follows(Dataset(spark, data_dir).archive())


def short_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loops of length one and two, which the Alpha algorithm cannot discover."""
    return relations.find_short_loops(Dataset(spark, data_dir).archive())


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many cases each log needs to cover all of its directly-follows pairs."""
    return relations.measure_completeness(Dataset(spark, data_dir).archive())


def activity_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable pair of activities with its shortest path length."""
    return structure.compute_reachability(Dataset(spark, data_dir).archive())


def loop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each log's rework loops (strongly connected components) and count repeated events."""
    return structure.find_loop_groups(Dataset(spark, data_dir).archive())


def out_of_order_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cases whose events arrived out of event-time order."""
    return timing.find_out_of_order_cases(Dataset(spark, data_dir).archive())


def case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case duration statistics per log and end activity."""
    return timing.compute_case_durations(Dataset(spark, data_dir).archive())


def bottleneck_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each log's directly-follows pairs by median waiting time."""
    return timing.rank_bottlenecks(Dataset(spark, data_dir).archive())


def approx_waiting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the waiting time before each activity, across all logs."""
    return timing.estimate_wait_percentiles(Dataset(spark, data_dir).archive())
