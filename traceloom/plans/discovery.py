"""Queries that discover Petri nets from stored data, export them and compare them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.text import leading_word
from traceloom.functions.times import window_label
from traceloom.jobs import archive, daily, incremental, publish
from traceloom.operators import (
    alpha,
    heuristics,
    mining,
    nets,
    structure,
    traces,
    trees,
    windows,
)
from traceloom.operators.logs import EventLogs
from traceloom.plans.dataset import Dataset, create_output_paths, table_path
from traceloom.scaling.limits import scale_partitions_for
from traceloom.scaling.scratch import new_scratch_path, materialize
from traceloom.sources.inputs import read_variant_texts


def daily_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover one net per UTC day from the case-keyed feed and publish it as PNML and an image."""
    output_paths = create_output_paths(
        spark, "daily", "model_target", "image_target", "folder", "quarantine"
    )
    mined_nets = daily.daily_discovery(
        spark, table_path(data_dir, "case_records"), **output_paths
    )
    return mined_nets.select("day", "n_events", *nets.net_list_columns(), "pnml")


def render_net_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's net as an 800x800 PNG with a legend and publish it keyed by day."""
    source = table_path(data_dir, "case_records")
    target = new_scratch_path(spark, "pictures")
    return daily.daily_pictures(spark, source, target)


def daily_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places added to or removed from the daily net from one day to the next."""
    return nets.diff_daily_places(
        windows.split_by_day(Dataset(spark, data_dir).case_events())
    )


def late_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily nets affected by late-arriving records and report the changes."""
    source = table_path(data_dir, "case_records")
    return daily.refresh_late_days(spark, source, new_scratch_path(spark, "daily-nets"))


def tumbling_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one net per key and 10-second tumbling window from the stored log-keyed feed."""
    mined_nets = alpha.discover_nets(
        windows.split_by_tumbling_window(Dataset(spark, data_dir).log_events())
    )
    return mined_nets.select(
        F.col("log_id").alias("msg_key"),
        "start_ms",
        "n_events",
        *nets.net_list_columns()
    )


def hopping_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one net per key and hopping window from the stored log-keyed feed."""
    dataset = Dataset(spark, data_dir)
    with scale_partitions_for(
        dataset.records("log_records"), copies=windows.WINDOW_MS / windows.ADVANCE_MS
    ):
        steps = materialize(windows.build_hopping_step_table(dataset.log_events()))
        mined_nets = alpha.nets_from_steps(steps, windows.WINDOW_KEYS)
    model_key = window_label(F.col("log_id"), F.col("start_ms"), windows.WINDOW_MS)
    return mined_nets.select(
        model_key.alias("model_key"), "n_events", *nets.net_list_columns()
    )


def discover_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the full net of each archived log, returning one row per log."""
    mined_nets = alpha.discover_nets(Dataset(spark, data_dir).archive())
    return mined_nets.select("log_id", "n_events", *nets.net_list_columns())


def maximal_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the places of each archived log's net."""
    return alpha.discover_places(Dataset(spark, data_dir).archive())


def candidate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all candidate places (pairs of activity sets) and flag the maximal ones."""
    return alpha.enumerate_candidate_places(
        maximal_places(spark, data_dir).drop("name"), ["log_id"]
    )


def net_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transitions, places and initial marking of each log's net to a table."""
    source = table_path(data_dir, "process_events")
    return archive.write_net_nodes(spark, source, new_scratch_path(spark, "nodes"))


def net_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the arcs of each log's net to a table, referencing the IDs in the node table."""
    source = table_path(data_dir, "process_events")
    return archive.write_net_arcs(spark, source, new_scratch_path(spark, "arcs"))


def export_pnml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archived log's net as a PNML document."""
    source = table_path(data_dir, "process_events")
    return publish.export_pnml(spark, source, new_scratch_path(spark, "models"))


def export_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archived log's net as a DOT graph."""
    source = table_path(data_dir, "process_events")
    return publish.export_dot(spark, source, new_scratch_path(spark, "graphs"))


def discovery_by_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover nets over activity classes, merging activity names that share a leading word."""
    logs = Dataset(spark, data_dir).archive()
    raw_activity_counts = traces.count_distinct_activities(logs).toDF(
        "log_id", "n_raw_activities"
    )
    mined_nets = nets.join_net_attributes(
        alpha.discover_nets(logs, classifier=leading_word),
        raw_activity_counts,
        logs.keys,
    )
    return mined_nets.select("log_id", "n_raw_activities", *nets.net_list_columns())


def event_time_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover nets from deduplicated traces ordered by event time instead of arrival order."""
    mined_nets = alpha.discover_nets(
        traces.order_by_event_time(Dataset(spark, data_dir).archive())
    )
    return mined_nets.select("log_id", "n_events", *nets.net_list_columns())


def frequent_variant_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover nets from the most frequent variants that cover 80% of each log's cases."""
    mined_nets = mining.discover_from_frequent_variants(
        Dataset(spark, data_dir).archive(), percent=80
    )
    return mined_nets.select("log_id", "n_kept_cases", *nets.net_list_columns())


def variant_files_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover one net per variant file without expanding its variants into cases."""
    files = read_variant_texts(spark, table_path(data_dir, "variant_files"))
    mined_nets = mining.discover_from_variant_files(files)
    return mined_nets.select("file_name", "n_cases", *nets.net_list_columns())


def user_journey_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover places from the user journeys in `events`, per day and group of ten users."""
    # Read `ts` as timestamp_ntz so that its date does not depend on the session time zone.
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    clicks = spark.read.schema(schema).parquet(table_path(data_dir, "events"))
    journeys = EventLogs.from_table(
        clicks.selectExpr(
            "*", "user_id div 10 AS user_group", "string(date(ts)) AS day"
        ),
        log=["user_group", "day"],
        case="user_id",
        activity="event_type",
        order=["event_id", "ts"],
    )
    return alpha.discover_places(journeys)


def incremental_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive in weekly batches and return each log's net after every week with new events."""
    source = table_path(data_dir, "process_events")
    versions = incremental.weekly_discovery(
        spark, source, new_scratch_path(spark, "weekly")
    )
    return versions.select("log_id", "week_start", "n_events", *nets.net_list_columns())


def identical_net_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archived logs that produce identical nets."""
    return nets.group_identical_nets(
        alpha.discover_nets(Dataset(spark, data_dir).archive())
    )


def workflow_net_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every activity in each log's net lies on a path from Start to End."""
    return structure.check_workflow_nets(Dataset(spark, data_dir).archive())


def heuristic_dependency_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each log's dependency graph from directly-follows pairs weighted by frequency."""
    return heuristics.build_dependency_graph(Dataset(spark, data_dir).archive())


def process_tree_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover a block-structured process tree for each log that fits all of its cases."""
    return trees.discover_trees(Dataset(spark, data_dir).archive())
