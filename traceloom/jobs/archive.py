"""Derive new tables and files from an event archive. Each job returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.operators import nets, sketches, traces, xes
from traceloom.operators.relations import build_step_table
from traceloom.scaling.limits import scale_partitions_for
from traceloom.scaling.scratch import materialize, write_table
from traceloom.sources.files import FileFolder
from traceloom.sources.inputs import read_logs


def write_traces(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write one row per trace, with the `seq`, `event_ms` and `activity` of its `events`."""
    traces_df = traces.assemble_traces(
        read_logs(spark, source), attributes=["event_ms"]
    )
    return write_table(traces_df.drop("activities"), target)


def write_variants(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each log's variants with their counts and ranks."""
    return write_table(traces.count_variants(read_logs(spark, source)), target)


def write_sketches(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write mergeable sketches of cases and variants, one row per log and day."""
    return write_table(sketches.build_daily_sketches(read_logs(spark, source)), target)


def write_net_nodes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Mine a Petri net for each log and write its transitions, places and initial marking."""
    logs = read_logs(spark, source)
    return write_table(
        nets.nodes_from_steps(materialize(build_step_table(logs)), logs.keys), target
    )


def write_net_arcs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Mine a Petri net for each log and write its arcs, using the same IDs as the node table."""
    logs = read_logs(spark, source)
    return write_table(
        nets.arcs_from_steps(materialize(build_step_table(logs)), logs.keys), target
    )


def export_xes(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Export each log as one XES file in `folder`, overwriting its file from any previous run.

    Returns one row per trace, with its `file_name` and XML element.
    """
    logs = read_logs(spark, source)
    with scale_partitions_for(logs.events):
        traces_df = materialize(xes.serialize_xes_traces(logs))
    FileFolder(spark, folder).save_pieces(
        xes.build_xes_fragments(traces_df), ["section", "case_id"]
    )
    return traces_df
