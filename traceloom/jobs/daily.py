"""Batch jobs that discover one Petri net per calendar day from stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.documents import dot_graph, pnml_document
from traceloom.functions.wire import CASE_KEYED
from traceloom.jobs.fan_out import run_concurrent_writes
from traceloom.jobs.publish import publish_latest
from traceloom.jobs.screening import validate_records
from traceloom.operators.alpha import discover_nets, nets_from_steps
from traceloom.operators.logs import EventLogs
from traceloom.operators.nets import join_net_attributes
from traceloom.operators.pictures import draw_nets
from traceloom.operators.records import to_records
from traceloom.operators.relations import build_step_table
from traceloom.operators.windows import DAY_GRACE_MS, split_by_day, day_deadline
from traceloom.scaling.scratch import materialize
from traceloom.sources.files import FileFolder
from traceloom.sources.inputs import read_feed_events
from traceloom.sources.tables import KeyedTable
from traceloom.sources.topics import open_topic


def daily_discovery(
    spark: SparkSession,
    source: str,
    model_target: str,
    image_target: str,
    folder: str,
    quarantine: str,
    time_zone: str = "UTC",
    drawing: str = "dot",
    strict: bool = False,
) -> DataFrame:
    """Mine one net per day from a case-keyed feed and publish it as PNML and as a diagram.

    `drawing` selects a `dot` graph or a `png` image. Both documents are published to their target
    topics keyed by day, and saved to `folder` as files named after the day. Reruns replace the
    outputs of changed days without creating duplicates. Returns the nets.
    """
    model_topic = open_topic(spark, model_target)
    image_topic = open_topic(spark, image_target, binary=drawing == "png")
    events_df = validate_records(
        open_topic(spark, source).read(), CASE_KEYED, quarantine, strict
    )
    nets = materialize(mine_and_render(split_by_day(events_df, time_zone), drawing))
    run_concurrent_writes(
        spark,
        lambda: model_topic.publish_changes(to_records(nets, "day", "pnml")),
        lambda: image_topic.publish_changes(to_records(nets, "day", drawing)),
        lambda: save_documents(nets, drawing, folder),
    )
    return nets


def daily_pictures(
    spark: SparkSession,
    source: str,
    target: str,
    time_zone: str = "UTC",
    size: int = 800,
) -> DataFrame:
    """Render each day's net from a case-keyed feed as a PNG and publish it keyed by day."""
    logs = split_by_day(read_feed_events(spark, source, CASE_KEYED), time_zone)
    images_df = draw_nets(materialize(build_step_table(logs)), logs.keys, size)
    return publish_latest(images_df, "day", "png", target)


def refresh_late_days(
    spark: SparkSession, source: str, nets: str, grace_ms: int = DAY_GRACE_MS
) -> DataFrame:
    """Upsert daily nets into the `nets` table, recomputing days with late-arriving records.

    Returns one row per recomputed day, with the places that its late records added and removed.
    """
    logs = split_by_day(read_feed_events(spark, source, CASE_KEYED))
    events_df = logs.events.withColumn(
        "is_late", F.col("arrival_ms") >= day_deadline(grace_ms)
    )
    late_days_df = materialize(events_df.filter("is_late").select("day").distinct())
    on_time_df = events_df.filter("NOT is_late").withColumn("is_repaired", F.lit(False))
    reprocess_df = events_df.join(late_days_df, "day", "left_semi").withColumn(
        "is_repaired", F.lit(True)
    )
    versioned_logs = EventLogs(
        on_time_df.unionByName(reprocess_df), ["day", "is_repaired"], logs.order
    )
    mined_df = materialize(discover_nets(versioned_logs))
    on_time_nets_df = mined_df.filter("NOT is_repaired")
    repaired_nets_df = mined_df.filter("is_repaired")

    table = KeyedTable(spark, nets, ["day"])
    existing_df = table.read()
    if existing_df is None:
        table.upsert_changed(on_time_nets_df)
    else:
        # Don't overwrite a day repaired by an earlier run with its on-time net.
        table.upsert_changed(
            on_time_nets_df.join(existing_df.filter("is_repaired"), "day", "left_anti")
        )
    table.upsert_changed(repaired_nets_df)

    baseline_df = on_time_nets_df.selectExpr(
        "day", "n_events AS n_early", "places AS early_places"
    )
    early_places_sql = "coalesce(early_places, array())"
    return repaired_nets_df.join(baseline_df, "day", "left").selectExpr(
        "day",
        "coalesce(n_early, 0) AS n_on_time",
        "n_events - n_on_time AS n_late",
        f"sort_array(array_except(places, {early_places_sql}).name) AS places_added",
        f"sort_array(array_except({early_places_sql}, places).name) AS places_removed",
    )


def mine_and_render(logs: EventLogs, drawing: str) -> DataFrame:
    """Mine one net per log, adding a `pnml` column and a `dot` or `png` diagram column."""
    if drawing not in ("dot", "png"):
        raise ValueError(f"a drawing is dot or png, not {drawing}")
    steps_df = materialize(build_step_table(logs))
    nets = nets_from_steps(steps_df, logs.keys).withColumn("pnml", pnml_document())
    if drawing == "dot":
        return nets.withColumn("dot", dot_graph())
    return join_net_attributes(nets, draw_nets(steps_df, logs.keys), logs.keys)


def save_documents(nets: DataFrame, drawing: str, folder: str) -> None:
    """Save each day's net as `<day>.pnml` and `<day>.<drawing>`. Expects one net per day."""
    stack_args = ", ".join(
        f"day || '.{extension}', binary({extension})" for extension in ("pnml", drawing)
    )
    files_df = nets.selectExpr(f"stack(2, {stack_args}) AS (file_name, content)")
    FileFolder(nets.sparkSession, folder).save(files_df)
