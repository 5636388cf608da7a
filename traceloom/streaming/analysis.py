"""Run a user-defined analysis on each log in a stream and publish the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traceloom.functions.wire import CASE_KEYED
from traceloom.jobs.screening import validate_records
from traceloom.operators import windows
from traceloom.operators.logs import Classifier, EventLogs
from traceloom.operators.traces import TOP_VARIANT_SCHEMA, top_variants
from traceloom.operators.windows import RUN_KEYS
from traceloom.scaling.scratch import materialize
from traceloom.sources.tables import KeyedTable
from traceloom.sources.topics import open_topic, with_client_options
from traceloom.streaming.discovery import Analysis
from traceloom.streaming.progress import Step, run_steps
from traceloom.streaming.runner import Pace
from traceloom.streaming.runs import LiveRuns


def log_analysis_stream(
    spark: SparkSession,
    source: str,
    target: str,
    results: str,
    quarantine: str,
    checkpoint: str,
    time_zone: str = "UTC",
    idle_gap_ms: int = windows.IDLE_GAP_MS,
    client_id: str = "",
    group_id: str = "",
    strict: bool = False,
    pace: Pace = Pace(),
    *,
    analysis: Analysis = top_variants,
    schema: str = TOP_VARIANT_SCHEMA,
    classifier: Classifier | None = None,
) -> None:
    """Analyse each log in a case-keyed stream as it closes; by default, find its top variant.

    A partition's log closes on a day boundary or after an idle timeout. `analysis` receives the
    complete logs that close in a step and returns any number of rows containing the log keys and
    the columns in `schema`. These rows are upserted into the `results` table as each log's
    `findings` and published as JSON, keyed by day.

    Messages with the same `msg_partition`, `first_offset` and `version` are duplicates, and a
    higher version supersedes a lower one. Pass other Kafka options in the topic addresses.
    """
    results_table = KeyedTable(spark, results, RUN_KEYS)
    finding_schema = StructType.fromDDL(schema)
    target_topic = open_topic(spark, with_client_options(target, client_id))
    runs = LiveRuns(spark, checkpoint, idle_gap_ms)

    def analyse_logs(logs: EventLogs) -> DataFrame:
        logs, keys = logs.with_events(materialize(logs.events)), list(logs.keys)
        finding = F.struct(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in finding_schema)
        )
        findings_df = analysis(logs.classified(classifier))
        findings_df = findings_df.groupBy(keys).agg(
            F.collect_list(finding).alias("findings")
        )
        counts_df = logs.events.groupBy(keys).agg(F.count("*").alias("n_events"))
        findings_or_empty = F.coalesce("findings", F.array())
        return counts_df.join(findings_df, keys, "left").withColumn(
            "findings", findings_or_empty
        )

    def process_step(step: Step) -> int | None:
        events = validate_records(
            step.records, CASE_KEYED, quarantine, strict, step.number
        )
        closed_runs = runs.close(
            windows.split_by_day(events, time_zone).events,
            step,
            results_table,
            analyse_logs,
        )
        if closed_runs:
            payload = F.struct(
                *RUN_KEYS, F.lit(step.number).alias("version"), "findings"
            )
            records = closed_runs.rows.select("day", F.to_json(payload), "last")
            target_topic.publish(
                records.toDF("msg_key", "msg_value", "last"), step.number, ["last"]
            )
        return runs.waiting.wait_ms(step.number)

    run_steps(
        spark,
        with_client_options(source, client_id, group_id),
        process_step,
        checkpoint,
        pace,
    )


def read_findings(spark: SparkSession, results_path: str) -> DataFrame:
    """Read the current findings from a results table, one per row, with their log keys and day."""
    results_df = KeyedTable(spark, results_path, RUN_KEYS).read()
    return results_df.selectExpr(*RUN_KEYS, "day", "inline(findings)")
