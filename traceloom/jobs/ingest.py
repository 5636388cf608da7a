"""Load stored feeds, variant files and published models into typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from traceloom.functions.wire import CASE_KEYED
from traceloom.jobs.fan_out import run_concurrent_writes
from traceloom.jobs.screening import validate_records
from traceloom.operators import models
from traceloom.operators.records import RECORD_ID
from traceloom.operators.variant_files import parse_variants, get_malformed_lines
from traceloom.operators.windows import split_by_day
from traceloom.sources.inputs import read_variant_texts
from traceloom.sources.tables import BatchTable
from traceloom.sources.topics import open_topic

logger = logging.getLogger(__name__)


def ingest_case_records(
    spark: SparkSession, source: str, events: str, quarantine: str, strict: bool = False
) -> None:
    """Parse a case-keyed feed into the `events` table, partitioned by UTC day.

    Previously loaded records are skipped, so loads may overlap.
    """
    parsed = validate_records(
        open_topic(spark, source).read(), CASE_KEYED, quarantine, strict
    )
    BatchTable(spark, events, partition_by=["day"]).append_new(
        split_by_day(parsed).events, RECORD_ID
    )


def import_variant_files(
    spark: SparkSession,
    source: str,
    variants: str,
    report: str,
    text_folder: bool = False,
) -> None:
    """Load variant files from a table or a folder of text files into the `variants` table.

    Malformed non-blank lines are written to the `report` table.
    """
    files = read_variant_texts(spark, source, text_folder)
    report_malformed_lines(files, report)
    BatchTable(spark, variants).append_load(parse_variants(files))


def report_malformed_lines(files: DataFrame, report: str) -> None:
    """Write the malformed lines of variant files to the `report` table and log their count."""
    table = BatchTable(files.sparkSession, report)
    n_malformed = table.note(table.append_load(get_malformed_lines(files)))["n_rows"]
    logger.info("%d lines are no variant lines; see %s", n_malformed, report)


def import_models(
    spark: SparkSession, source: str, nodes: str, arcs: str, quarantine: str
) -> None:
    """Load a topic of PNML documents into the `nodes` and `arcs` tables.

    Invalid documents go to `quarantine` with a reason. Previously imported records are skipped.
    """
    parsed = models.parse_models(open_topic(spark, source).read())
    run_concurrent_writes(
        spark,
        lambda: BatchTable(spark, nodes).append_new(
            models.extract_model_nodes(parsed), RECORD_ID
        ),
        lambda: BatchTable(spark, arcs).append_new(
            models.extract_model_arcs(parsed), RECORD_ID
        ),
        lambda: BatchTable(spark, quarantine).append_new(
            models.get_invalid_models(parsed), RECORD_ID
        ),
    )
