"""Readers and path helpers for the standard tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from traceloom.functions.wire import CASE_KEYED, LOG_KEYED
from traceloom.operators.logs import EventLogs
from traceloom.operators.models import get_latest_models, parse_models
from traceloom.operators.records import RECORD_ID, parse_events
from traceloom.scaling.scratch import new_scratch_path
from traceloom.sources.inputs import read_logs
from traceloom.sources.tables import BatchTable
from traceloom.sources.topics import open_topic


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def records(self, table: str) -> DataFrame:
        """Read the stored records of a topic."""
        path = table_path(self.folder, table)
        return open_topic(self.spark, path, binary=table == "image_records").read()

    def archive(self) -> EventLogs:
        """Read the archived logs from `process_events`."""
        return read_logs(self.spark, table_path(self.folder, "process_events"))

    def case_events(self) -> DataFrame:
        """Parse the events from the case-keyed feed `case_records`."""
        return parse_events(self.records("case_records"), CASE_KEYED)

    def log_events(self) -> DataFrame:
        """Parse the events from the log-keyed feed `log_records`."""
        return parse_events(self.records("log_records"), LOG_KEYED)

    def models(self) -> DataFrame:
        """Return the latest model for each key in `model_records`."""
        return get_latest_models(parse_models(self.records("model_records")))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def create_output_paths(
    spark: SparkSession, job_name: str, *output_names: str
) -> dict[str, str]:
    """Return a path for each named output of a job, all under one new scratch directory."""
    output_dir = new_scratch_path(spark, job_name)
    return {name: f"{output_dir}/{name}" for name in output_names}


def read_ingestion_results(
    spark: SparkSession, output_paths: dict[str, str], *fields: str
) -> DataFrame:
    """Union the `events` and `quarantine` outputs, populating `fields` for valid records only."""
    valid = (
        BatchTable(spark, output_paths["events"])
        .read()
        .selectExpr(*RECORD_ID, "true is_valid", *fields)
    )
    invalid = (
        BatchTable(spark, output_paths["quarantine"])
        .read()
        .selectExpr(*RECORD_ID, "false is_valid")
    )
    return valid.unionByName(invalid, allowMissingColumns=True)
