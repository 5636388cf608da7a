"""Queries that analyse published models and run conformance checks on logs."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.jobs import ingest
from traceloom.operators import (
    alignment,
    models,
    relations,
    replay,
    state_space,
    windows,
)
from traceloom.plans.dataset import Dataset, create_output_paths, table_path
from traceloom.sources.tables import BatchTable


def import_pnml_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the published PNML documents into node and arc tables, and return the node table."""
    output_paths = create_output_paths(spark, "import", "nodes", "arcs", "quarantine")
    ingest.import_models(spark, table_path(data_dir, "model_records"), **output_paths)
    return BatchTable(spark, output_paths["nodes"]).read()


def published_model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each published model."""
    model_records = Dataset(spark, data_dir).records("model_records")
    return models.build_model_history(models.parse_models(model_records))


def net_soundness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each key's latest net for deadlocks, token accumulation and dead transitions."""
    soundness = state_space.check_soundness(Dataset(spark, data_dir).models())
    return soundness.withColumnRenamed("log_id", "msg_key")


def token_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token replay fitness of each archived case against its log's published net."""
    dataset = Dataset(spark, data_dir)
    return replay.replay_tokens(dataset.archive(), dataset.models())


def model_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much behaviour each published net allows that is not observed in its log."""
    dataset = Dataset(spark, data_dir)
    return replay.model_precision(dataset.archive(), dataset.models())


def alignment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of model and log moves to align each case with its published net."""
    dataset = Dataset(spark, data_dir)
    return alignment.alignment_costs(dataset.archive(), dataset.models())


def footprint_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the footprint of each log's live feed with that of its archive."""
    dataset = Dataset(spark, data_dir)
    return relations.compare_footprints(
        dataset.archive(), windows.by_log(dataset.log_events())
    )
