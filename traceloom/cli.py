"""Command-line interface with one subcommand per job and one option per job parameter.

Keyword-only parameters take Python objects and are not exposed as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from traceloom.jobs import archive, daily, incremental, ingest, learning, publish
from traceloom.plans.catalog import get_all_queries
from traceloom.scaling.scratch import scratch_scope
from traceloom.session import build_session
from traceloom.streaming import analysis, discovery, follows, monitoring, transport
from traceloom.streaming.runner import Pace


def query(spark: SparkSession, name: str, data_dir: str, target: str = "") -> None:
    """Run a predefined query on a data directory and write a new table or show the first rows."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if target:
        result_df.write.parquet(target)
    else:
        result_df.show(truncate=60)


JOBS: Sequence[Callable] = [
    query,
    daily.daily_discovery,
    daily.daily_pictures,
    daily.refresh_late_days,
    incremental.weekly_discovery,
    discovery.daily_discovery_stream,
    discovery.tumbling_discovery_stream,
    discovery.hopping_discovery_stream,
    discovery.closed_daily_logs_stream,
    analysis.log_analysis_stream,
    ingest.ingest_case_records,
    transport.ingest_log_records,
    ingest.import_variant_files,
    ingest.import_models,
    publish.publish_keyed_lines,
    publish.publish_variant_logs,
    publish.publish_archive,
    publish.pack_entries,
    publish.export_pnml,
    publish.export_dot,
    archive.export_xes,
    archive.write_traces,
    archive.write_variants,
    archive.write_sketches,
    archive.write_net_nodes,
    archive.write_net_arcs,
    transport.relay_stream,
    transport.drop_resends_stream,
    transport.compact_stream,
    transport.save_files_stream,
    follows.follows_counts_stream,
    follows.frequent_follows_stream,
    follows.deviation_alerts_stream,
    monitoring.hopping_counts_stream,
    monitoring.case_sessions_stream,
    learning.train_predictor,
    learning.score_cases,
    learning.cluster_and_mine,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="traceloom", description="Process discovery on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "batch_limit" in options:
        options["pace"] = Pace(options.pop("idle_seconds"), options.pop("batch_limit"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("traceloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"traceloom {job.__name__}"
    )
    with scratch_scope(spark):
        job(spark, **options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is Pace:
        parser.add_argument(
            "--idle-seconds", type=float, help="run on until idle for so long"
        )
        parser.add_argument(
            "--batch-limit", type=int, help="most files or offsets per batch"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    else:
        parser.add_argument(
            flag, type=param_type, default=parameter.default, help="default %(default)r"
        )
