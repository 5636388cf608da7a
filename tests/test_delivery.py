"""Streams give the batch result however their records are delivered, and across failures."""

from functools import partial

import pytest

from tests.expectations import verify_query
from tests.feeds import (
    ONE_FILE_PER_BATCH,
    in_no_order,
    copy_with_split_topics,
    partitions_lagging,
)
from tests.interrupting import run_with_injected_failures
from tests.odd_tables import write_edge_case_tables
from traceloom.streaming import analysis, discovery, follows, monitoring, transport

# Per query: its job, and the commits just before and just after which that job is made to fail.
ORDER_DEPENDENT_STREAMS = {
    "daily_discovery_stream": (discovery.daily_discovery_stream, 14, 26),
    "live_log_analysis_stream": (analysis.log_analysis_stream, 12, 20),
    "tumbling_discovery_stream": (discovery.tumbling_discovery_stream, 24, 4),
    "closed_daily_logs_stream": (discovery.closed_daily_logs_stream, 9, 22),
    "drop_resends_stream": (transport.drop_resends_stream, 6, 16),
    "follows_counts_stream": (follows.follows_counts_stream, 20, 7),
    "frequent_follows_stream": (follows.frequent_follows_stream, 4, 19),
    "deviation_alerts_stream": (follows.deviation_alerts_stream, 20, 5),
    "case_sessions_stream": (monitoring.case_sessions_stream, 16, 2),
}
ALL_STREAMS = ORDER_DEPENDENT_STREAMS | {
    "hopping_discovery_stream": (discovery.hopping_discovery_stream, 7, 9),
    "hopping_counts_stream": (monitoring.hopping_counts_stream, 2, 3),
    "ingest_log_records": (transport.ingest_log_records, 4, 2),
    "latest_models_stream": (transport.compact_stream, 2, 3),
    "save_image_files": (transport.save_files_stream, 4, 5),
}
EXACTLY_ONCE_OUTPUTS = set(
    "nets target model_target image_target traces events alerts sessions".split()
)


@pytest.fixture
def run_in_parts(spark, tmp_path, monkeypatch):
    """Verify a query whose job takes a file at a time; gives its outputs and its row count."""

    def run(name, cut, before=(), after=()):
        job, outputs = ALL_STREAMS[name][0], {}

        def unreliable(*arguments, **out):
            outputs.update(out)
            attempt = partial(job, *arguments, pace=ONE_FILE_PER_BATCH, **out)
            assert run_with_injected_failures(attempt, before, after) == len(
                before
            ) + len(after)

        monkeypatch.setattr(f"{job.__module__}.{job.__name__}", unreliable)
        whole = write_edge_case_tables(tmp_path / "whole", seed=1)
        return outputs, verify_query(
            spark, name, copy_with_split_topics(whole, tmp_path / "cut", cut)
        )

    return run


@pytest.mark.parametrize("name", ALL_STREAMS)
def test_lagging_partitions_and_failures_repeat_nothing(spark, run_in_parts, name):
    _, before, after = ALL_STREAMS[name]
    outputs, n_rows = run_in_parts(name, partitions_lagging, {before}, {after})
    if name in ORDER_DEPENDENT_STREAMS:
        for output in outputs.keys() & EXACTLY_ONCE_OUTPUTS:
            assert spark.read.parquet(outputs[output]).count() == n_rows
    elif "target" in outputs:
        nets, published = (
            spark.read.parquet(outputs[output]) for output in ("nets", "target")
        )
        assert nets.count() == published.count()


@pytest.mark.parametrize("name", [*ORDER_DEPENDENT_STREAMS, "hopping_discovery_stream"])
def test_results_are_repaired_when_a_partition_breaks_its_own_order(run_in_parts, name):
    run_in_parts(name, in_no_order)
