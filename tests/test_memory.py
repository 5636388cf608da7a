"""Tests that per-task memory usage stays bounded as the input grows."""

from random import Random

import pytest
from pyspark.errors import PythonException

from tests.building import (
    ARCHIVE_COLUMNS,
    make_event_logs,
    make_models_df,
    assign_offsets,
    make_pnml,
    record_columns,
    make_records_df,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.measuring import python_batch_bytes, rows_stored_per_task
from traceloom.operators import alignment, models, replay, state_space
from traceloom.plans import discovery, learning, streams
from traceloom.scaling.groups import flat_map_rows
from traceloom.scaling.limits import FILE_BYTES, GROUP_ROWS, SMALL_BYTES, TASK_ROWS
from traceloom.scaling.ordering import RowNumber, annotate
from traceloom.session import session_settings
from traceloom.sources.files import FileFolder

LONG_NAME = "a" * 20_000
WIDE_NETS = {
    f"log-{number}": {LONG_NAME: (["Start"], ["End"])} for number in range(300)
}
BATCH_BYTES = 1_200_000
ROWS_PER_TASK = 500


def test_flat_map_emits_small_batches_for_wide_rows(spark):
    class TrackedResult(list):
        n_alive = 0

        def __del__(self):
            type(self).n_alive -= 1

    def emit_tracked_result(_):
        TrackedResult.n_alive += 1
        yield TrackedResult(), TrackedResult.n_alive

    wide_df = spark.range(0, 2_000, 1, 1).selectExpr("id", "repeat('x', 10000) AS text")
    rows = flat_map_rows(
        wide_df,
        ["id"],
        ["text"],
        emit_tracked_result,
        "result array<int>, n_alive long",
    ).collect()
    assert [row.id for row in rows] == list(range(2_000))
    assert max(row.n_alive for row in rows) < 100


def test_token_replay_sends_models_to_python_in_small_batches(spark):
    logs = make_event_logs(spark, {"log-7": [[LONG_NAME]]})
    original_conf = spark.conf.getAll
    with python_batch_bytes(spark) as batch_sizes:
        replay_df = replay.replay_tokens(logs, make_models_df(spark, WIDE_NETS))
        assert collect_sorted_rows(replay_df, "log_id", "fitness") == [("log-7", 1)]
    assert max(batch_sizes.value) < BATCH_BYTES
    assert spark.conf.getAll == original_conf


def test_soundness_check_uses_small_batches(spark):
    models_df = make_models_df(spark, WIDE_NETS)
    with python_batch_bytes(spark) as batch_sizes:
        assert collect_sorted_rows(
            state_space.check_soundness(models_df), "is_sound"
        ) == [(True,)] * len(WIDE_NETS)
    assert max(batch_sizes.value) < BATCH_BYTES


def test_long_model_history_is_parsed_in_small_batches(spark):
    versions = [
        (ms, "log", make_pnml(net)) for ms, net in enumerate(WIDE_NETS.values())
    ]
    with python_batch_bytes(spark) as batch_sizes:
        history_df = models.build_model_history(
            models.parse_models(make_records_df(spark, versions))
        )
        places_added = collect_sorted_rows(history_df, "version_no", "n_places_added")
    assert places_added == [
        (1, 2),
        *((version_no, 0) for version_no in range(2, len(versions) + 1)),
    ]
    assert max(batch_sizes.value) < BATCH_BYTES


@pytest.fixture
def small_tasks(spark, set_limit):
    """Lower the size limits so that a few thousand rows count as a large input."""
    set_limit(SMALL_BYTES, 1)
    set_limit(GROUP_ROWS, ROWS_PER_TASK)
    set_limit(TASK_ROWS, ROWS_PER_TASK)
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def many_logs(tmp_path_factory) -> str:
    """Write 6,000 synthetic events as both an archive and a feed, and return their directory.

    The first log has concept drift halfway through.
    """
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("many")
    events = []
    for case in range(1_000):
        log, day = max(0, case // 5 - 11), case % 28
        trace = (
            ["abcdef", "uvwxyz"][day // 14]
            if log == 0
            else rng.sample("abcdefuvwxyz", 6)
        )
        ms = 1_710_115_200_000 + day * 86_400_000
        for activity in trace:
            ms += rng.randrange(1, 4_000)
            events.append((len(events), f"log-{log}", f"case-{case}", activity, ms, ms))
    messages = [
        (ms, log, f"{case},{ms},{activity}") for _, log, case, activity, ms, _ in events
    ]
    write_rows(data_dir / "process_events.parquet", events, ARCHIVE_COLUMNS)
    write_rows(
        data_dir / "log_records.parquet",
        assign_offsets(sorted(messages)),
        record_columns(),
    )
    return str(data_dir)


def assert_bounded_tasks(spark, query, data_dir, column):
    """Assert that each task writes a bounded number of rows to tables containing `column`.

    Also check that the session config is restored and the result matches the small-input plan.
    """
    original_conf = spark.conf.getAll
    with rows_stored_per_task(column) as row_counts:
        actual = query(spark, data_dir).collect()
    assert sum(row_counts) > 10 * ROWS_PER_TASK and max(row_counts) < 2 * ROWS_PER_TASK
    assert actual and spark.conf.getAll == original_conf
    with session_settings(spark, {SMALL_BYTES.setting: str(SMALL_BYTES.default)}):
        assert_same_rows(actual, query(spark, data_dir).collect())


@pytest.mark.parametrize("n_groups", [3, 1_000], ids=["sliced groups", "small groups"])
def test_window_partition_count_scales_with_row_count(spark, small_tasks, n_groups):
    df = spark.range(6_000).selectExpr("id", f"id % {n_groups} AS key")
    ranked_df = annotate(df, ["key"], ["id"], pos=RowNumber())
    assert collect_sorted_rows(ranked_df, "id", "pos") == [
        (n, n // n_groups + 1) for n in range(6_000)
    ]
    assert max(ranked_df.rdd.glom().map(len).collect()) < 3 * ROWS_PER_TASK


def test_hopping_discovery_has_bounded_task_size(spark, small_tasks, many_logs):
    assert_bounded_tasks(spark, discovery.hopping_discovery, many_logs, "n_steps")


def test_hopping_discovery_stream_backlog_has_bounded_task_size(
    spark, small_tasks, many_logs
):
    assert_bounded_tasks(spark, streams.hopping_discovery_stream, many_logs, "n_steps")


def test_traces_are_aligned_in_small_batches(spark):
    logs = make_event_logs(spark, dict.fromkeys(WIDE_NETS, ["b"]))
    models_df = make_models_df(spark, WIDE_NETS)
    with python_batch_bytes(spark) as batch_sizes:
        assert collect_sorted_rows(
            alignment.alignment_costs(logs, models_df), "cost"
        ) == [(2,)] * len(WIDE_NETS)
    assert max(batch_sizes.value) < BATCH_BYTES


def test_predictor_training_and_scoring_have_bounded_task_size(
    spark, small_tasks, many_logs
):
    assert_bounded_tasks(spark, learning.remaining_time_prediction, many_logs, "actual")


def test_drift_detection_has_bounded_task_size(spark, small_tasks, many_logs):
    assert_bounded_tasks(spark, learning.drift_points, many_logs, "day_no")


def test_stable_period_discovery_has_bounded_task_size(spark, small_tasks, many_logs):
    assert_bounded_tasks(
        spark, learning.stable_period_discovery, many_logs, "period_no"
    )


def test_large_file_is_sorted_across_tasks_and_saved_as_single_file(
    spark, set_limit, tmp_path
):
    set_limit(FILE_BYTES, 50_000)
    chunks_df = spark.range(6_000).selectExpr(
        "if(id < 5000, 'large', 'small-' || id div 100) AS file_name",
        "-id AS rank",
        "lpad(id, 100, '.') AS content",
    )
    with python_batch_bytes(spark) as batch_sizes:
        FileFolder(spark, str(tmp_path)).save_pieces(chunks_df, ["rank"])
    assert max(batch_sizes.value) < 150_000

    ids_by_file = {f"small-{n}": range(100 * n, 100 * n + 100) for n in range(50, 60)}
    ids_by_file["large"] = range(5_000)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        name: "".join(f"{n:.>100}" for n in reversed(ids))
        for name, ids in ids_by_file.items()
    }


def test_failed_or_empty_save_leaves_no_part_files(spark, set_limit, tmp_path):
    set_limit(FILE_BYTES, 100)
    chunks_df = spark.range(200).selectExpr(
        "'taken' AS file_name", "id", "string(id) AS content"
    )
    (tmp_path / "taken" / "kept").mkdir(parents=True)
    folder = FileFolder(spark, str(tmp_path))
    folder.save_pieces(chunks_df.filter("id < 0"), ["id"])
    with pytest.raises(PythonException):
        folder.save_pieces(chunks_df, ["id"])
    assert (tmp_path / "taken" / "kept").is_dir() and not list(tmp_path.glob(".parts*"))
