"""Tests for streaming jobs: publish timing, output contents and per-batch cost."""

import json
import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_definition
from tests.comparing import collect_sorted_rows
from tests.feeds import ONE_FILE_PER_BATCH, FakeTopic
from tests.measuring import count_rows_read, stored_plans
from traceloom.functions.times import DAY_MS, HOUR_MS
from traceloom.operators.per_log import LogAnalysis
from traceloom.operators.records import RECORD_ID
from traceloom.operators.windows import RUN_KEYS
from traceloom.scaling.limits import GROUP_ROWS, SMALL_BYTES
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.sources.topics import open_topic, with_client_options
from traceloom.streaming import analysis, discovery, follows, monitoring, transport
from traceloom.streaming.progress import END_OF_INPUT, run_steps
from traceloom.streaming.runner import Pace

DAILY_OUTPUTS = "model_target", "image_target", "folder", "nets", "quarantine"


def test_horizons_wait_for_backlog_including_unseen_partitions(spark, feed):
    feed.deliver((10, "k", "v"), (500, "k", "v", 1))
    feed.deliver((20, "k", "v"))
    feed.deliver((5, "k", "v", 2))
    horizons = []
    checkpoint = feed.outputs()["checkpoint"]
    run_steps(
        spark,
        feed.path,
        lambda step: horizons.append(step.horizons),
        checkpoint,
        ONE_FILE_PER_BATCH,
    )
    done = END_OF_INPUT
    assert horizons == [
        {0: 10, 1: done, 2: 5},
        {0: done, 1: done, 2: 5},
        {0: done, 1: done, 2: done},
    ]


def test_window_is_published_once_feed_passes_window_end(spark, feed):
    feed.deliver((1_000, "k", "c,0,a"))
    feed.deliver((9_999, "k", "c,0,b"), (12_000, "k", "c,0,c"))
    feed.deliver((13_000, "k", "c,0,d"))
    paths = feed.outputs("target", "nets", "quarantine")
    for _ in range(2):
        discovery.tumbling_discovery_stream(
            spark, feed.path, pace=ONE_FILE_PER_BATCH, **paths
        )
    published_df = spark.read.parquet(paths["target"])
    assert collect_sorted_rows(published_df, "batch", "msg_key", "start_ms") == [
        (1, "k", 0),
        (2, "k", 10_000),
    ]


def test_log_split_across_partitions_yields_one_net_and_is_analysed_in_full(
    spark, feed
):
    traces = "abef abecdbf abcedbf abcdebf aebcdbf".split()
    entries = [
        f"{case},0,{activity}"
        for case, trace in enumerate(traces)
        for activity in trace
    ]
    for partition in 0, 1:
        messages = [(ms, "k", entry, partition) for ms, entry in enumerate(entries)]
        feed.deliver(*messages[partition::2])
    concat_activities = LogAnalysis(
        "text string",
        lambda log: {
            "text": [
                "".join(name for chunk in log for name in chunk["activity"].tolist())
            ]
        },
    )
    paths = feed.outputs("target", "nets", "quarantine", "findings")
    discovery.tumbling_discovery_stream(
        spark,
        feed.path,
        pace=ONE_FILE_PER_BATCH,
        classifier=F.upper,
        analysis=concat_activities,
        **paths,
    )
    places = "([A, D],[B])", "([A],[E])", "([B],[C, F])", "([C],[D])", "([E],[F])"
    assert collect_sorted_rows(spark.read.parquet(paths["nets"]), "places.name") == [
        (places,)
    ]
    assert collect_sorted_rows(spark.read.parquet(paths["findings"]), "text") == [
        ("".join(traces).upper(),)
    ]


def test_log_is_published_after_idle_gap_while_stream_is_running(spark, feed):
    feed.deliver((0, "c", "0,a"), (1, "c", "0,b"))
    paths = feed.outputs(*DAILY_OUTPUTS)
    published_while_active = []

    def stop_once_published():
        deadline = time.monotonic() + 120
        while (
            not (feed.folder / "folder/1970-01-01.pnml").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active:
            published_while_active.append(time.monotonic() < deadline)
            query.stop()

    threading.Thread(target=stop_once_published, daemon=True).start()
    no_idle_timeout = Pace(idle_seconds=float("inf"))
    discovery.daily_discovery_stream(
        spark, feed.path, idle_gap_ms=4_000, pace=no_idle_timeout, **paths
    )
    assert published_while_active == [True]
    assert collect_sorted_rows(
        spark.read.parquet(paths["nets"]), "batch", "places.name"
    ) == [(1, ("([a],[b])",))]


def test_restart_completes_log_and_newer_log_overwrites_files(spark, feed):
    paths = feed.outputs(*DAILY_OUTPUTS)
    runs = (
        [(0, "c", "0,a")],
        [(1, "c", "0,b"), (60_000, "c", "0,c")],
        [(9, "c", "0,x", 1)],
    )
    for messages in runs:
        feed.deliver(*messages)
        discovery.daily_discovery_stream(spark, feed.path, drawing="png", **paths)
    nets_df = KeyedTable(spark, paths["nets"], RUN_KEYS).read()
    assert collect_sorted_rows(nets_df, "transitions") == [
        (("a", "b"),),
        (("c",),),
        (("x",),),
    ]
    saved_net = by_definition.read_pnml(
        (feed.folder / "folder/1970-01-01.pnml").read_text()
    )
    assert list(saved_net.transitions.values()) == ["c"]

    copy_paths = FakeTopic(feed.folder / "copies").outputs(
        "folder", "index", "quarantine"
    )
    transport.save_files_stream(spark, paths["image_target"], **copy_paths)
    images = [path.read_bytes() for path in feed.folder.rglob("1970-01-01.png")]
    assert [by_definition.read_png(image).shape for image in images] == [(800, 800)] * 2


@pytest.mark.parametrize(
    ("job", "outputs", "keys", "runs", "expected"),
    [
        (
            discovery.closed_daily_logs_stream,
            ["traces", "late"],
            ["day", "case_id"],
            [[(1, "c", "0,a"), (1, "d", "0,z")], [(2, "c", "0,b")]],
            [("1970-01-01", "c", 2, ("a", "b")), ("1970-01-01", "d", 1, ("z",))],
        ),
        (
            follows.follows_counts_stream,
            ["counts"],
            follows.PAIR_KEYS,
            [[(1, "k", "c,0,a"), (3, "k", "c,0,c")], [(2, "k", "c,0,b", 1)]],
            [("k", "a", "b", 1, 2, 2), ("k", "b", "c", 1, 3, 3)],
        ),
        (
            transport.drop_resends_stream,
            ["events"],
            RECORD_ID,
            [[(2, "k", "c,0,a")], [(1, "k", "c,0,a", 1)]],
            [(1, 1, 1, "k", "c", 0, "a")],
        ),
        (
            monitoring.case_sessions_stream,
            ["sessions"],
            monitoring.SESSION_KEYS,
            [
                [(0, "c", "0,a"), (2 * DAY_MS, "c", "0,c"), (3 * DAY_MS, "c", "0,d")],
                [(DAY_MS, "c", "0,b")],
            ],
            [("c", 0, 3 * DAY_MS, 4, "a", "d")],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_record_arriving_after_end_of_input_replaces_entire_rows(
    spark, feed, job, outputs, keys, runs, expected
):
    paths = feed.outputs(*outputs)
    for messages in runs:
        feed.deliver(*messages)
        job(spark, feed.path, **paths)
    current_df = KeyedTable(spark, paths[outputs[0]], keys).read()
    assert collect_sorted_rows(current_df.drop("first", "last")) == expected


def test_records_days_late_are_counted_across_restarts(spark, feed):
    paths = feed.outputs("counts")
    for arrival_times in [0, 2 * DAY_MS, 3 * DAY_MS, 1], [2]:
        for arrival_ms in arrival_times:
            feed.deliver((arrival_ms, "k", "c,0,a"))
        monitoring.hopping_counts_stream(
            spark, feed.path, pace=ONE_FILE_PER_BATCH, **paths
        )
    counts_df = KeyedTable(spark, paths["counts"], ["msg_key", "start_ms"]).read()
    assert collect_sorted_rows(counts_df.filter("start_ms = 0"), "n_entries") == [(3,)]


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (discovery.hopping_discovery_stream, ["target", "nets", "quarantine"]),
        (transport.drop_resends_stream, ["events"]),
        (follows.frequent_follows_stream, ["counters"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, feed, job, outputs):
    paths, rows_read = feed.outputs(*outputs), []
    for day in range(6):
        messages = [
            (day * DAY_MS + n, "k", f"{day}-{n % 100},{n},a") for n in range(300)
        ]
        feed.deliver(*messages, *[(0, "old", "5-0,0,a")] * (day == 5))
        rows_read.append(count_rows_read(lambda: job(spark, feed.path, **paths)))
    # The late record triggers a read of its own day's batch, but not of the batches in between.
    assert rows_read[4] == rows_read[2] and rows_read[5] < rows_read[2] + 2 * 300


@pytest.mark.parametrize("is_hot", [False, True])
def test_batch_is_not_recounted_and_is_sampled_only_for_hot_traces(
    spark, feed, set_limit, monkeypatch, is_hot
):
    set_limit(SMALL_BYTES, 1)
    set_limit(GROUP_ROWS, 2 if is_hot else 100)
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    feed.deliver((0, None, "c,0,a"), (0, "k", None), (0, "k", "made-up junk"))
    feed.deliver((1, "k", "c,0,a"), (2, "k", "c,0,b"))
    feed.deliver((3, "k", "c,0,c"), (3, "k", "c,0,c"))
    feed.deliver((4, "other", "c,0,z"))
    paths = feed.outputs("target", "nets", "quarantine")
    with stored_plans() as plans:
        discovery.hopping_discovery_stream(
            spark, feed.path, pace=ONE_FILE_PER_BATCH, **paths
        )
    assert any("Sample" in plan for plan in plans) == is_hot
    nets_df = (
        KeyedTable(spark, paths["nets"], ["model_key"]).read().filter("start_ms = 0")
    )
    assert collect_sorted_rows(nets_df, "log_id", "n_events", "places.name") == [
        ("k", 4, ("([a],[b])",)),
        ("other", 1, ()),
    ]
    assert (
        len(collect_sorted_rows(spark.read.parquet(paths["quarantine"]), "reason")) == 3
    )


def test_save_files_quarantines_invalid_records_with_reason(spark, feed):
    feed.deliver(
        (0, "", b"x"), (0, "k", None), (0, "é" * 42, b"x"), (0, "k", b""), binary=True
    )
    paths = feed.outputs("folder", "index", "quarantine")
    transport.save_files_stream(spark, feed.path, **paths)
    assert os.listdir(paths["folder"]) == ["k.png"]
    reasons = collect_sorted_rows(spark.read.parquet(paths["quarantine"]), "reason")
    assert reasons == [("file name too long",), ("no key",), ("no value",)]


def test_future_timestamp_does_not_close_days_and_late_records_are_counted(spark, feed):
    feed.deliver((0, "c", "0,a"), (1, "wrong clock", f"{9_000 * DAY_MS},a"))
    feed.deliver((DAY_MS + HOUR_MS, "c", "0,b"), (DAY_MS + 2 * HOUR_MS, "c", "0,late"))
    paths = feed.outputs("traces", "late")
    assert (
        discovery.closed_daily_logs_stream(
            spark, feed.path, pace=ONE_FILE_PER_BATCH, **paths
        )
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(paths["traces"]), "activities") == [
        (("a",),),
        (("a", "b"),),
    ]
    assert collect_sorted_rows(spark.read.parquet(paths["late"]), "activity") == [
        ("late",)
    ]


def test_finds_frequent_pairs_with_few_counters(spark, feed):
    for prefix in "xy":
        trace = [name for n in range(40) for name in ("a", "b", f"{prefix}{n}")]
        feed.deliver(*((0, "log", f"c,0,{name}") for name in trace))
    paths = feed.outputs("counters")
    follows.frequent_follows_stream(
        spark, feed.path, n_counters=10, pace=ONE_FILE_PER_BATCH, **paths
    )
    [(src, dst, estimate, n_total)] = follows.read_frequent_follows(
        spark, paths["counters"]
    ).collect()
    assert (src, dst, n_total) == ("a", "b", 239) and 80 - 239 / 10 <= estimate <= 80


def test_relay_resumes_from_checkpoint_and_runs_until_idle(spark, feed):
    paths = feed.outputs("target")
    feed.deliver((0, None, "1"), (0, None, "1"))
    transport.relay_stream(spark, feed.path, **paths)
    threading.Timer(1, feed.deliver, [(0, "", None)]).start()
    transport.relay_stream(spark, feed.path, pace=Pace(idle_seconds=3), **paths)
    assert collect_sorted_rows(spark.read.parquet(paths["target"])) == [
        (None, "1"),
        (None, "1"),
        ("", None),
    ]


def test_strict_stream_fails_on_malformed_record(spark, feed):
    feed.deliver((0, "k", "c,0,a"), (0, "k", "made-up junk"))
    paths = feed.outputs("events", "quarantine")
    with pytest.raises(StreamingQueryException, match="MalformedInputError"):
        transport.ingest_log_records(spark, feed.path, strict=True, **paths)
    assert BatchTable(spark, paths["events"]).read() is None


def test_custom_analysis_is_published_by_local_day_and_republished_when_log_grows(
    spark, feed
):
    skip_first_activity = LogAnalysis(
        "name string",
        lambda log: {
            "name": [name for chunk in log for name in chunk["activity"].tolist()][1:]
        },
    )
    options = {
        "analysis": skip_first_activity,
        "schema": skip_first_activity.schema,
        "classifier": F.upper,
    }
    paths = feed.outputs("target", "results", "quarantine")
    for messages in [(0, "c", "0,a"), (0, "c", "made-up junk")], [
        (1, "c", "0,b"),
        (2, "c", "0,c"),
    ]:
        feed.deliver(*messages)
        analysis.log_analysis_stream(
            spark, feed.path, time_zone="America/Lima", **options, **paths
        )
    published = collect_sorted_rows(
        spark.read.parquet(paths["target"]), "batch", "msg_key", "msg_value"
    )
    first, second = (
        json.loads(value) for _, day, value in published if day == "1969-12-31"
    )
    assert first["findings"] == [] and second["findings"] == [
        {"name": "B"},
        {"name": "C"},
    ]
    assert (
        first["first_offset"] == second["first_offset"]
        and first["version"] < second["version"]
    )
    assert collect_sorted_rows(
        analysis.read_findings(spark, paths["results"]), "name"
    ) == [("B",), ("C",)]
    assert collect_sorted_rows(
        spark.read.parquet(paths["quarantine"]), "msg_value"
    ) == [("made-up junk",)]


def test_client_and_group_ids_are_merged_with_existing_address_options(spark):
    address = with_client_options(
        "kafka://broker:9092/events?failOnDataLoss=false", "a&b", "readers"
    )
    expected = {
        "failOnDataLoss": "false",
        "kafka.client.id": "a&b",
        "kafka.group.id": "readers",
    }
    assert open_topic(spark, address).source_options.items() >= expected.items()
    assert with_client_options("some/folder", "a") == "some/folder"
