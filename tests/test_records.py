from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import make_records_df
from tests.comparing import collect_sorted_rows
from traceloom.functions.wire import CASE_KEYED, LOG_KEYED
from traceloom.operators import records, windows
from traceloom.sources.inputs import read_archive
from traceloom.sources.topics import KAFKA_CONF_PREFIX, KafkaTopic, open_topic


def case_events(spark, arrival_and_event_times):
    messages = [
        (arrival_ms, "c", f"{event_ms},a")
        for arrival_ms, event_ms in arrival_and_event_times
    ]
    return records.parse_events(make_records_df(spark, messages), CASE_KEYED)


def test_parsing_preserves_commas_in_activity(spark):
    records_df = make_records_df(
        spark, [(0, "k", "1000,pay, then ship"), (0, "k", "c1,-1000,a,b")]
    )
    columns = ["case_id", "event_ms", "activity"]
    case_keyed_df, log_keyed_df = (
        records.parse_events(records_df, wire) for wire in (CASE_KEYED, LOG_KEYED)
    )
    assert collect_sorted_rows(case_keyed_df, *columns) == [
        ("k", 1000, "pay, then ship")
    ]
    assert collect_sorted_rows(log_keyed_df, *columns) == [("c1", -1000, "a,b")]


def test_malformed_records_are_kept_unchanged_with_reason(spark):
    # These malformed records are synthetic test data.
    expected = [
        (None, "c,1,a", "no key"),
        ("k", None, "no value"),
        ("k", ",1,a", "bad case_id"),
        ("k", "1,a", "too few fields"),
        ("k", "c, 1,a", "bad event_ms"),
        ("k", "c,1\n,a", "bad event_ms"),
        ("k", "c,1,", "no activity"),
        ("k", "c,12345678901234,a", "bad event_ms"),
    ]
    records_df = make_records_df(
        spark, [(0, key, value) for key, value, _ in expected] + [(0, "k", "c,1,\n")]
    )
    malformed_df = records.get_malformed_records(records_df, LOG_KEYED)
    assert (
        collect_sorted_rows(malformed_df, "msg_key", "msg_value", "reason") == expected
    )


@pytest.mark.parametrize("wire", [CASE_KEYED, LOG_KEYED], ids=lambda wire: wire.name)
def test_event_encoding_round_trips(spark, odd_folder, wire):
    archive_df = read_archive(spark, str(odd_folder / "process_events.parquet"))
    encoded_df = records.encode_events(archive_df, wire)
    decoded_df = encoded_df.filter(wire.is_well_formed()).select("seq", *wire.decode())
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        archive_df.filter(wire.can_carry()), *decoded_df.columns
    )


def test_join_and_split_entries_round_trip(spark):
    values = ["a", " ", "b,c", "a"]
    records_df = make_records_df(
        spark, [(31_000, "k", value) for value in [*values, "x|y", "", None]]
    )
    joined_df = windows.join_entries(records_df, 10_000, 3_000)
    entries_df = records.split_entries(
        records.to_records(joined_df, "window_key", "entry_text")
    )
    window_keys = ["k[24000,34000)", "k[27000,37000)", "k[30000,40000)"]
    assert collect_sorted_rows(entries_df) == [
        (key, *entry) for key in window_keys for entry in enumerate(values, 1)
    ]


def test_split_by_day_depends_only_on_given_time_zone(spark):
    events_df = case_events(spark, [(0, 1_514_762_783_000), (0, -1)])
    assert collect_sorted_rows(windows.split_by_day(events_df).events, "day") == [
        ("1969-12-31",),
        ("2017-12-31",),
    ]
    warsaw_df = windows.split_by_day(events_df, "Europe/Warsaw").events
    assert collect_sorted_rows(warsaw_df, "day") == [("1970-01-01",), ("2018-01-01",)]


def test_each_day_change_starts_new_run(spark):
    events_df = case_events(
        spark, [(n, day * 86_400_000) for n, day in enumerate([1, 1, 2, 1, 2])]
    )
    runs = collect_sorted_rows(windows.day_runs(events_df), "run_no", "n_events")
    assert runs == [(1, 2), (2, 1), (3, 1), (4, 1)]


def test_new_session_starts_only_when_idle_gap_is_exceeded(spark):
    events_df = case_events(spark, [(0, 0), (10_000, 0), (20_001, 0)])
    assert collect_sorted_rows(
        windows.sessionize_by_idle_gap(events_df), "start_ms", "n_events"
    ) == [(0, 2), (20_001, 1)]


def test_windows_are_half_open_and_epoch_aligned(spark):
    events_df = case_events(spark, [(-1, 0), (9_999, 0), (30_000, 0)])
    tumbling_df = windows.split_by_tumbling_window(events_df).events
    assert collect_sorted_rows(tumbling_df, "start_ms") == [(-10_000,), (0,), (30_000,)]
    hopping_df = windows.split_by_hopping_window(events_df).events.select(
        F.col("start_ms") / 1000
    )
    assert [s for (s,) in collect_sorted_rows(hopping_df)] == [
        -9,
        -6,
        -3,
        0,
        3,
        6,
        9,
        21,
        24,
        27,
        30,
    ]
    with pytest.raises(ValueError, match="cannot advance"):
        windows.split_by_hopping_window(events_df, size_ms=10, advance_ms=11)


def test_kafka_messages_round_trip_through_records(spark):
    # The broker addresses are placeholders; no connection is made.
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/feed")
    assert topic.target_options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "topic": "feed",
    }
    messages_df = spark.createDataFrame(
        [("é".encode(), b"5,a", 3, 9, datetime(2024, 1, 1))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    records_df = topic.to_records(messages_df)
    assert sorted(records_df.dtypes) == sorted(
        make_records_df(spark, [(0, "k", "v")]).dtypes
    )
    assert topic.to_messages(records_df).first().asDict() == {
        "key": "é",
        "value": "5,a",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one.invalid:9092")


def test_kafka_options_are_read_from_url_and_session_conf(spark):
    # The broker address, client ID and group ID are placeholders.
    spark.conf.set(f"{KAFKA_CONF_PREFIX}security.protocol", "SSL")
    try:
        query_string = (
            "kafka.client.id=miner%201&kafka.group.id=nets&startingOffsets=latest"
        )
        topic = open_topic(spark, f"kafka://one.invalid:9092/feed?{query_string}")
    finally:
        spark.conf.unset(f"{KAFKA_CONF_PREFIX}security.protocol")
    client_options = {"kafka.client.id": "miner 1", "kafka.security.protocol": "SSL"}
    consumer_options = {
        "kafka.group.id": "nets",
        "startingOffsets": "latest",
        "subscribe": "feed",
    }
    assert topic.source_options.items() >= (client_options | consumer_options).items()
    assert topic.target_options.items() >= client_options.items()


def test_message_ids_are_stable_across_retries(spark):
    nets_df = spark.range(2).selectExpr(
        "'k' AS msg_key", "'same net' AS msg_value", "id AS start_ms"
    )
    first_ids, retry_ids, next_batch_ids = (
        {
            row.headers[0].value
            for row in KafkaTopic.to_identified_messages(*args).collect()
        }
        for args in ((nets_df, batch_id, ["start_ms"]) for batch_id in (4, 4, 5))
    )
    assert first_ids == retry_ids and len(first_ids | next_batch_ids) == 4
