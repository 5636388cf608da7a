"""Test the outputs of batch jobs, including idempotency on reruns."""

import pytest

from tests import by_definition
from tests.building import (
    ARCHIVE_COLUMNS,
    LINE_COLUMNS,
    assign_offsets,
    record_columns,
    write_rows,
)
from tests.comparing import collect_sorted_rows
from tests.interrupting import run_with_injected_failures
from tests.measuring import with_row_counter
from traceloom import cli
from traceloom.functions.times import DAY_MS
from traceloom.jobs import daily, incremental, ingest, publish
from traceloom.jobs.screening import MalformedInputError
from traceloom.operators.records import get_latest_per_key
from traceloom.sources.inputs import read_archive, read_logs, read_variant_texts
from traceloom.sources.tables import KeyedTable
from traceloom.sources.topics import open_topic

# A synthetic two-day feed with one malformed record, plus a record that arrives several days late.
FEED_MESSAGES = [
    (1, "c", "1,a"),
    (2, "c", "2,b"),
    (3, "c", "oops"),
    (DAY_MS, "c", f"{DAY_MS},z"),
]
LATE_MESSAGE = (5 * DAY_MS, "c", "3,c")


@pytest.fixture
def paths(tmp_path):
    return lambda *names: {name: str(tmp_path / name) for name in names}


@pytest.fixture
def write_feed(tmp_path):
    path = tmp_path / "in.parquet"
    return lambda messages: write_rows(path, assign_offsets(messages), record_columns())


def test_daily_rerun_replaces_only_changed_days(spark, tmp_path, paths, write_feed):
    outputs = paths("model_target", "image_target", "folder", "quarantine")
    for messages in FEED_MESSAGES, FEED_MESSAGES, [*FEED_MESSAGES, LATE_MESSAGE]:
        daily.daily_discovery(spark, write_feed(messages), **outputs)
    files = {path.name: path.read_text() for path in (tmp_path / "folder").iterdir()}
    assert len(files) == 4
    assert [
        *by_definition.read_pnml(files["1970-01-01.pnml"]).transitions.values()
    ] == [*"abc"]
    for target, suffix in ("model_target", "pnml"), ("image_target", "dot"):
        latest_df = get_latest_per_key(open_topic(spark, outputs[target]).read())
        assert collect_sorted_rows(latest_df, "msg_key", "msg_value", "n_versions") == [
            ("1970-01-01", files[f"1970-01-01.{suffix}"], 2),
            ("1970-01-02", files[f"1970-01-02.{suffix}"], 1),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(outputs["quarantine"]), "msg_value"
    ) == [("oops",)]


def test_strict_mode_fails_before_writing_output(spark, tmp_path, paths, write_feed):
    with pytest.raises(MalformedInputError, match="oops"):
        outputs = paths("events", "quarantine")
        ingest.ingest_case_records(
            spark, write_feed(FEED_MESSAGES), strict=True, **outputs
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in.parquet"]


def test_overlapping_loads_are_deduplicated(spark, tmp_path, paths, write_feed):
    outputs = paths("events", "quarantine")
    for messages in FEED_MESSAGES, [*FEED_MESSAGES, LATE_MESSAGE], FEED_MESSAGES:
        ingest.ingest_case_records(spark, write_feed(messages), **outputs)
    assert collect_sorted_rows(spark.read.parquet(outputs["events"]), "msg_offset") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(spark.read.parquet(outputs["quarantine"]), "reason") == [
        ("too few fields",)
    ]
    assert (tmp_path / "events/batch=0/day=1970-01-02").is_dir()


def test_refresh_upserts_only_late_days_and_is_idempotent(spark, paths, write_feed):
    source = write_feed([*FEED_MESSAGES, LATE_MESSAGE])
    outputs = paths("nets")
    for _ in range(2):
        report_df = daily.refresh_late_days(spark, source, **outputs)
        assert collect_sorted_rows(report_df) == [
            ("1970-01-01", 2, 1, ("([b],[c])",), ())
        ]
    assert collect_sorted_rows(
        spark.read.parquet(outputs["nets"]), "batch", "day", "n_events"
    ) == [
        (0, "1970-01-01", 2),
        (0, "1970-01-02", 1),
        (1, "1970-01-01", 3),
    ]


def test_publishing_keyed_lines_is_idempotent(spark, tmp_path, paths):
    lines = enumerate(["k:1", "no colon", "k:1", None])
    source = write_rows(tmp_path / "lines.parquet", list(lines), LINE_COLUMNS)
    outputs = paths("target", "quarantine")
    with pytest.raises(MalformedInputError):
        publish.publish_keyed_lines(spark, source, strict=True, **outputs)
    for _ in range(2):
        publish.publish_keyed_lines(spark, source, **outputs)
    assert collect_sorted_rows(
        open_topic(spark, outputs["target"]).read(), "msg_value"
    ) == [("1",), ("1",)]
    assert collect_sorted_rows(
        spark.read.parquet(outputs["quarantine"]), "line_no"
    ) == [(1,), (3,)]


def test_quarantines_rows_that_wire_format_cannot_encode(spark, tmp_path, paths):
    rows = [
        (1, "log", "c", "a", 0, 0),
        (2, "log", "c,d", "a", 0, 0),
        (3, "log", "c", "a", None, 0),
    ]
    outputs = paths("case_target", "log_target", "quarantine")
    source = write_rows(tmp_path / "in.parquet", rows, ARCHIVE_COLUMNS)
    publish.publish_archive(spark, source, **outputs)
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(outputs["quarantine"]), "seq", "wire_format"
    )
    assert quarantined_rows == [(2, "log_keyed"), (3, "case_keyed"), (3, "log_keyed")]


def test_pack_entries_quarantines_values_containing_pipe_delimiter(
    spark, paths, write_feed
):
    outputs = paths("target", "quarantine")
    source = write_feed([(0, "k", "a"), (0, "k", "b|c"), (1, "k", "d")])
    publish.pack_entries(spark, source, size_ms=5, advance_ms=5, **outputs)
    packed_df = open_topic(spark, outputs["target"]).read()
    assert collect_sorted_rows(packed_df, "msg_key", "msg_value") == [("k[0,5)", "a|d")]
    assert collect_sorted_rows(
        spark.read.parquet(outputs["quarantine"]), "msg_value"
    ) == [("b|c",)]


def test_weekly_loads_resume_after_failure_and_handle_mid_trace_inserts(
    spark, tmp_path, paths
):
    rows = [
        (1, "log", "c", "a", 0, 0),
        (3, "log", "c", "c", 0, 0),
        (4, "quiet", "c", "a", 0, 0),
    ]
    rows += [(2, "log", "c", "b", 0, 7 * DAY_MS), (5, "new", "c", "a", 0, 8 * DAY_MS)]
    outputs = paths("folder")

    def run_load(n_rows):
        source = write_rows(tmp_path / "in.parquet", rows[:n_rows], ARCHIVE_COLUMNS)
        return incremental.weekly_discovery(spark, source, **outputs)

    assert run_with_injected_failures(lambda: run_load(4), {4, 7, 9}) == 3
    assert collect_sorted_rows(run_load(5), "week_start", "log_id", "places.name") == [
        ("1969-12-29", "log", ("([a],[c])",)),
        ("1969-12-29", "quiet", ()),
        ("1970-01-05", "log", ("([a],[b])", "([b],[c])")),
        ("1970-01-05", "new", ()),
    ]
    miner = incremental.IncrementalMiner(spark, outputs["folder"])
    events_df = read_logs(spark, str(tmp_path / "in.parquet")).events
    miner.apply(events_df.filter("arrival_ms = 0"), load=0)
    assert collect_sorted_rows(miner.nets.read(), "n_events") == [(1,), (1,), (3,)]
    with pytest.raises(ValueError, match="out of turn"):
        miner.apply(events_df, load=1)


def test_cli_discovers_nets_from_variant_files_end_to_end(spark, tmp_path):
    file_contents = {
        "a empty.txt": b"",
        "b%é.txt": b"2x p a b d\r\n\r\nnote\r\n1x q a  c d ",
    }
    (tmp_path / "files").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "files" / name).write_bytes(content)
    for command in [
        "publish-variant-logs --source @/files --text-folder --target @/feed --report @/report"
        " --first-day 1970-01-01",
        "hopping-discovery-stream --source @/feed --target @/models --nets @/nets --strict"
        " --quarantine @/bad --checkpoint @/state --size-ms 5000 --advance-ms 5000",
    ]:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
    feed_df = open_topic(spark, f"{tmp_path}/feed").read()
    first_record = feed_df.orderBy("msg_partition", "msg_offset").first()
    assert (first_record.msg_key, first_record.msg_value) == (
        "1_b%é.txt",
        f"p.1.1,{DAY_MS + 28_799_000},a",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"), "line_no") == [
        (3,)
    ]
    nets_df = KeyedTable(spark, f"{tmp_path}/nets", ["model_key"]).read()
    assert collect_sorted_rows(nets_df, "n_events", "places.name") == [
        (9, ("([a],[b, c])", "([b, c],[d])"))
    ]


def test_reads_all_files_including_hidden_and_empty(spark, tmp_path):
    file_contents = {
        "_a.txt": "1x p a",
        ".b": "1x p b",
        "c._COPYING_": "1x p c",
        "d[1].txt": "",
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_text(content)
    assert (
        dict(read_variant_texts(spark, str(tmp_path), text_folder=True).collect())
        == file_contents
    )


def test_weekly_loads_scan_archive_once(spark, tmp_path, monkeypatch):
    rows = [(seq, "log", str(seq // 7), "a", 0, seq * DAY_MS) for seq in range(15)]
    source = write_rows(tmp_path / "in.parquet", rows, ARCHIVE_COLUMNS)
    archive_df, row_counter = with_row_counter(read_archive(spark, source))
    monkeypatch.setattr("traceloom.sources.inputs.read_archive", lambda *_: archive_df)
    assert (
        incremental.weekly_discovery(spark, source, str(tmp_path / "out")).count() == 3
    )
    assert row_counter.value == len(rows)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
