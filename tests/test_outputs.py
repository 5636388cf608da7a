import pytest

from tests.comparing import collect_sorted_rows
from tests.interrupting import run_with_injected_failures
from traceloom.functions.text import safe_file_name
from traceloom.jobs.fan_out import run_concurrent_writes
from traceloom.operators.records import RECORD_ID, get_latest_per_key
from traceloom.sources.files import FileFolder
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.sources.topics import open_topic


def pairs(spark, **values):
    rows_sql = ", ".join(f"('{key}', '{value}')" for key, value in values.items())
    return spark.sql(f"VALUES {rows_sql} AS pairs(msg_key, msg_value)")


def test_batch_append_is_atomic_and_idempotent_for_plain_parquet_readers(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    assert table.read() is None
    assert (
        run_with_injected_failures(lambda: table.append(pairs(spark, a=1), 5), {1}) == 1
    )
    table.append(pairs(spark, a=1), 5)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [("a", "1", 5)]


def test_append_load_skips_duplicate_loads_and_appends_new_ones(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    loads = [pairs(spark, a=1, b=2), pairs(spark, a=1), pairs(spark, b=2, a=1)]
    assert [table.append_load(load) for load in loads] == [0, 1, 0]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=0", "batch=1"]


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["msg_key"], snapshot_every=2)
    for batch_id, values in enumerate(
        [{"a": 0, "b": 0}, {"a": 1}, {"c": 2}, {"b": 3}, {"a": 4}]
    ):
        table.upsert(pairs(spark, **values), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", "4"), ("b", "3"), ("c", "2")]
    assert not any("batch=0" in path for path in table.read().inputFiles())
    historical_df = table.read(before=3, matching=pairs(spark, a=9, b=9))
    assert collect_sorted_rows(historical_df) == [("a", "1"), ("b", "0")]


def test_publish_changes_skips_unchanged_values(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    for value in 1, 1, 2, 1:
        topic.publish_changes(pairs(spark, changing=value, steady=0))
    latest_df = get_latest_per_key(topic.read()).select(
        "msg_key", "msg_value", "n_versions"
    )
    assert collect_sorted_rows(latest_df) == [("changing", "1", 3), ("steady", "0", 1)]


def test_topic_preserves_record_order_for_hot_key(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    for start_id in 0, 500:
        ids_df = spark.range(start_id, start_id + 500).repartition(5)
        topic.publish_load(
            ids_df.selectExpr("'k' msg_key", "string(id) msg_value", "id"), ["id"]
        )
    records = topic.read().orderBy("arrival_ts", *RECORD_ID).collect()
    assert [int(record.msg_value) for record in records] == list(range(1000))
    assert (
        len({(record.msg_partition, record.msg_offset) for record in records}) == 1000
    )


def test_safe_file_names_prevent_path_traversal(spark, tmp_path):
    output_dir = tmp_path / "new 100% folder"
    records_df = pairs(spark, **{"../up": "x", "_é.": ""})
    files_df = records_df.select(safe_file_name("msg_key", ".gz"), "msg_value").toDF(
        "file_name", "content"
    )
    FileFolder(spark, str(output_dir)).save(files_df)
    saved_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert saved_files == {
        output_dir / "%2E%2E%2Fup.gz": b"x",
        output_dir / "%5F%C3%A9%2E.gz": b"",
    }


def test_concurrent_writes_all_finish_and_propagate_failure(spark):
    written_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrent_writes(
            spark, lambda: 1 / 0, lambda: written_counts.append(spark.range(3).count())
        )
    assert written_counts == [3]
