"""Tests for the files written by the XES export."""

from xml.etree import ElementTree

from tests.building import ARCHIVE_COLUMNS, write_rows
from traceloom.jobs.archive import export_xes

EDGE_CASE_NAMES = ["log", "LOG", "../up", ".hidden", "é" * 400, '<a b="c">\t&\r\n']


def test_exports_one_complete_file_per_log_and_overwrites_on_rerun(spark, tmp_path):
    folder = tmp_path / "out"
    for n_cases in 1, 25_000:
        cases = [(log_id, "c") for log_id in EDGE_CASE_NAMES] + [
            ("large", f"c{n}") for n in range(n_cases)
        ]
        rows = [(seq, *case, "a", -0.5, 0) for seq, case in enumerate(cases)]
        source = write_rows(tmp_path / f"{n_cases}.parquet", rows, ARCHIVE_COLUMNS)
        row_by_log_id = {
            row.log_id: row for row in export_xes(spark, source, str(folder)).collect()
        }

    assert {path.name for path in folder.iterdir()} == {
        row.file_name for row in row_by_log_id.values()
    }
    assert row_by_log_id.keys() == {*EDGE_CASE_NAMES, "large"}
    for log_id, row in row_by_log_id.items():
        content = (folder / row.file_name).read_bytes()
        root = ElementTree.fromstring(content)
        header = {item.get("key"): item.get("value") for item in root.findall("string")}
        assert root.tag == "log" and header == {
            "concept:name": log_id,
            "lifecycle:model": "standard",
        }
        assert [e.get("prefix") for e in root.iter("extension")] == [
            "time",
            "lifecycle",
            "concept",
        ]
        assert root.find("classifier").get("keys") == "concept:name"
        assert len(root.findall("trace")) == (25_000 if log_id == "large" else 1)
        assert (
            root.find("trace/event/date").get("value")
            == "1969-12-31T23:59:59.999+00:00"
        )
        assert row.trace_xml.encode() in content
