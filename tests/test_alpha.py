import random
from itertools import pairwise
from xml.etree import ElementTree

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_definition
from tests.building import make_event_logs
from tests.comparing import collect_sorted_rows
from tests.measuring import get_executed_plan
from traceloom.operators import alpha, nets
from traceloom.operators.font import rasterize_text
from traceloom.operators.logs import EventLogs
from traceloom.operators.pictures import draw_nets, compute_layout
from traceloom.operators.relations import build_step_table
from traceloom.scaling.limits import SEARCH_PAIRS
from traceloom.scaling.scratch import materialize

# Each case is (variants, expected places as inputs>outputs, expected arc count), with one letter per
# activity. Short loops, non-local choices and skips cover known limitations of the Alpha algorithm.
TEXTBOOK_CASES = {
    "choice": ("abcd acbd aed", "a>be a>ce be>d ce>d", 14),
    "redo": (
        "abcd acbd abcefbcd abcefcbd acbefbcd acbefbcefcbd",
        "af>b af>c b>de c>de e>f",
        16,
    ),
    "long loop": (
        "abcdefbdceg abdceg abcdefbcdefbdceg",
        "af>b b>c b>d c>e d>e e>fg",
        16,
    ),
    "two starts": ("acd bcd ace bce", "ab>c c>de", 10),
    "loop beside": (
        "abef abecdbf abcedbf abcdebf aebcdbf",
        "a>e ad>b b>cf c>d e>f",
        14,
    ),
    "redundant": ("aceg aecg bdfg bfdg", "a>c a>e b>d b>f cd>g cf>g de>g ef>g", 23),
    "self loop": ("ac abc abbc abbbbc", "a>c", 4),
    "short loop": ("abd abcbd abcbcbd", "a>b b>d", 6),
    "far choice": ("acd bce", "ab>c c>de", 10),
    "repeat": ("aa", "", 2),
    "skip": ("abc ac", "a>b a>c b>c", 8),
    "rare": ("acd " * 99 + "bcd ace ace " + "bce " * 98, "ab>c c>de", 10),
    "one event": ("a", "", 2),
}


def test_discovers_expected_nets_for_textbook_logs(spark):
    logs = make_event_logs(
        spark,
        {log_id: traces.split() for log_id, (traces, _, _) in TEXTBOOK_CASES.items()},
    )
    nets_df = materialize(alpha.discover_nets(logs))
    arc_counts = dict(
        collect_sorted_rows(nets.nets_to_dot(nets_df, logs.keys), "log_id", "n_arcs")
    )
    assert arc_counts.keys() == TEXTBOOK_CASES.keys()
    for net in nets_df.collect():
        _, places, n_arcs = TEXTBOOK_CASES[net.log_id]
        expected_names = sorted(
            by_definition.name_of(*place.split(">")) for place in places.split()
        )
        assert ([place.name for place in net.places], arc_counts[net.log_id]) == (
            expected_names,
            n_arcs,
        )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.text("abcdefg", min_size=2, max_size=3), min_size=1, max_size=12))
def test_place_search_matches_reference_without_duplicates(traces):
    src, dst = zip(*{pair for trace in traces for pair in pairwise(trace)})
    actual = [
        tuple(map(tuple, place))
        for place in alpha._find_places_in_unit(src, dst, [True] * len(src))
    ]
    assert sorted(actual) == sorted(by_definition.alpha_places(traces))


def test_places_match_reference_when_logs_are_split_into_work_units(spark, set_limit):
    rng = random.Random(3)
    traces = {
        str(n): [rng.choices("abcdefgh", k=2) for _ in range(n % 20 + 1)]
        for n in range(200)
    }
    set_limit(SEARCH_PAIRS, 3)
    places_df = alpha.discover_places(make_event_logs(spark, traces))
    expected = [
        (log_id, *p)
        for log_id in traces
        for p in by_definition.alpha_places(traces[log_id])
    ]
    assert collect_sorted_rows(places_df, "log_id", "inputs", "outputs") == sorted(
        expected
    )


def test_small_logs_use_single_scan_and_match_split_result(spark, set_limit):
    rng = random.Random(5)
    traces = {
        str(n): [rng.choices("abcdé😀", k=n % 4 + 1) for _ in range(n)]
        for n in range(30)
    }
    steps_df = materialize(build_step_table(make_event_logs(spark, traces)))
    unsplit_df = alpha.nets_from_steps(steps_df, ["log_id"])
    assert (
        get_executed_plan(unsplit_df).count("FileScan")
        == get_executed_plan(unsplit_df).count("Exchange")
        == 1
    )
    set_limit(SEARCH_PAIRS, 3)
    assert sorted(unsplit_df.collect()) == sorted(
        alpha.nets_from_steps(steps_df, ["log_id"]).collect()
    )


def test_wide_choice_is_mined_but_candidate_enumeration_raises(spark):
    inputs = [f"a{n:02}" for n in range(60)]
    outputs = [f"b{n:02}" for n in range(60)]
    logs = make_event_logs(spark, {"wide": [[a, b] for a in inputs for b in outputs]})
    places_df = materialize(alpha.discover_places(logs))
    assert collect_sorted_rows(places_df, "inputs", "outputs") == [
        (tuple(inputs), tuple(outputs))
    ]
    with pytest.raises(alpha.TooManyCandidatesError, match="120 activities"):
        alpha.enumerate_candidate_places(places_df, logs.keys)


def test_nodes_with_duplicate_names_get_distinct_ids_and_positions(spark):
    logs = make_event_logs(
        spark, {"log": [["Start", "a", "a, b", "End"], ["a", "End"], ["b", "End"]]}
    )
    extra_logs = make_event_logs(spark, {"log": [[], [], [], ["b", "a, b"]]})
    steps_df = materialize(
        build_step_table(logs.with_events(logs.events.union(extra_logs.events)))
    )
    nodes = nets.nodes_from_steps(steps_df, logs.keys).collect()
    names_by_id = {node.node_id: node.name for node in nodes}
    assert len(names_by_id) == len(nodes)
    assert [
        list(names_by_id.values()).count(n) for n in ("([a, b],[End])", "Start")
    ] == [2, 2]

    arcs_df = materialize(nets.arcs_from_steps(steps_df, logs.keys))
    for arc in arcs_df.collect():
        assert (names_by_id[arc.source_id], names_by_id[arc.target_id]) == (
            arc.source_name,
            arc.target_name,
        )

    positions = {
        node.node_id: (node.y, node.x)
        for node in compute_layout(steps_df, arcs_df, logs.keys).collect()
    }
    assert positions.keys() == names_by_id.keys() and len(
        set(positions.values())
    ) == len(positions)
    assert (min(positions, key=positions.get), max(positions, key=positions.get)) == (
        "start",
        "end",
    )
    assert all(0 < coord < 1 for point in positions.values() for coord in point)


def test_pnml_has_standard_structure_and_is_independent_of_row_order(spark):
    logs = make_event_logs(spark, {"one": ["ab", "ac"], "other": ["ac", "ab", "ab"]})
    pnml_df = nets.nets_to_pnml(alpha.discover_nets(logs), logs.keys)
    [(document,)] = set(collect_sorted_rows(pnml_df, "pnml"))
    [net] = ElementTree.fromstring(document)
    assert net.get("id") == "net1" and net.get("type").endswith(
        "/grammar/pnmlcoremodel"
    )
    assert [child.tag for child in net] == ["name", "page", "finalmarkings"]
    assert net.findtext("name/text") == "Petri net (Alpha)"
    arcs = net.findall("page[@id='n0']/arc")
    assert {
        (arc.findtext("name/text"), arc.findtext("arctype/text")) for arc in arcs
    } == {("1", "normal")}
    ids = [element.get("id") for element in net.iter() if "id" in element.attrib]
    assert len(ids) == len(set(ids)) == 14


def test_discovery_supports_custom_schema_and_classifier(spark):
    rows = [(1, 7, 2, "pay", "web"), (1, 7, 1, "pay", "shop"), (1, 7, 3, "pay", None)]
    schema = "site long, user long, at long, did string, via string"
    events_df = spark.createDataFrame([*rows, (None, 7, 4, "pay", "web")], schema)
    logs = EventLogs.from_table(
        events_df, ["site"], "user", "did", ["at"], attributes=["via"]
    )
    nets_df = alpha.discover_nets(
        logs, classifier=lambda activity: F.concat(activity, F.lit("@"), "via")
    )
    [net] = collect_sorted_rows(nets_df, "site", "n_events", "places.name")
    assert net == (1, 2, ("([pay@shop],[pay@web])",))


def test_image_numbers_each_transition_and_legend_preserves_exact_names(spark):
    names = ["receive " + "x" * 300 + suffix for suffix in "12"] + [
        "pay",
        "Pay",
        "付款",
        "付清",
    ]
    logs = make_event_logs(spark, {"log": [[name] for name in names]})
    image_row = draw_nets(materialize(build_step_table(logs)), logs.keys).first()
    assert image_row.legend == sorted(names)
    foreground_mask = by_definition.read_png(image_row.png) == 1
    for label in "1 Pay", "2 pay", "3", "4", "5 ??", "6 ??":
        glyphs = np.pad(rasterize_text(label), 1)
        windows = np.lib.stride_tricks.sliding_window_view(
            foreground_mask, glyphs.shape
        )
        assert (windows == glyphs).all(axis=(2, 3)).sum() == 1
