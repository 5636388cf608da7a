"""Tests for parsing published PNML models and checking trace conformance against them."""

import random

import pytest

from tests import by_definition
from tests.building import (
    ARCHIVE_COLUMNS,
    make_event_logs,
    make_models_df,
    make_pnml,
    make_records_df,
    make_arrow_table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.measuring import get_executed_plan, stored_plans
from tests.odd_tables import random_net
from traceloom.operators import alignment, models, nets, replay, state_space
from traceloom.operators.alpha import discover_nets
from traceloom.operators.logs import EventLogs
from traceloom.scaling.limits import (
    ALIGNED_MARKINGS,
    GRAPH_EDGES,
    GROUP_ROWS,
    PIECE_EVENTS,
    SMALL_BYTES,
)
from traceloom.session import session_settings

SINGLE_TRANSITION_NET = {"a": (["Start"], ["End"])}


def parse_documents(spark, documents):
    return models.parse_models(
        make_records_df(spark, [(0, "k", text) for text in documents])
    )


def test_invalid_models_report_rejection_reason(spark):
    # These malformed documents are synthetic test data.
    expected_reasons = {
        "<other/>": "no pnml/net/page",
        make_pnml(SINGLE_TRANSITION_NET)[:-3]: "not well-formed XML",
        make_pnml(SINGLE_TRANSITION_NET) * 2: "not well-formed XML",
        make_pnml(
            SINGLE_TRANSITION_NET, '<place id="t0"/>'
        ): "missing or repeated node id",
        make_pnml(SINGLE_TRANSITION_NET, '<place id="p"/>'): "node without a name",
        make_pnml({**SINGLE_TRANSITION_NET, "b": ([], [])}).replace(
            ">b<", ">a<"
        ): "repeated transition name",
        make_pnml(SINGLE_TRANSITION_NET).replace(
            ">End<", ">end<"
        ): "not one Start and one End",
        make_pnml(
            SINGLE_TRANSITION_NET, '<arc source="t0" target="p"/>'
        ): "arc to a missing node",
        make_pnml(
            SINGLE_TRANSITION_NET, '<arc source="Start" target="End"/>'
        ): "arc between nodes of one kind",
    }
    invalid_df = models.get_invalid_models(parse_documents(spark, expected_reasons))
    assert (
        dict(collect_sorted_rows(invalid_df, "msg_value", "reason")) == expected_reasons
    )


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16", "Shift_JIS"])
def test_parsing_ignores_encoding_namespace_graphics_and_duplicate_arcs(
    spark, encoding
):
    extra_xml = (
        '\n <arc source="Start" target="t0"/> <graphics><position x="1"/></graphics>'
    )
    document = make_pnml({" é & ": (["Start"], ["End"])}, extra_xml).replace(
        ">1<", ">1.5<"
    )
    document = (
        f'<?xml version="1.0" encoding="{encoding}"?><pnml xmlns="urn:test">'
        + document[6:]
    )
    parsed_df = parse_documents(spark, [document])
    assert collect_sorted_rows(
        models.extract_model_nodes(parsed_df), "name", "initial_tokens", "targets"
    ) == [
        (" é & ", 0, ("End",)),
        ("End", 0, ()),
        ("Start", 0, ("t0",)),
    ]
    assert collect_sorted_rows(models.extract_model_arcs(parsed_df), "source_id") == [
        ("Start",),
        ("t0",),
    ]


def test_log_fits_discovered_net_after_pnml_round_trip(spark):
    special_chars = "<\r\n\t&'\">"
    logs = make_event_logs(
        spark,
        {
            "k": [
                ["a", special_chars, "c", "d"],
                ["a", "c", special_chars, "d"],
                ["a", "Start", "d"],
            ]
        },
    )
    document = nets.nets_to_pnml(discover_nets(logs), logs.keys).first().pnml
    models_df = models.get_latest_models(parse_documents(spark, [document]))
    assert (
        collect_sorted_rows(
            replay.replay_tokens(logs, models_df), "n_unknown", "fitness"
        )
        == [(0, 1)] * 3
    )


def test_aligns_net_with_thousands_of_markings_without_product_graph(
    spark, monkeypatch
):
    monkeypatch.delattr(alignment, "_align_by_joins")
    names = "bcdefghijklmn"
    net = {name: ([f"{name}0"], [f"{name}1"]) for name in names}
    net |= {
        "a": (["Start"], [f"{n}0" for n in names]),
        "z": ([f"{n}1" for n in names], ["End"]),
    }
    logs = make_event_logs(spark, {"log": [f"a{names[::-1]}z", f"a{names[2:]}xz", "z"]})
    costs_df = alignment.alignment_costs(logs, make_models_df(spark, {"log": net}))
    assert collect_sorted_rows(costs_df, "cost") == [(0,), (3,), (14,)]


def test_precision_replays_once_with_single_window_shuffle(spark, set_limit):
    set_limit(SMALL_BYTES, 1)
    logs = make_event_logs(spark, {"log": ["a", "aa"]})
    models_df = make_models_df(spark, {"log": SINGLE_TRANSITION_NET})
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, stored_plans() as plans:
        plans.append(get_executed_plan(replay.model_precision(logs, models_df)))
    [replay_plan] = [plan for plan in plans if "AS balance" in plan]
    # Joining events to their token moves takes two shuffles; all window functions share the third.
    assert replay_plan.count("Exchange") == 3
    assert not any("Join" in plan for plan in plans if "Sample" in plan)


@pytest.mark.parametrize(
    "group_rows", [1_000, 4], ids=["whole traces", "sliced traces"]
)
def test_precision_handles_edge_case_rows_and_nets(spark, set_limit, group_rows):
    set_limit(SMALL_BYTES, 1)
    set_limit(GROUP_ROWS, group_rows)
    net = {
        "a": (["Start"], ["p", "q"]),
        "b": (["p"], ["p"]),
        "c": (["p", "q"], ["Start"]),
        "d": ([], []),
        "e": ([], ["q"]),
    }
    nets_by_log = {"log": net, "bare": {}, "unused": net}
    traces = {
        "log": ["abcdeac" * 12 + "ca", "axc", "ayc", "c"],
        "bare": ["a"],
        "no net": ["a"],
    }
    events_df = make_event_logs(spark, traces).events
    invalid_rows = [
        (None, "c", "a"),
        ("log", None, "a"),
        ("log", "", "a"),
        ("log", "case-0", None),
    ]
    invalid_rows = make_arrow_table(
        [(-1, *row, 0, 0) for row in invalid_rows], ARCHIVE_COLUMNS
    )
    events_df = events_df.union(events_df.filter("activity = 'b'"))
    events_df = events_df.unionByName(
        spark.createDataFrame(invalid_rows), allowMissingColumns=True
    )

    traces_with_duplicates = [trace.replace("b", "bb") for trace in traces["log"]]
    expected = by_definition.compute_precision(
        by_definition.read_pnml(make_pnml(net)), traces_with_duplicates
    )
    precision_df = replay.model_precision(
        EventLogs.from_archive(events_df), make_models_df(spark, nets_by_log)
    )
    assert_same_rows(precision_df.collect(), [("log", *expected), ("bare", 0, 0, None)])


class TestOnRandomNets:
    @pytest.fixture(scope="class")
    @staticmethod
    def sample(spark):
        """Generate 60 random nets, both sound and unsound, with fitting and non-fitting traces."""
        rng = random.Random(4)
        nets_by_log = {str(n): random_net(rng) for n in range(60)}
        traces = {
            log: [
                "abcd",
                "abcd",
                "acbebd",
                ["a", *rng.choices("abcdex", k=rng.randrange(20))],
            ]
            for log in nets_by_log
        }
        parsed_nets = {
            log: by_definition.read_pnml(make_pnml(net))
            for log, net in nets_by_log.items()
        }
        return (
            make_event_logs(spark, traces),
            make_models_df(spark, nets_by_log),
            traces,
            parsed_nets,
        )

    def test_soundness_matches_reference(self, sample):
        _, models_df, _, parsed_nets = sample
        expected = [
            (log, *by_definition.compute_soundness(net))
            for log, net in parsed_nets.items()
        ]
        assert {row[-1] for row in expected} == {True, False, None}
        assert_same_rows(state_space.check_soundness(models_df).collect(), expected)

    def test_token_replay_matches_reference(self, sample):
        logs, models_df, traces, parsed_nets = sample
        expected = [
            (log, f"case-{n}", *by_definition.replay(parsed_nets[log], trace))
            for log in traces
            for n, trace in enumerate(traces[log])
        ]
        assert_same_rows(replay.replay_tokens(logs, models_df).collect(), expected)

    def test_precision_matches_reference(self, sample):
        logs, models_df, traces, parsed_nets = sample
        expected = [
            (log, *by_definition.compute_precision(parsed_nets[log], traces[log]))
            for log in traces
        ]
        assert_same_rows(replay.model_precision(logs, models_df).collect(), expected)

    @pytest.mark.parametrize("most_moves", [1_000, 1], ids=["along moves", "by joins"])
    def test_alignment_matches_reference_for_chunked_traces_and_large_nets(
        self, sample, set_limit, most_moves
    ):
        logs, models_df, traces, parsed_nets = sample
        set_limit(GRAPH_EDGES, most_moves)
        set_limit(PIECE_EVENTS, 2)
        set_limit(ALIGNED_MARKINGS, 6)
        expected = [
            (
                log,
                f"case-{n}",
                len(trace),
                by_definition.alignment_cost(parsed_nets[log], trace),
            )
            for log in traces
            for n, trace in enumerate(traces[log])
        ]
        aligned_logs = {log for log, *_, cost in expected if cost is not None}
        assert {
            len(by_definition.build_reachability_graph(parsed_nets[log])) > 6
            for log in aligned_logs
        } == {True, False}
        assert_same_rows(alignment.alignment_costs(logs, models_df).collect(), expected)
