"""Result checks for the built-in queries, valid for any data directory.

Each query is verified against its reference SQL, a check registered in this module, or both.
"""

import importlib
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
from pyspark.sql import SparkSession

from tests import by_definition, process_trees
from tests.comparing import assert_same_rows, run_sql
from traceloom.functions.times import day_start_ms
from traceloom.plans import dataset_sql, discovery_sql
from traceloom.plans.catalog import get_all_queries
from traceloom.plans.learning import CUTOFF_DAY

RESULT_CHECKS = {}
CUTOFF_MS = day_start_ms(CUTOFF_DAY)


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_module = importlib.import_module(f"{get_all_queries()[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def verify_query(spark: SparkSession, name: str, data_dir: Path) -> int:
    """Run a query, assert that its result is correct and return the row count."""
    statement = get_reference_sql(name)
    assert statement or name in RESULT_CHECKS
    result_df = get_all_queries()[name](spark, str(data_dir))
    rows = result_df.collect()
    if statement:
        columns, expected = run_sql(data_dir, statement)
        assert columns == result_df.columns or name in RESULT_CHECKS
        assert_same_rows(
            [[row[column] for column in columns] for row in rows], expected
        )
    if name in RESULT_CHECKS:
        RESULT_CHECKS[name](rows, Tables(data_dir))
    return len(rows)


def register_check(*names):
    def decorator(check):
        RESULT_CHECKS.update(dict.fromkeys(names, check))
        return check

    return decorator


class Tables:
    """Lazily loads the tables of a data directory as Python objects."""

    def __init__(self, data_dir: Path):
        self.folder = data_dir

    def sql(self, statement: str) -> list[tuple]:
        return run_sql(self.folder, statement)[1]

    @cached_property
    def traces(self) -> list[tuple]:
        """(log id, case id, activities, event times, is training) per trace, ordered by first seq."""
        return self.sql(f"""WITH {dataset_sql.ARCHIVE}
            SELECT log_id, case_id, list(activity ORDER BY pos), list(event_ms ORDER BY pos),
                   max(arrival_ms) < {CUTOFF_MS}
            FROM archive GROUP BY log_id, case_id ORDER BY min(seq)""")

    @cached_property
    def logs(self) -> dict[str, dict[str, list[str]]]:
        logs = defaultdict(dict)
        for log_id, case_id, activities, *_ in self.traces:
            logs[log_id][case_id] = activities
        return dict(logs)

    @cached_property
    def feed_traces(self) -> list[tuple]:
        """(case id, activities, is training) for each trace in the case event feed."""
        return self.sql(f"""WITH {dataset_sql.CASE_EVENTS}
            SELECT case_id, list(activity ORDER BY arrival), max(arrival_ms) < {CUTOFF_MS}
            FROM case_events GROUP BY case_id""")

    @cached_property
    def models(self) -> list[tuple]:
        """(arrival ms, partition, offset, key, net) for each valid model, in arrival order."""
        records = self.sql(
            """SELECT epoch_ms(arrival_ts), msg_partition, msg_offset, msg_key, msg_value
            FROM model_records WHERE msg_key <> '' ORDER BY 1, 2, 3"""
        )
        parsed_models = [
            (*record[:4], by_definition.read_pnml(record[4])) for record in records
        ]
        return [model for model in parsed_models if model[4] and model[4].is_valid()]

    @cached_property
    def current_nets(self) -> dict[str, by_definition.Net]:
        return {key: net for *_, key, net in self.models}

    def modelled_traces(self):
        for log_id, case_id, trace, *_ in self.traces:
            if log_id in self.current_nets:
                yield log_id, case_id, trace, self.current_nets[log_id]


def _sanitize_xml_text(name: str) -> str:
    return re.sub(
        "[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]", "\ufffd", name
    )


def _assert_net_matches(
    net: by_definition.Net, transitions, starts, ends, places, sanitize=str
) -> None:
    """Assert that the net has the given nodes and that each place's arcs match its name."""
    assert sorted(net.transitions.values()) == sorted(map(sanitize, transitions))
    assert len(set(net.arcs)) == len(net.arcs)
    original_names = {sanitize(name): name for name in transitions}
    actual_places = []
    for place, name in net.places.items():
        inputs = sorted(
            original_names[net.transitions[a]] for a, b in net.arcs if b == place
        )
        outputs = sorted(
            original_names[net.transitions[b]] for a, b in net.arcs if a == place
        )
        actual_places.append((name, by_definition.name_of(inputs, outputs)))
    source_and_sink = [
        ("Start", by_definition.name_of([], starts)),
        ("End", by_definition.name_of(ends, [])),
    ]
    assert sorted(actual_places) == sorted(
        [*source_and_sink, *((sanitize(name), name) for name in places)]
    )


@register_check(
    "daily_discovery",
    "daily_discovery_stream",
    "tumbling_discovery_stream",
    "hopping_discovery_stream",
)
def _check_net_documents(rows, tables):
    for row in rows:
        net = by_definition.read_pnml(row.pnml)
        _assert_net_matches(
            net, row.transitions, row.starts, row.ends, row.places, _sanitize_xml_text
        )
        assert net.tokens == {net.place("Start"): "1"}


@register_check("export_pnml")
def _check_pnml_exports(rows, tables):
    expected_nets = {
        log_id: fields for log_id, _, *fields in tables.sql(discovery_sql.DISCOVER_NETS)
    }
    assert sorted(row.log_id for row in rows) == sorted(expected_nets)
    for log_id, n_places, n_transitions, n_arcs, pnml in rows:
        net = by_definition.read_pnml(pnml)
        _assert_net_matches(net, *expected_nets[log_id], _sanitize_xml_text)
        assert (n_places, n_transitions) == (len(net.places), len(net.transitions))
        assert n_arcs == len(net.arcs)


@register_check("export_dot")
def _check_dot_exports(rows, tables):
    expected_nets = {
        log_id: fields for log_id, _, *fields in tables.sql(discovery_sql.DISCOVER_NETS)
    }
    assert sorted(row.log_id for row in rows) == sorted(expected_nets)
    for log_id, n_nodes, n_arcs, dot in rows:
        net = by_definition.read_dot(dot)
        _assert_net_matches(net, *expected_nets[log_id])
        assert (n_nodes, n_arcs) == (len(net.places | net.transitions), len(net.arcs))


@register_check("net_nodes")
def _check_unique_node_ids(rows, tables):
    assert len({(row.log_id, row.node_id) for row in rows}) == len(rows)


@register_check("net_arcs")
def _check_unique_arcs(rows, tables):
    assert len({(row.log_id, row.source_id, row.target_id) for row in rows}) == len(
        rows
    )


@register_check("render_net_pictures")
def _check_daily_images(rows, tables):
    expected_legends = tables.sql(
        f"""WITH {dataset_sql.CASE_EVENTS}
        SELECT day, list(DISTINCT activity ORDER BY activity) FROM case_events GROUP BY day"""
    )
    assert_same_rows([[row.day, row.legend] for row in rows], expected_legends)
    for row in rows:
        pixels = by_definition.read_png(row.png)
        assert pixels.shape == (800, 800) and len(np.unique(pixels)) == 4
        assert json.dumps(row.legend).encode() in row.png


@register_check("variant_files_discovery")
def _check_variant_file_nets(rows, tables):
    """Check each place against the definition, as wide choices make enumerating all sets infeasible."""
    variants_by_file = defaultdict(list)
    for name, _, n_cases, _, trace in tables.sql(
        f"WITH {dataset_sql.VARIANTS} FROM variants"
    ):
        variants_by_file[name].append((n_cases, trace))
    assert sorted(row.file_name for row in rows) == sorted(variants_by_file)
    for row in rows:
        counts, traces = zip(*variants_by_file[row.file_name])
        follows = {pair for trace in traces for pair in pairwise(trace)}
        assert row.n_cases == sum(counts)
        assert row.transitions == sorted(
            {activity for trace in traces for activity in trace}
        )
        assert [row.starts, row.ends] == [
            sorted({trace[n] for trace in traces}) for n in (0, -1)
        ]
        places = [
            [{*side.split(", ")} for side in name[2:-2].split("],[")]
            for name in row.places
        ]
        for a, b in places:
            extensions = [(a | {x}, b) for x in {*row.transitions} - a]
            extensions += [(a, b | {x}) for x in {*row.transitions} - b]
            assert _is_candidate(a, b, follows)
            assert not any(_is_candidate(*sides, follows) for sides in extensions)
        covered_pairs = {(x, y) for a, b in places for x in a for y in b}
        assert covered_pairs == {
            (x, y) for x, y in follows if _is_candidate({x}, {y}, follows)
        }


def _is_candidate(inputs: set, outputs: set, follows: set) -> bool:
    is_causal = all(
        (a, b) in follows and (b, a) not in follows for a in inputs for b in outputs
    )
    return is_causal and not any(
        {*pair} <= inputs or {*pair} <= outputs for pair in follows
    )


@register_check("import_pnml_models")
def _check_imported_nodes(rows, tables):
    expected = [
        [
            partition,
            offset,
            node,
            key,
            kind,
            name,
            int(net.tokens.get(node, 0)),
            sorted(targets),
        ]
        for _, partition, offset, key, net in tables.models
        for kind, nodes in (("place", net.places), ("transition", net.transitions))
        for node, name in nodes.items()
        for targets in [{b for a, b in net.arcs if a == node}]
    ]
    assert_same_rows(rows, expected)


@register_check("published_model_changes")
def _check_model_versions(rows, tables):
    versions, expected = defaultdict(list), []
    for arrival, _, _, key, net in tables.models:
        rules = net.rules()
        place_signatures = [
            tuple(
                frozenset(name for name in rules if place in rules[name][n])
                for n in (0, 1)
            )
            for place in net.places
        ]
        versions[key].append((arrival, set(rules), set(place_signatures)))
    for key, history in versions.items():
        padded_history = [(None, set(), set()), *history, (None, None, None)]
        for version, (arrival, names, places) in enumerate(history, 1):
            _, old_names, old_places = padded_history[version - 1]
            changed_names = sorted(names - old_names), sorted(old_names - names)
            changed_places = len(places - old_places), len(old_places - places)
            valid_to = padded_history[version + 1][0]
            expected.append(
                [key, version, arrival, valid_to, *changed_names, *changed_places]
            )
    assert_same_rows(rows, expected)


@register_check("net_soundness")
def _check_soundness(rows, tables):
    nets = tables.current_nets
    assert_same_rows(
        rows,
        [(key, *by_definition.compute_soundness(net)) for key, net in nets.items()],
    )


@register_check("token_replay")
def _check_replays(rows, tables):
    expected = [
        (log_id, case_id, *by_definition.replay(net, trace))
        for log_id, case_id, trace, net in tables.modelled_traces()
    ]
    assert_same_rows(rows, expected)


@register_check("model_precision")
def _check_precision(rows, tables):
    expected = [
        (
            log_id,
            *by_definition.compute_precision(
                tables.current_nets[log_id], traces.values()
            ),
        )
        for log_id, traces in tables.logs.items()
        if log_id in tables.current_nets
    ]
    assert_same_rows(rows, expected)


@register_check("alignment_costs")
def _check_alignments(rows, tables):
    expected = [
        (log_id, case_id, len(trace), by_definition.alignment_cost(net, trace))
        for log_id, case_id, trace, net in tables.modelled_traces()
    ]
    assert_same_rows(rows, expected)


@register_check("expected_remaining_steps")
def _check_expected_steps(rows, tables):
    expected = [
        (log_id, activity, *values)
        for log_id, traces in tables.logs.items()
        for activity, values in by_definition.expected_steps(traces.values()).items()
    ]
    assert_same_rows(rows, expected)


@register_check("approx_log_sizes")
def _check_size_estimates(rows, tables):
    assert sorted(row.log_id for row in rows) == sorted(tables.logs)
    for log_id, n_events, approx_cases, approx_variants in rows:
        traces = list(map(tuple, tables.logs[log_id].values()))
        assert n_events == sum(map(len, traces))
        assert math.isclose(approx_cases, len(traces), rel_tol=0.05)
        assert math.isclose(approx_variants, len(set(traces)), rel_tol=0.05)


@register_check("approx_waiting_quantiles")
def _check_wait_estimates(rows, tables):
    statement = f"""WITH {dataset_sql.ARCHIVE}
        SELECT activity, list_sort(list(wait_ms)) FROM archive WHERE wait_ms >= 0 GROUP BY 1"""
    waits = dict(tables.sql(statement))
    assert_same_rows(
        [row[:2] for row in rows], [(name, len(ms)) for name, ms in waits.items()]
    )
    for activity, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in waits[activity][max(min_rank, 1) - 1 : max_rank]


@register_check("frequent_follows_stream")
def _check_heavy_hitters(rows, tables):
    statement = "SELECT previous, activity FROM live WHERE previous IS NOT NULL"
    counts = Counter(tables.sql(f"WITH {dataset_sql.LOG_EVENTS} {statement}"))
    total = counts.total()
    assert {pair for pair, n in counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in rows
    }
    for src, dst, estimate, n_total in rows:
        assert n_total == total and counts[src, dst] >= 0.001 * total
        assert abs(estimate - counts[src, dst]) <= 0.0005 * total


@register_check("sample_cases")
def _check_samples(rows, tables):
    sizes = {log_id: len(traces) for log_id, traces in tables.logs.items()}
    assert Counter(log_id for log_id, _ in {row[:2] for row in rows}) == {
        log_id: min(size, 20) for log_id, size in sizes.items()
    }
    ranks = []
    for log_id, case_id, activities, weight in rows:
        assert activities == tables.logs[log_id][case_id] and weight == max(
            sizes[log_id] / 20, 1
        )
        if sizes[log_id] > 20:
            ranks.append(
                (list(tables.logs[log_id]).index(case_id) + 0.5) / sizes[log_id]
            )
    assert not ranks or abs(statistics.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def _most_frequent_by_context(examples) -> dict:
    """Return the most frequent label for each context, breaking ties by the smallest label."""
    label_counts = defaultdict(Counter)
    for context, label in examples:
        label_counts[context][label] += 1
    return {
        context: max(sorted(counts), key=counts.get)
        for context, counts in label_counts.items()
    }


def _assert_accuracy(
    rows, baseline_preds: list, labels: set, margin: float, enough: int
) -> None:
    assert all(row.predicted in (labels or {None}) for row in rows)
    if len(rows) >= enough:
        baseline = statistics.mean(
            pred == row.actual for pred, row in zip(baseline_preds, rows)
        )
        assert (
            statistics.mean(row.predicted == row.actual for row in rows)
            >= baseline + margin
        )


@register_check("next_activity_prediction")
def _check_next_activities(rows, tables):
    training, expected = [], []
    for log_id, case_id, trace, _, is_train in tables.traces:
        for pos, (activity, next_activity) in enumerate(pairwise(trace), 1):
            if is_train:
                training.append(((log_id, activity), next_activity))
            else:
                expected.append((log_id, case_id, pos, next_activity))
    assert_same_rows([row[:4] for row in rows], expected)
    baseline = _most_frequent_by_context(training)
    baseline_preds = [
        baseline.get((log_id, tables.logs[log_id][case_id][pos - 1]))
        for log_id, case_id, pos, *_ in rows
    ]
    _assert_accuracy(
        rows, baseline_preds, {label for _, label in training}, margin=-0.02, enough=500
    )


@register_check("case_outcome_prediction")
def _check_outcomes(rows, tables):
    traces = [trace for trace in tables.feed_traces if len(trace[1]) >= 4]
    training = [(trace[0], trace[-1]) for _, trace, is_train in traces if is_train]
    held_out = {case_id: trace for case_id, trace, is_train in traces if not is_train}
    assert_same_rows(
        [row[:2] for row in rows], [(case_id, t[-1]) for case_id, t in held_out.items()]
    )
    baseline = _most_frequent_by_context(training)
    baseline_preds = [baseline.get(held_out[row.case_id][0]) for row in rows]
    _assert_accuracy(
        rows, baseline_preds, {label for _, label in training}, margin=0.05, enough=200
    )


@register_check("remaining_time_prediction")
def _check_remaining_times(rows, tables):
    examples = {True: [], False: []}
    for log_id, case_id, _, times, is_train in tables.traces:
        for pos, ms in enumerate(times[:-1], 1):
            if None not in (ms, times[-1]) and ms <= times[-1]:
                examples[is_train].append((log_id, case_id, pos, times[-1] - ms))
    assert_same_rows([row[:4] for row in rows], examples[False])
    assert all(0 <= row.predicted_ms < math.inf for row in rows)
    if len(rows) >= 500:
        baseline_ms = statistics.median(example[3] for example in examples[True])
        median_error = statistics.median(
            abs(row.predicted_ms - row.actual_ms) for row in rows
        )
        assert median_error <= 0.8 * statistics.median(
            abs(baseline_ms - row.actual_ms) for row in rows
        )


@register_check("trace_clustering")
def _check_clusters(rows, tables):
    activity_sets = {
        case_id: frozenset(trace) for case_id, trace, _ in tables.feed_traces
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(case_id, len(s)) for case_id, s in activity_sets.items()],
    )
    assert len({(activity_sets[row.case_id], row.cluster_id) for row in rows}) == len(
        set(activity_sets.values())
    )
    vocabulary = sorted(frozenset().union(*activity_sets.values()))
    vectors = np.array(
        [[name in activity_sets[row.case_id] for name in vocabulary] for row in rows],
        float,
    )
    clusters = np.array([row.cluster_id for row in rows])
    distances = np.array([row.distance for row in rows])
    assert set(clusters) <= set(range(8))
    for cluster in set(clusters):
        members = vectors[clusters == cluster]
        expected_distances = np.linalg.norm(members - members.mean(axis=0), axis=1)
        assert np.allclose(distances[clusters == cluster], expected_distances)
    if len(rows) >= 100:
        assert np.sum(distances**2) <= 0.4 * np.sum(
            (vectors - vectors.mean(axis=0)) ** 2
        )


@register_check("drift_points")
def _check_drift_points(rows, tables):
    assert len({(row.log_id, row.day) for row in rows}) == len(rows)
    for row in rows:
        assert (
            0 < row.n_cases_before <= len(tables.logs[row.log_id]) - row.n_cases_after
        )
        assert row.share_before != row.share_after


@register_check("stable_period_discovery")
def _check_periods_partition_logs(rows, tables):
    for log_id, traces in tables.logs.items():
        periods = [row for row in rows if row.log_id == log_id]
        assert sorted(row.period_no for row in periods) == list(
            range(1, len(periods) + 1)
        )
        assert sum(row.n_events for row in periods) == sum(map(len, traces.values()))
        assert set().union(*(row.transitions for row in periods)) == set().union(
            *traces.values()
        )


@register_check("process_tree_discovery")
def _check_process_trees(rows, tables):
    assert sorted(row.log_id for row in rows) == sorted(tables.logs)
    margins = [
        process_trees.check_mined_tree(row, list(tables.logs[row.log_id].values()))
        for row in rows
    ]
    assert len(margins) < 20 or statistics.fmean(margins) >= -0.05


@register_check("export_xes_logs")
def _check_xes_traces(rows, tables):
    def parse_attributes(element):
        entries = [
            (c.tag, c.get("key"), c.get("value")) for c in element if c.tag != "event"
        ]
        parsers = {"string": str, "date": datetime.fromisoformat}
        return {key: parsers[tag](value) for tag, key, value in entries}

    def make_expected_event(activity, ms):
        attributes = {
            "concept:name": _sanitize_xml_text(activity),
            "lifecycle:transition": "complete",
        }
        if ms is not None:
            attributes["time:timestamp"] = datetime.fromtimestamp(0, UTC) + timedelta(
                milliseconds=ms
            )
        return attributes

    rows_by_case = {(row.log_id, row.case_id): row for row in rows}
    assert len(rows) == len(tables.traces)
    assert len({row.file_name.lower() for row in rows}) == len(tables.logs)
    for log_id, case_id, activities, times, _ in tables.traces:
        trace = ElementTree.fromstring(rows_by_case[log_id, case_id].trace_xml)
        assert rows_by_case[log_id, case_id].n_events == len(activities)
        assert parse_attributes(trace) == {"concept:name": _sanitize_xml_text(case_id)}
        assert list(map(parse_attributes, trace.findall("event"))) == list(
            map(make_expected_event, activities, times)
        )
