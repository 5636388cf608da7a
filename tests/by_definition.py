"""Brute-force Python reference implementations for results that SQL cannot express."""

import re
import struct
import zlib
from collections import Counter, deque
from dataclasses import dataclass
from itertools import combinations, pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np


def alpha_places(traces) -> set[tuple]:
    """Return the maximal Alpha Miner place candidates by testing every pair of activity sets."""
    follows = {pair for trace in traces for pair in pairwise(trace)}
    activities = sorted({activity for trace in traces for activity in trace})
    independent_sets = [
        members
        for size in range(1, len(activities) + 1)
        for members in combinations(activities, size)
        if not any((x, y) in follows for x in members for y in members)
    ]
    candidates = [
        (inputs, outputs)
        for inputs in independent_sets
        for outputs in independent_sets
        if all(
            (a, b) in follows and (b, a) not in follows for a in inputs for b in outputs
        )
    ]
    return {
        (a, b)
        for a, b in candidates
        if not any(
            (a, b) != (x, y) and {*a} <= {*x} and {*b} <= {*y} for x, y in candidates
        )
    }


def name_of(inputs, outputs) -> str:
    return f"([{', '.join(inputs)}],[{', '.join(outputs)}])"


@dataclass
class Net:
    """A Petri net with node names keyed by id, arcs and an initial marking."""

    places: dict[str, str]
    transitions: dict[str, str]
    arcs: list[tuple[str, str]]
    tokens: dict[str, str]

    def place(self, name: str) -> str:
        return next(node_id for node_id, label in self.places.items() if label == name)

    def rules(self) -> dict[str, tuple[Counter, Counter]]:
        """Map each transition name to the tokens it consumes (preset) and produces (postset)."""
        return {
            name: (
                Counter({source for source, target in self.arcs if target == node_id}),
                Counter({target for source, target in self.arcs if source == node_id}),
            )
            for node_id, name in self.transitions.items()
        }

    def is_valid(self) -> bool:
        name_counts = Counter(self.places.values())
        return (
            all([*name_counts, *self.transitions.values()])
            and name_counts["Start"] == name_counts["End"] == 1
            and len(set(self.transitions.values())) == len(self.transitions)
            and all({*arc} & self.places.keys() for arc in self.arcs)
            and all({*arc} & self.transitions.keys() for arc in self.arcs)
        )


def read_pnml(document: str | None) -> Net | None:
    """The net in a document, or None if it is not well-formed XML with distinct node ids."""
    try:
        root = minidom.parseString(re.sub(r"^<\?xml.*?\?>", "", document or ""))
    except ExpatError:
        return None

    def get_texts(tag: str, child_tag: str) -> dict[str, str]:
        return {
            node.getAttribute("id"): "".join(
                text_node.data
                for child in node.getElementsByTagName(child_tag)
                for text_node in child.getElementsByTagName("text")[0].childNodes
            )
            for node in root.getElementsByTagName(tag)
        }

    places = get_texts("place", "name")
    transitions = get_texts("transition", "name")
    n_nodes = len(
        root.getElementsByTagName("place") + root.getElementsByTagName("transition")
    )
    arcs = [
        map(a.getAttribute, ("source", "target"))
        for a in root.getElementsByTagName("arc")
    ]
    tokens = {
        node: text
        for node, text in get_texts("place", "initialMarking").items()
        if text
    }
    net = Net(places, transitions, list(map(tuple, arcs)), tokens)
    return net if len(places | transitions) == n_nodes else None


def read_dot(graph: str) -> Net:
    node_re = r'  (\w+) \[shape=(circle|box), label="((?:[^"\\]|\\["\\])*)"\];\n'
    edge_re = r"  (\w+) -> (\w+);\n"
    assert re.fullmatch(
        rf"digraph net \{{\n  rankdir=LR;\n(?:{node_re})*(?:{edge_re})*\}}\n", graph
    )
    nodes_by_shape = {"circle": {}, "box": {}}
    for node_id, shape, label in re.findall(node_re, graph):
        nodes_by_shape[shape][node_id] = re.sub(r"\\(.)", r"\1", label)
    return Net(
        nodes_by_shape["circle"], nodes_by_shape["box"], re.findall(edge_re, graph), {}
    )


def read_png(data: bytes) -> np.ndarray:
    """Decode an unfiltered 8-bit PNG to palette indices, verifying every checksum."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        (length,) = struct.unpack_from(">I", data, offset)
        body = data[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(body),
        )
        chunks[bytes(body[:4])], offset = body[4:], offset + 12 + length
    assert list(chunks) == [b"IHDR", b"PLTE", b"tEXt", b"IDAT", b"IEND"]
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:]


def replay(net: Net, trace) -> tuple:
    """Return counts of unknown events and produced/consumed/missing/remaining tokens, and fitness."""
    rules = net.rules()
    steps = [rules[activity] for activity in trace if activity in rules]
    marking = Counter([net.place("Start")])
    produced = 1
    consumed = 0
    missing = 0
    for preset, postset in [*steps, (Counter([net.place("End")]), Counter())]:
        missing += (preset - marking).total()
        consumed = consumed + preset.total()
        produced = produced + postset.total()
        marking = marking - preset + postset
    fitness = 1 - missing / (2 * consumed) - marking.total() / (2 * produced)
    return (
        len(trace) - len(steps),
        produced,
        consumed,
        missing,
        marking.total(),
        fitness,
    )


def compute_precision(net: Net, traces) -> tuple:
    """Return the enabled and escaping transition counts and the escaping-edges precision."""
    rules = net.rules()
    prefixes = {tuple(trace[: n + 1]) for trace in traces for n in range(len(trace))}
    n_enabled = n_escaping = 0
    for trace in traces:
        marking = Counter([net.place("Start")])
        for n, activity in enumerate(trace):
            enabled = [name for name, (preset, _) in rules.items() if preset <= marking]
            n_enabled += len(enabled)
            n_escaping += sum((*trace[:n], name) not in prefixes for name in enabled)
            if activity not in enabled:
                break
            marking = marking - rules[activity][0] + rules[activity][1]
    return n_enabled, n_escaping, 1 - n_escaping / n_enabled if n_enabled else None


def build_reachability_graph(net: Net) -> dict[frozenset, list[tuple]] | None:
    """Map each reachable marking to its outgoing edges, or return None if the net is unsafe."""
    rules = net.rules()
    graph = {}
    stack = [frozenset([net.place("Start")])]
    while stack:
        marking = stack.pop()
        graph[marking] = []
        for name, (preset, postset) in rules.items():
            if preset <= Counter(marking):
                next_marking = Counter(marking) - preset + postset
                if next_marking.total() > len(next_marking):
                    return None
                graph[marking].append((name, frozenset(next_marking)))
        stack += [target for _, target in graph[marking] if target not in graph]
    return graph


def compute_soundness(net: Net) -> tuple:
    """Return (is safe, marking count, deadlock count, dead transition count, is sound)."""
    graph = build_reachability_graph(net)
    final = frozenset([net.place("End")])
    if graph is None:
        return False, None, None, None, None
    coreachable = {final} & graph.keys()
    for _ in graph:
        coreachable |= {
            m
            for m, edges in graph.items()
            if any(dst in coreachable for _, dst in edges)
        }
    n_dead = len(net.transitions) - len(
        {name for edges in graph.values() for name, _ in edges}
    )
    is_sound = (
        not n_dead
        and len(coreachable) == len(graph)
        and not any(m > final for m in graph)
    )
    n_deadlocks = sum(
        not edges and marking != final for marking, edges in graph.items()
    )
    return True, len(graph), n_deadlocks, n_dead, is_sound


def alignment_cost(net: Net, trace) -> int | None:
    """Compute the optimal alignment cost with a 0-1 BFS over (trace position, marking) states."""
    graph = build_reachability_graph(net)
    final = frozenset([net.place("End")])
    if graph is None or final not in graph:
        return None
    queue = deque([(0, 0, frozenset([net.place("Start")]))])
    visited = set()
    while True:
        cost, pos, marking = queue.popleft()
        if (pos, marking) == (len(trace), final):
            return cost
        if (pos, marking) in visited:
            continue
        visited.add((pos, marking))
        queue.extend((cost + 1, pos, target) for _, target in graph[marking])
        if pos < len(trace):
            queue.append((cost + 1, pos + 1, marking))
            queue.extendleft(
                (cost, pos + 1, dst)
                for name, dst in graph[marking]
                if name == trace[pos]
            )


def expected_steps(traces) -> dict[str, tuple[float, float]]:
    """Return each activity's end probability and expected steps by summing transition matrix powers."""
    event_counts = Counter(activity for trace in traces for activity in trace)
    pair_counts = Counter(pair for trace in traces for pair in pairwise(trace))
    power = np.array(
        [
            [pair_counts[a, b] / event_counts[a] for b in event_counts]
            for a in event_counts
        ]
    )
    continue_prob = expected = power.sum(axis=1)
    for _ in range(40):
        expected = expected + power @ expected
        power = power @ power
    return dict(zip(event_counts, zip((1 - continue_prob).tolist(), expected.tolist())))
