"""Cut detection for the Inductive Miner (Leemans, Fahland and van der Aalst, 2013).

A directly-follows graph maps each edge `(src, dst)` to its frequency in a set of traces. An edge
from BOUNDARY starts a trace, an edge to BOUNDARY ends one, and EMPTY_TRACE_EDGE represents an empty
trace. A cut is a partition of the activities into two or more sets.
"""

from collections import Counter, defaultdict
from collections.abc import Callable
from graphlib import TopologicalSorter

from traceloom.operators.relations import BOUNDARY
from traceloom.scaling.cycles import tarjan

DirectlyFollowsGraph = Counter[tuple[str, str]]
ActivityPartition = list[set[str]]

EMPTY_TRACE_EDGE = (BOUNDARY, BOUNDARY)


def get_activities(graph: DirectlyFollowsGraph) -> set[str]:
    return {dst for _, dst in graph} - {BOUNDARY}


def count_traces(graph: DirectlyFollowsGraph) -> int:
    return sum(n for (src, _), n in graph.items() if src == BOUNDARY)


def choice_parts(graph: DirectlyFollowsGraph) -> ActivityPartition:
    """Find the exclusive-choice cut: parts with no edges between them."""
    return _find_connected_components(get_activities(graph), graph)


def sequence_parts(graph: DirectlyFollowsGraph) -> ActivityPartition:
    """Find the sequence cut: each activity reaches all later parts and no earlier part."""
    component_of = {name: name for name in get_activities(graph)}
    inner_edges = [edge for edge in graph if BOUNDARY not in edge]
    component_of.update(tarjan(inner_edges))
    successors = {label: set() for label in component_of.values()}
    for src, dst in inner_edges:
        successors[component_of[src]] |= {component_of[dst]} - {component_of[src]}

    # Index the components in reverse topological order and store reachability as bitmasks.
    reverse_order = list(TopologicalSorter(successors).static_order())
    reachable = {}
    for index, label in enumerate(reverse_order):
        reachable[label] = 1 << index
        for successor in successors[label]:
            reachable[label] |= reachable[successor]
    part_of, n_parts, reachable_from_all = {}, 0, -1
    for index, label in reversed(list(enumerate(reverse_order))):
        part_of[label], later_mask = n_parts, (1 << index) - 1
        reachable_from_all &= reachable[label]
        n_parts += reachable_from_all & later_mask == later_mask
    parts = [set() for _ in range(n_parts)]
    for name, label in component_of.items():
        parts[part_of[label]].add(name)
    return _merge_optional_parts(parts, graph)


def parallel_parts(graph: DirectlyFollowsGraph) -> ActivityPartition:
    """Find the parallel cut: parts fully connected both ways, each with a start and an end."""
    starts, ends = _get_start_and_end_activities(graph)

    def get_non_concurrent(name: str, others: set[str]) -> set[str]:
        return {
            other for other in others if not (graph[name, other] and graph[other, name])
        }

    valid_parts, remainder = [], set()
    for part in _find_components_by(get_activities(graph), get_non_concurrent):
        if part & starts and part & ends:
            valid_parts.append(part)
        else:
            remainder |= part
    return (
        [*valid_parts, remainder]
        if remainder & starts and remainder & ends
        else [valid_parts[0] | remainder, *valid_parts[1:]]
    )


def loop_parts(graph: DirectlyFollowsGraph) -> ActivityPartition:
    """Find the loop cut: the body, then the redo parts linking all its ends to all its starts."""
    starts, ends = _get_start_and_end_activities(graph)
    body, redo_parts = starts | ends, []
    body_predecessors = defaultdict(set)
    body_successors = defaultdict(set)
    for src, dst in graph:
        if src in body:
            body_predecessors[dst].add(src)
        if dst in body:
            body_successors[src].add(dst)
    for part in _find_connected_components(get_activities(graph) - body, graph):
        follows_ends = all(body_predecessors.get(name, ends) == ends for name in part)
        if follows_ends and all(
            body_successors.get(name, starts) == starts for name in part
        ):
            redo_parts.append(part)
        else:
            body |= part
    return [body, *redo_parts]


def split(
    graph: DirectlyFollowsGraph, parts: ActivityPartition
) -> list[DirectlyFollowsGraph]:
    """Return one subgraph per part, treating each contiguous run within the part as a trace."""
    part_index = index_parts_by_activity(parts)
    subgraphs = [Counter() for _ in parts]
    for (src, dst), n in graph.items():
        if part_index.get(src) == part_index.get(dst):
            subgraphs[part_index[src]][src, dst] += n
            continue
        if src != BOUNDARY:
            subgraphs[part_index[src]][src, BOUNDARY] += n
        if dst != BOUNDARY:
            subgraphs[part_index[dst]][BOUNDARY, dst] += n
    return subgraphs


def split_into_iterations(graph: DirectlyFollowsGraph) -> DirectlyFollowsGraph:
    """Split the traces of a graph with no cut into loop iterations, as conservatively as possible.

    Split where a start activity follows an end activity. If there is no such edge, split before
    every start activity, and as a last resort at every edge.
    """
    starts, ends = _get_start_and_end_activities(graph)
    inner_edges = [edge for edge in graph if BOUNDARY not in edge]
    edges_to_starts = [(src, dst) for src, dst in inner_edges if dst in starts]
    split_graph = Counter(graph)
    for src, dst in (
        [edge for edge in edges_to_starts if edge[0] in ends]
        or edges_to_starts
        or inner_edges
    ):
        n = split_graph.pop((src, dst))
        split_graph.update({(src, BOUNDARY): n, (BOUNDARY, dst): n})
    return split_graph


def index_parts_by_activity(parts: ActivityPartition) -> dict[str, int]:
    return {name: index for index, part in enumerate(parts) for name in part}


def _get_start_and_end_activities(
    graph: DirectlyFollowsGraph,
) -> tuple[set[str], set[str]]:
    return {b for a, b in graph if a == BOUNDARY}, {
        a for a, b in graph if b == BOUNDARY
    }


def _merge_optional_parts(
    parts: ActivityPartition, graph: DirectlyFollowsGraph
) -> ActivityPartition:
    """Merge adjacent optional parts that traces always execute or skip together."""
    part_index = index_parts_by_activity(parts)
    n_traces = count_traces(graph)
    visits = [count_traces(part) for part in split(graph, parts)]
    edge_counts = Counter()
    for (src, dst), n in graph.items():
        edge_counts[part_index.get(src), part_index.get(dst)] += n
    merged = parts[:1]
    for index, part in enumerate(parts[1:], 1):
        if (
            visits[index - 1]
            == edge_counts[index - 1, index]
            == visits[index]
            < n_traces
        ):
            merged[-1] |= part
        else:
            merged.append(part)
    return merged


def _find_connected_components(
    activities: set[str], graph: DirectlyFollowsGraph
) -> ActivityPartition:
    neighbours = defaultdict(set)
    for src, dst in graph:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return _find_components_by(
        activities, lambda name, others: neighbours[name] & others
    )


def _find_components_by(
    activities: set[str], get_neighbours: Callable[[str, set[str]], set[str]]
) -> ActivityPartition:
    """Return the connected components of `activities`, ordered by smallest member.

    `get_neighbours` selects an activity's neighbours from a given set.
    """
    unvisited, components = set(activities), []
    for root in sorted(activities):
        if root in unvisited:
            unvisited.remove(root)
            members = [root]
            for name in members:
                neighbours = get_neighbours(name, unvisited)
                unvisited -= neighbours
                members.extend(neighbours)
            components.append(set(members))
    return components
