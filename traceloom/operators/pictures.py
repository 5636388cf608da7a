"""Render nets as PNG images: Spark computes all layouts, then a Python helper rasterizes each."""

import json
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traceloom.operators.font import GLYPH_HEIGHT, GLYPH_PITCH, rasterize_text
from traceloom.operators.nets import arcs_from_steps, transition_id
from traceloom.operators.relations import BOUNDARY
from traceloom.scaling.graphs import shortest_paths
from traceloom.scaling.groups import flat_map_rows, repartition_across_cores
from traceloom.scaling.scratch import materialize

# RGB palette and its indices: background, foreground, arcs and box fill.
_PALETTE = [(255, 255, 255), (30, 30, 30), (150, 160, 175), (222, 235, 250)]
_PAPER, _INK, _ARC, _BOX = range(4)

_PLACE_RADIUS = 5
_BOX_HALF_HEIGHT = 6


def draw_nets(steps: DataFrame, keys: Sequence[str], size: int = 800) -> DataFrame:
    """Render each net of a materialized step table as a square `png` with a top-down layout.

    Each transition box shows its 1-based index into `legend`, which holds the exact names. A box
    also shows its name if it fits in full. The legend is also embedded as JSON in a PNG text chunk.
    """
    arcs = materialize(arcs_from_steps(steps, keys))
    nodes = compute_layout(steps, arcs, keys).selectExpr(
        *keys, "(node_id, label, x, y, room) AS node"
    )
    elements = nodes.unionByName(
        arcs.selectExpr(*keys, "array(source_id, target_id) AS arc"),
        allowMissingColumns=True,
    )
    layouts = repartition_across_cores(elements, keys).groupBy(*keys)
    layouts = layouts.agg(
        F.expr("sort_array(collect_list(node)) AS nodes"),
        F.expr("collect_list(arc) AS arcs"),
    )
    render = partial(_render_net, size=size)
    schema = "png binary, legend array<string>"
    return flat_map_rows(layouts, keys, ["nodes", "arcs"], render, schema)


def compute_layout(steps: DataFrame, arcs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each node's `x`, `y` and available width (`room`) as fractions of the image size.

    Transitions are assigned to rows by shortest distance from the start, and sorted within a row
    by path so that those with a common prefix are adjacent. Each place is positioned below its
    topmost input, near its neighbours. Only transitions have a `label`.
    """
    transitions = _find_busiest_shortest_paths(steps, keys).select(
        *keys,
        transition_id("dst").alias("node_id"),
        F.expr("dst AS label"),
        F.expr("2 * size(route) - 1 AS row"),
        F.expr("route AS pull"),
    )
    transitions = materialize(_distribute_nodes_evenly(transitions, keys))

    adjacency = arcs.selectExpr(
        *keys,
        "source_kind = 'transition' AS is_input",
        "if(is_input, source_id, target_id) AS node_id",
        "if(is_input, target_id, source_id) AS place_id",
    )
    places = adjacency.join(transitions, [*keys, "node_id"]).groupBy(*keys, "place_id")
    places = places.agg(
        F.expr("coalesce(min(if(is_input, row, null)) + 1, 0) AS row"),
        F.expr("round(avg(x), 6) AS pull"),
    ).selectExpr(
        *keys, "place_id AS node_id", "if(place_id = 'end', null, row) AS row", "pull"
    )

    nodes = transitions.unionByName(
        _distribute_nodes_evenly(places, keys), allowMissingColumns=True
    )
    last_row = F.max("row").over(Window.partitionBy(*keys)) + 1
    return nodes.withColumn(
        "y", (F.coalesce("row", last_row) + 0.5) / (last_row + 1)
    ).drop("row")


def _find_busiest_shortest_paths(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a shortest `route` to each activity `dst`, preferring the most frequent steps."""
    depths = materialize(shortest_paths(steps, keys, BOUNDARY).drop("src"))
    src_depths = depths.selectExpr(*keys, "dst AS src", "distance AS src_distance")
    steps_with_depths = steps.join(depths, [*keys, "dst"]).join(
        src_depths, [*keys, "src"], "left"
    )
    parents = (
        steps_with_depths.filter("coalesce(src_distance, 0) < distance")
        .groupBy(*keys, "dst", "distance")
        .agg(F.expr("max((n_steps, src)).src AS parent"))
    )
    trees = parents.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list((dst, parent))) AS parent_of"),
        F.expr("collect_list((dst, distance)) AS activities"),
    )
    route_expr = """aggregate(
        array_repeat(0, int(distance) - 1), array(dst),
        (route, step) -> array_prepend(route, parent_of[route[0]])) AS route"""
    return trees.selectExpr("*", "inline(activities)").selectExpr(
        *keys, "dst", route_expr
    )


def _distribute_nodes_evenly(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Space the nodes in each layout row evenly, ordered by the sort key `pull`."""
    row_window = Window.partitionBy(*keys, "row")
    slot_width = 1 / F.count("*").over(row_window)
    x = (F.row_number().over(row_window.orderBy("pull", "node_id")) - 0.5) * slot_width
    return nodes.withColumns({"x": x, "room": slot_width}).drop("pull")


def _render_net(nodes: list[dict], arcs: list[list[str]], size: int) -> Iterator[tuple]:
    canvas = np.full((size, size), _PAPER, np.uint8)
    legend = sorted(node["label"] for node in nodes if node["label"] is not None)
    legend_numbers = {name: str(number) for number, name in enumerate(legend, 1)}

    def plot(points: np.ndarray, colour: int) -> None:
        x, y = (
            np.rint(part).astype(int).clip(0, size - 1)
            for part in (points.real, points.imag)
        )
        canvas[y, x] = colour

    def rect_offsets(half_width: int, half_height: int) -> np.ndarray:
        y, x = np.mgrid[-half_height : half_height + 1, -half_width : half_width + 1]
        return x + 1j * y

    centres = {
        n["node_id"]: complex(round(n["x"] * size), round(n["y"] * size)) for n in nodes
    }
    for source, target in arcs:
        plot(np.linspace(centres[source], centres[target], 2 * size), _ARC)
    for source, target in arcs:
        direction = np.exp(1j * np.angle(centres[target] - centres[source]))
        arrow_tip = (centres[source] + 2 * centres[target]) / 3
        for arrowhead_offset in -5 + 2.5j, -5 - 2.5j:
            plot(
                np.linspace(arrow_tip, arrow_tip + direction * arrowhead_offset, 8),
                _INK,
            )
    for node in nodes:
        centre = centres[node["node_id"]]
        if node["label"] is None:
            offsets = rect_offsets(_PLACE_RADIUS, _PLACE_RADIUS)
            plot(centre + offsets[abs(offsets) < _PLACE_RADIUS + 0.5], _INK)
            token_radius = 2.5 if node["node_id"] == "start" else 0
            plot(
                centre
                + offsets[
                    (token_radius <= abs(offsets))
                    & (abs(offsets) < _PLACE_RADIUS - 0.5)
                ],
                _PAPER,
            )
        else:
            label = f"{legend_numbers[node['label']]} {node['label']}"
            if (len(label) + 2) * GLYPH_PITCH > node["room"] * size:
                label = legend_numbers[node["label"]]
            half_width = len(label) * GLYPH_PITCH // 2 + 2
            plot(centre + rect_offsets(half_width, _BOX_HALF_HEIGHT), _INK)
            plot(centre + rect_offsets(half_width - 1, _BOX_HALF_HEIGHT - 1), _BOX)
            y, x = np.nonzero(rasterize_text(label))
            plot(centre + (x - half_width + 3) + 1j * (y - GLYPH_HEIGHT // 2), _INK)
    yield _encode_png(canvas, json.dumps(legend)), legend


def _encode_png(canvas: np.ndarray, legend_json: str) -> bytes:
    """Encode palette indices as a PNG: the signature, then length-prefixed chunks with CRCs."""
    height, width = canvas.shape
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
        b"PLTE": np.array(_PALETTE, np.uint8).tobytes(),
        b"tEXt": b"Legend\0" + legend_json.encode("ascii"),
        b"IDAT": zlib.compress(np.pad(canvas, ((0, 0), (1, 0))).tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )
