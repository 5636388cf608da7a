"""Parse published PNML documents into DataFrames.

Each document goes through a strict XML parser, so truncation and trailing text are detected
regardless of where the corruption occurs.
"""

import re
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.records import (
    ARRIVAL_ORDER,
    KEY_AND_VALUE,
    RECORD_COLUMNS,
    RECORD_ID,
    arrival_ms,
    arrival_order_struct,
)
from traceloom.scaling.groups import (
    flat_map_rows,
    limit_arrow_batch_size,
    repartition_small_scan,
)
from traceloom.scaling.ordering import Lead, RowNumber, Lag, annotate
from traceloom.scaling.scratch import materialize

_PARSED_SCHEMA = """
    nodes array<struct<node_id string, kind string, name string, initial_tokens int,
                       sources array<string>, targets array<string>>>,
    reason string,
    msg_value string"""

_INTEGER_PATTERN = re.compile(r"\s*([+-]?)0*([0-9]{1,10})\s*")


class _InvalidModelError(Exception):
    pass


def parse_models(records: DataFrame) -> DataFrame:
    """Parse all records into a materialized DataFrame with the `nodes` of each valid model.

    Each node lists the ids of its arcs' `sources` and `targets`. Invalid records have a `reason`
    instead of nodes, and are the only ones that retain `msg_value`.
    """
    passthrough_cols = [*RECORD_ID, "arrival_ts", "msg_key"]
    records = repartition_small_scan(records)
    parsed = flat_map_rows(
        records, passthrough_cols, KEY_AND_VALUE, _parse_record, _PARSED_SCHEMA
    )
    with limit_arrow_batch_size(parsed):
        return materialize(parsed)


def get_invalid_models(parsed: DataFrame) -> DataFrame:
    """Return the original records that failed validation, with a `reason`."""
    return parsed.filter("reason IS NOT NULL").select(*RECORD_COLUMNS, "reason")


def extract_model_nodes(parsed: DataFrame) -> DataFrame:
    """Return one row per place or transition of every valid model."""
    return parsed.select(*RECORD_ID, "msg_key", F.inline("nodes")).select(
        *RECORD_ID, "node_id", "msg_key", "kind", "name", "initial_tokens", "targets"
    )


def extract_model_arcs(parsed: DataFrame) -> DataFrame:
    """Return one row per distinct arc of every valid model."""
    return extract_model_nodes(parsed).selectExpr(
        *RECORD_ID, "msg_key", "node_id AS source_id", "explode(targets) AS target_id"
    )


def get_latest_models(parsed: DataFrame) -> DataFrame:
    """Return the `nodes` of the latest valid model for each key, with the key as `log_id`."""
    valid_by_key = parsed.filter("reason IS NULL").groupBy(
        F.col("msg_key").alias("log_id")
    )
    return materialize(
        valid_by_key.agg(F.max_by("nodes", arrival_order_struct()).alias("nodes"))
    )


def build_model_history(parsed: DataFrame) -> DataFrame:
    """Return each key's model versions, with validity intervals and diffs from the prior version.

    Ids and place names are not stable across versions, so a place is identified by the names of
    its input and output transitions.
    """
    transitions_expr = "filter(nodes, node -> node.kind = 'transition')"
    models = parsed.filter("reason IS NULL").withColumns(
        {
            "arrival_ms": arrival_ms(),
            "name_of": F.expr(
                f"map_from_arrays({transitions_expr}.node_id, {transitions_expr}.name)"
            ),
        }
    )
    places_expr = """array_distinct(transform(filter(nodes, node -> node.kind = 'place'), place -> array(
        sort_array(transform(place.sources, id -> name_of[id])),
        sort_array(transform(place.targets, id -> name_of[id]))))) AS places"""
    snapshots = models.selectExpr(
        "msg_key", *ARRIVAL_ORDER, "map_values(name_of) AS names", places_expr
    )
    versions = annotate(
        materialize(snapshots),
        ["msg_key"],
        ARRIVAL_ORDER,
        version_no=RowNumber(),
        to_ms=Lead("arrival_ms"),
        old_names=Lag("names"),
        old_places=Lag("places"),
    )
    array_diff = "array_except(coalesce({}, array()), coalesce({}, array()))".format
    return versions.selectExpr(
        "msg_key",
        "version_no",
        "arrival_ms AS from_ms",
        "to_ms",
        f"sort_array({array_diff('names', 'old_names')}) AS transitions_added",
        f"sort_array({array_diff('old_names', 'names')}) AS transitions_removed",
        f"bigint(size({array_diff('places', 'old_places')})) AS n_places_added",
        f"bigint(size({array_diff('old_places', 'places')})) AS n_places_removed",
    )


def _parse_record(key: str | None, document: str | None) -> Iterator[tuple]:
    try:
        _require(key, "no key")
        _require(document, "no value")
        yield _read_nodes(ElementTree.fromstring(document)), None, None
    except ElementTree.ParseError:
        yield None, "not well-formed XML", document
    except _InvalidModelError as error:
        yield None, str(error), document


def _read_nodes(root: ElementTree.Element) -> list[dict]:
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    _require(
        root.tag == "pnml" and root.find("net/page") is not None, "no pnml/net/page"
    )
    elements = root.findall("net/page/place") + root.findall("net/page/transition")
    nodes = {element.get("id"): _read_node(element) for element in elements}
    _require(
        None not in nodes and len(nodes) == len(elements), "missing or repeated node id"
    )
    _require(all(node["name"] for node in nodes.values()), "node without a name")

    places = [node["name"] for node in nodes.values() if node["kind"] == "place"]
    transitions = {
        node["name"] for node in nodes.values() if node["kind"] == "transition"
    }
    _require(len(places) + len(transitions) == len(nodes), "repeated transition name")
    _require(
        places.count("Start") == places.count("End") == 1, "not one Start and one End"
    )

    arcs = {
        (arc.get("source"), arc.get("target")) for arc in root.iterfind("net/page/arc")
    }
    _require(
        all(endpoint in nodes for arc in arcs for endpoint in arc),
        "arc to a missing node",
    )
    for source, target in sorted(arcs):
        _require(
            nodes[source]["kind"] != nodes[target]["kind"],
            "arc between nodes of one kind",
        )
        nodes[source]["targets"].append(target)
        nodes[target]["sources"].append(source)
    return list(nodes.values())


def _read_node(element: ElementTree.Element) -> dict:
    marking = _INTEGER_PATTERN.fullmatch(element.findtext("initialMarking/text", ""))
    tokens = int("".join(marking.groups())) if marking else 0
    return {
        "node_id": element.get("id"),
        "kind": element.tag,
        "name": element.findtext("name/text"),
        "initial_tokens": tokens if -(2**31) <= tokens < 2**31 else 0,
        "sources": [],
        "targets": [],
    }


def _require(condition: object, reason: str) -> None:
    if not condition:
        raise _InvalidModelError(reason)
