"""Serialize a mined Petri net as a PNML document or a DOT graph.

The expressions expect the columns `transitions`, `starts`, `ends` and `places`. Place IDs are array
indexes and transition IDs are name hashes, so the output is deterministic for a given net.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from traceloom.functions.text import replace_each, sql_text

# Place 0 is Start and place 1 is End.
_ALL_PLACES = """concat(
    array(named_struct('name', 'Start', 'inputs', array(), 'outputs', starts),
          named_struct('name', 'End', 'inputs', ends, 'outputs', array())),
    places)"""

_TRANSITION_ID = "hex(xxhash64(item))"

_ARCS = f"""flatten(transform({_ALL_PLACES}, (place, i) -> concat(
    transform(place.inputs, item -> struct('t' || {_TRANSITION_ID} AS source, 'p' || i AS target)),
    transform(place.outputs, item -> struct('p' || i AS source, 't' || {_TRANSITION_ID} AS target))
)))"""

# Templates for a PNML core model (ISO/IEC 15909-2) and its elements.
_PNML_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<pnml><net id="net1" type="http://www.pnml.org/version-2009/grammar/pnmlcoremodel">'
    "<name><text>Petri net (Alpha)</text></name>"
    '<page id="n0">{}{}{}</page><finalmarkings/></net></pnml>'
)
_PNML_PLACE = '<place id="p{}"><name><text>{}</text></name>{}</place>'
_PNML_TOKEN = "<initialMarking><text>1</text></initialMarking>"
_PNML_TRANSITION = '<transition id="t{}"><name><text>{}</text></name></transition>'
_PNML_ARC = (
    '<arc id="a{}" source="{}" target="{}">'
    "<name><text>1</text></name><arctype><text>normal</text></arctype></arc>"
)

# Characters that are invalid in XML 1.0, and the escapes needed for text to round-trip.
_XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_XML_ATTRIBUTE_ESCAPES = {**_XML_ESCAPES, '"': "&quot;", "\t": "&#9;", "\n": "&#10;"}

# Templates for a DOT graph and its statements, and the escapes for quoted labels.
_DOT_TEMPLATE = "digraph net {\n  rankdir=LR;\n{}{}{}}\n"
_DOT_PLACE = '  p{} [shape=circle, label="{}"];\n'
_DOT_TRANSITION = '  t{} [shape=box, label="{}"];\n'
_DOT_ARC = "  {} -> {};\n"
_DOT_ESCAPES = {"\\": "\\\\", '"': '\\"'}


def place_name(
    inputs: Column | str = "inputs", outputs: Column | str = "outputs"
) -> Column:
    """Format a place name from its `inputs` and `outputs`, e.g. `([a, d],[b])`."""
    input_names = F.array_join(inputs, ", ")
    output_names = F.array_join(outputs, ", ")
    return F.concat(F.lit("(["), input_names, F.lit("],["), output_names, F.lit("])"))


def arc_count() -> Column:
    """Return the number of arcs in the net."""
    return F.expr(
        f"aggregate({_ALL_PLACES}, 0L, (n, p) -> n + size(p.inputs) + size(p.outputs))"
    )


def pnml_document() -> Column:
    """Render the net as PNML with one token on Start. Invalid XML characters become U+FFFD."""
    marking = f"if(i = 0, {sql_text(_PNML_TOKEN)}, '')"
    return _render_document(
        _PNML_TEMPLATE,
        place=_fill_template(_PNML_PLACE, "i", _escape_xml_text("item.name"), marking),
        transition=_fill_template(
            _PNML_TRANSITION, _TRANSITION_ID, _escape_xml_text("item")
        ),
        arc=_fill_template(_PNML_ARC, "i", "item.source", "item.target"),
    )


def dot_graph() -> Column:
    """Render the net as a DOT graph, with places as circles and transitions as boxes."""
    return _render_document(
        _DOT_TEMPLATE,
        place=_fill_template(_DOT_PLACE, "i", replace_each("item.name", _DOT_ESCAPES)),
        transition=_fill_template(
            _DOT_TRANSITION, _TRANSITION_ID, replace_each("item", _DOT_ESCAPES)
        ),
        arc=_fill_template(_DOT_ARC, "item.source", "item.target"),
    )


def escape_xml_attribute(text: Column) -> Column:
    """Escape `text` for a double-quoted XML attribute. Invalid XML characters become U+FFFD."""
    text = F.regexp_replace(F.make_valid_utf8(text), _XML_FORBIDDEN, "�")
    for char, escaped in _XML_ATTRIBUTE_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _render_document(template: str, place: str, transition: str, arc: str) -> Column:
    """Fill the template's three sections, each given as SQL that renders `item` at index `i`."""

    def render_section(items_sql: str, item_sql: str) -> str:
        return f"array_join(transform({items_sql}, (item, i) -> {item_sql}), '')"

    sections = (
        render_section(_ALL_PLACES, place),
        render_section("transitions", transition),
        render_section(_ARCS, arc),
    )
    return F.expr(_fill_template(template, *sections))


def _fill_template(template: str, *values: str) -> str:
    """Build SQL that fills each `{}` placeholder with a value. Much faster than `format_string`."""
    prefix, *literals = map(sql_text, template.split("{}"))
    concat_args = ", ".join(
        f"{value}, {literal}" for value, literal in zip(values, literals, strict=True)
    )
    return f"concat({prefix}, {concat_args})"


def _escape_xml_text(text_sql: str) -> str:
    sanitized_sql = f"regexp_replace({text_sql}, {sql_text(_XML_FORBIDDEN)}, '�')"
    return replace_each(sanitized_sql, _XML_ESCAPES)
