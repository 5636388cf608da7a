"""Generate a small dataset that covers the edge cases of every input table.

All data is synthetic, including the deliberately corrupted records and documents. It is skewed
towards one hot log, case, partition and duplicated row. Load order and offsets do not match arrival
order, and timestamps include sub-millisecond differences and exact day, window and gap boundaries.
"""

import random
from pathlib import Path

import pyarrow as pa

from tests.building import (
    ARCHIVE_COLUMNS,
    FILE_COLUMNS,
    LINE_COLUMNS,
    make_pnml,
    record_columns,
    write_rows,
)

HOUR, DAY = 3_600_000, 86_400_000
# 2024-03-29 00:00 UTC: shortly before a DST transition, a week boundary and the training cutoff.
BASE_TIME_MS = 19_811 * DAY

PLAIN_NAMES = ["a", "b", "c", "d", "e"]
EDGE_CASE_NAMES = [
    "a, b",
    "A",
    "a ",
    " ",
    "Start",
    "End",
    'x<&>"\\',
    "p|q",
    "📦",
    "＋",
    "l\r\nf",
]
LOG_NAMES = ["hot", "plain", "plain ", "twin", "é", "k[0,1)", "tiny", "unmodelled"]
MALFORMED_VALUES = [
    None,
    "",
    ",",
    "5",
    "5,",
    " 5,a",
    "5.0,a",
    "1" * 14 + ",a",
    "c,,a",
    "c,5,",
    "٥,a",
]

TABLE_COLUMNS = {
    "process_events": ARCHIVE_COLUMNS,
    "case_records": record_columns(),
    "log_records": record_columns(),
    "model_records": record_columns(),
    "image_records": record_columns(binary=True),
    "keyed_lines": LINE_COLUMNS,
    "variant_files": FILE_COLUMNS,
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    },
}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    tables = {
        "process_events": _generate_archive_rows(rng),
        "case_records": _to_records(rng, _generate_case_messages(rng)),
        "log_records": _to_records(rng, _generate_log_messages(rng)),
        "model_records": _to_records(rng, _generate_model_messages(rng)),
        "image_records": _to_records(rng, _generate_image_messages(rng)),
        "keyed_lines": _generate_keyed_lines(),
        "variant_files": _generate_variant_files(),
        "events": _generate_clicks(rng),
    }
    for name, rows in tables.items():
        write_rows(
            data_dir / f"{name}.parquet",
            rng.sample(rows, len(rows)),
            TABLE_COLUMNS[name],
        )
    return data_dir


def write_empty_tables(data_dir: Path) -> Path:
    for name, columns in TABLE_COLUMNS.items():
        write_rows(data_dir / f"{name}.parquet", [], columns)
    return data_dir


def random_net(rng: random.Random) -> dict:
    """Build a sound net with choice, a loop and concurrency; add or rewire up to two transitions."""
    net = {
        "a": (["Start"], ["p", "q"]),
        "b": (["p"], ["r"]),
        "c": (["q"], ["s"]),
        "d": (["r", "s"], ["End"]),
        "e": (["r"], ["p"]),
    }
    places = ["Start", "End", "p", "q", "r", "s"]
    for _ in range(rng.choice([0, 1, 1, 2])):
        inputs_and_outputs = [
            rng.sample(places, rng.choice([0, 1, 1, 1, 2])) for _ in range(2)
        ]
        net[rng.choice(PLAIN_NAMES + EDGE_CASE_NAMES)] = tuple(inputs_and_outputs)
    return net


def _generate_trace(rng: random.Random) -> list[str]:
    trace = list(
        rng.choice(["abcd", "abcd", "acbd", "abebcd", "acbebd", "ab", "a", "abbcd"])
    )
    if rng.random() < 0.3:
        trace[rng.randrange(len(trace))] = rng.choice([*EDGE_CASE_NAMES, "bell\x07"])
    return trace


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    traces = [
        (
            rng.choice(["hot", *LOG_NAMES]),
            rng.choice([f"c{n}", f"c,{n}"]),
            _generate_trace(rng),
        )
        for n in range(70)
    ]
    traces += [("hot", "endless", ["a", *"be" * 60, *rng.choices(PLAIN_NAMES, k=80)])]
    traces += [(log_id, "c", list("abcd")) for log_id in ("copy-1", "copy-2", "copy-3")]
    traces += [("lone", "c1", ["a"]), ("lone too", "c1", ["a"])]
    traces += [("clash", "c1", ["a", "z"]), ("clash", "c2", ["b", "z"])]
    traces += [("clash", "c3", ["a", "a, b", "z"]), ("clash", "c4", ["b", "a, b"])]
    events = []
    for log_id, case_id, trace in traces:
        time_ms = BASE_TIME_MS + rng.randrange(-8, 6) * DAY
        load_order = rng.random()
        for activity in trace:
            time_ms = time_ms + rng.choice([0, 0, 1, 1000, HOUR])
            load_order = load_order + rng.random() / 50
            event_ms = rng.choice(
                [time_ms] * 12 + [time_ms + 0.5, time_ms - 5000, None, -0.5]
            )
            arrival_ms = time_ms + rng.choice([0] * 8 + [DAY, 7 * DAY])
            events.append((load_order, log_id, case_id, activity, event_ms, arrival_ms))
    for fields in (
        (None, "c", "a"),
        ("", "c", "a"),
        ("hot", None, "a"),
        ("hot", "endless", ""),
    ):
        events.append((rng.random(), *fields, BASE_TIME_MS, BASE_TIME_MS))
    events.sort(key=lambda event: event[0])
    rows = [(3 * index - 100, *event[1:]) for index, event in enumerate(events)]
    duplicate_row = next(row for row in rows if row[1] == "plain")
    return rows + rng.sample(rows, 10) + [duplicate_row] * 250


def _to_records(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    offsets = rng.sample(range(2**32, 2**32 + 3 * len(messages)), len(messages))
    return [
        (rng.choice([0, 0, 0, 1, 7]), offset, *m)
        for offset, m in zip(offsets, messages)
    ]


def _generate_arrival_times(rng: random.Random, count: int, gaps_ms: list[int]):
    time_ms = BASE_TIME_MS
    for _ in range(count):
        time_ms += (
            rng.choice(gaps_ms)
            if rng.random() < 0.12
            else rng.choice([0, 0, 500, 1000])
        )
        yield time_ms + rng.choice([0, 0, 0.25, 0.75])


def _generate_timestamp_text(rng: random.Random, ms: float) -> str:
    return rng.choice(
        [f"{int(ms)}"] * 20 + [f"+{int(ms)}", f"{int(ms) - DAY}", "-1", "9" * 13]
    )


def _generate_case_messages(rng: random.Random) -> list[tuple]:
    messages, pending = [], {}
    for arrival_ms in _generate_arrival_times(
        rng, 400, [9_000, 10_000, 10_500, 2 * HOUR, 2 * HOUR, DAY]
    ):
        case_id = rng.choice(
            ["endless", f"c{len(messages) // 9}", f"d,{len(messages) // 14}"]
        )
        activity = (
            pending.get(case_id)
            or pending.update({case_id: _generate_trace(rng)})
            or pending[case_id]
        ).pop(0)
        messages.append(
            (
                arrival_ms,
                case_id,
                f"{_generate_timestamp_text(rng, arrival_ms)},{activity}",
            )
        )
    deadline_ms = BASE_TIME_MS + DAY + 2 * HOUR
    messages += [
        (deadline_ms - 0.5, "edge", f"{BASE_TIME_MS},a"),
        (deadline_ms, "edge", f"{BASE_TIME_MS},b"),
    ]
    messages += [
        (BASE_TIME_MS + ms, "slow", "0,a") for ms in (0, DAY + 0.5, 2 * DAY + 1)
    ]
    messages += [(BASE_TIME_MS, "bad", value) for value in [*MALFORMED_VALUES, "c,5,a"]]
    return messages + [
        (BASE_TIME_MS, None, "5,a"),
        (BASE_TIME_MS, "", "5,a"),
        (BASE_TIME_MS, "both", "5,6,a"),
    ]


def _generate_log_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for arrival_ms in _generate_arrival_times(rng, 300, [3_000, 3_000, 10_000, HOUR]):
        if messages and rng.random() < 0.2:
            messages.append((arrival_ms, *rng.choice(messages[-12:])[1:]))
            continue
        log_id, case_id = rng.choice(
            [("hot", "endless"), (rng.choice([*LOG_NAMES, "new"]), "c")]
        )
        activity = rng.choice(PLAIN_NAMES * 6 + EDGE_CASE_NAMES)
        messages.append(
            (
                arrival_ms,
                log_id,
                f"{case_id},{_generate_timestamp_text(rng, arrival_ms)},{activity}",
            )
        )
    resent_values = {
        0: "c,7,a",
        HOUR: "c,+7,a",
        2 * HOUR + 0.5: "c,07,a",
        3 * HOUR + 1: "c,7,a",
    }
    messages += [
        (BASE_TIME_MS + ms, "resent", value) for ms, value in resent_values.items()
    ]
    messages += [(BASE_TIME_MS, "hot", value) for value in [*MALFORMED_VALUES, "5,a"]]
    return messages + [(BASE_TIME_MS, None, "c,5,a"), (BASE_TIME_MS, "", "c,5,a")]


def _generate_model_messages(rng: random.Random) -> list[tuple]:
    keys = [*LOG_NAMES[:-1], "lone", "no log", *(f"day-{n}" for n in range(12))] * 2
    messages = [
        (BASE_TIME_MS + rng.randrange(3), key, make_pnml(random_net(rng)))
        for key in keys
    ]
    valid_pnml = make_pnml(
        {"a": (["Start"], ["p"]), "b": (["p"], ["q"]), "e": (["q"], ["p"])}
    )
    end_loop_pnml = make_pnml(
        {"a": (["Start"], ["p"]), "b": (["p"], ["End"]), "e": (["End"], ["p"])}
    )
    malformed_docs = [
        None,
        "",
        "5,a",
        valid_pnml[:-1],
        valid_pnml + "x",
        valid_pnml.replace(">End<", ">Start<"),
    ]
    messages += [(BASE_TIME_MS + 9, "plain", document) for document in malformed_docs]
    messages += [
        (BASE_TIME_MS + 9, "hot", end_loop_pnml),
        (BASE_TIME_MS + 9, "tiny", make_pnml({})),
    ]
    return messages + [
        (BASE_TIME_MS + 9, "twin", valid_pnml),
        (BASE_TIME_MS, None, valid_pnml),
        (BASE_TIME_MS, "", valid_pnml),
    ]


def _generate_image_messages(rng: random.Random) -> list[tuple]:
    keys = [
        "hot",
        "Hot",
        "plain",
        "../up",
        "_x.y~ +*%é",
        "k" * 251,
        "k" * 252,
        "",
        None,
    ] * 3
    values = [None, b"", b"\x89PNG", b"\x00\xff", rng.randbytes(300)]
    return [(BASE_TIME_MS + rng.randrange(12), key, rng.choice(values)) for key in keys]


def _generate_keyed_lines() -> list[tuple]:
    lines = [
        None,
        "",
        "none",
        ":",
        "k:",
        ":v",
        "k:a:b",
        "k:a|b",
        "k:|a||b||",
        "k:||",
        "k:a|\n",
    ]
    return [(7 * index, line) for index, line in enumerate(lines + ["k: v "] * 5)]


def _generate_variant_files() -> list[tuple]:
    wide_choice_text = "".join(f"1x w open choice{n} close\n" for n in range(8))
    return [
        ("empty.txt", ""),
        ("Wide.txt", wide_choice_text),
        (
            "b.txt",
            "12x v a b c\r\n\r\n 2\tv  a c \r\n12x v a b c\n# note\n0x z a\n3x short",
        ),
        ("c é.txt", "007x v a\x0bb é\n1234567x v a\n2X v a\nx v a\n1100 many a"),
        ("none.txt", "nothing to read"),
    ]


def _generate_clicks(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(150),
            rng.choice(
                [
                    None,
                    *(
                        BASE_TIME_MS + ms
                        for ms in (-0.001, 0, 0.001, HOUR, 23 * HOUR) * 3
                    ),
                ]
            ),
            rng.choice([None, *range(-25, 25)]),
            rng.choice([None, "", *PLAIN_NAMES * 3]),
        )
        for _ in range(250)
    ]
