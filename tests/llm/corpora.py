"""Helpers for building small synthetic test corpora."""

from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_arrow_table, write_rows

TEXT_COLUMNS = {"doc_id": pa.int64(), "text": pa.string()}
DOCUMENT_COLUMNS = dict(
    TEXT_COLUMNS, lang=pa.string(), source=pa.string(), n_chars=pa.int64()
)
# Made-up insults used as placeholders for real toxic words.
TOXIC_WORDS = [
    "grumblewort",
    "snarfhead",
    "blorpface",
    "zugnut",
    "mörkling",
    "fribbler",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï ÇÖDÉ 😀 İ K\x00",
    "a\vb\fc d\x1fe",
    "x" * 70_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def insulting(rng: Random, count: int) -> str:
    tokens = words(rng, count) + rng.choices(TOXIC_WORDS, k=2 + count // 50)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_text_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(make_arrow_table(list(rows), TEXT_COLUMNS))


def make_docs_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_text_df(spark, enumerate(texts))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def write_corpus(data_dir: Path, documents, toxic_ids=(), items=()) -> Path:
    """Write a test dataset from `(doc_id, text, source)` rows. Every third ID is left unlabelled."""
    rows = [
        (doc_id, text, "xx", source, len(text or ""))
        for doc_id, text, source in documents
    ]
    write_rows(data_dir / "documents.parquet", rows, DOCUMENT_COLUMNS)
    labels = [(row[0], int(row[0] in toxic_ids)) for row in rows if (row[0] or 0) % 3]
    labels += [(None, 1), (1, None)] * bool(rows)
    write_rows(
        data_dir / "labels.parquet", labels, {"doc_id": pa.int64(), "toxic": pa.int32()}
    )
    item_columns = {"item_id": pa.int64(), "text": pa.string()}
    write_rows(data_dir / "benchmark.parquet", list(enumerate(items, 8)), item_columns)
    return data_dir


def write_edge_case_corpus(data_dir: Path) -> Path:
    """Write a corpus of edge cases.

    Includes exact duplicates, near-duplicates around the similarity threshold, shared passages,
    quoted benchmark items and `EDGE_CASE_TEXTS`.
    """
    rng = Random(0)
    items = [prose(rng, count) for count in (40, 13, 12, 3, 2)] + [
        "One",
        "",
        None,
        "?!",
    ]
    items.append(items[0][:150])
    shared_passage = prose(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "ünï çödé 😀 İ\u00a0k\x00"]
    for _ in range(12):
        base = prose(rng, rng.choice([4, 5, 30, 150]))
        texts += [
            base,
            base.upper(),
            base.replace(" ", "\n"),
            f"{shared_passage} {base}",
        ]
        texts += [replace_random_words(rng, base, n_edits) for n_edits in (1, 2, 4, 4)]
        quoted = rng.choice(items[:5]).replace(" ", rng.choice([" ", ", ", "_"]))
        texts += [
            f"{base} {quoted.title()}",
            f"{quoted[5:]} {base} {quoted[:-4]}",
            quoted,
        ]
    sources = rng.choices(["a", "a", "B", "c", "é", "", None], k=len(texts))
    return write_corpus(data_dir, zip(range(len(texts)), texts, sources), items=items)
