"""Extract the main text of web pages by classifying text blocks with a decision tree.

Each block is classified by its own and its neighbours' word count and link density (Kohlschütter et
al., "Boilerplate Detection using Shallow Text Features", 2010). Ads and user comments resemble
prose, so the tree also uses features derived from the surrounding markup.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import compress, dropwhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traceloom.llm.batches import compute_text_columns
from traceloom.llm.columns import seeded_sample, text_or_empty
from traceloom.llm.decision_tree import Tree
from traceloom.llm.html_blocks import Block, extract_text_blocks
from traceloom.scaling.groups import flat_map_rows

FEATURES = (
    "n_words",
    "link_density",
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
    "is_heading",
    "is_paragraph",
    "markup_hint",
    "family_share",
    "family_link_density",
    "families_from_title",
)

_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_EMPTY_BLOCK = Block("", 0, 0.0, "", 0, 0, False)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return the `FEATURES` and an `is_content` label for every block in the `html` column.

    A block is labelled as content if it matches a line of the page's `main_text`.
    """

    def label_page(html: str, main_text: str) -> Iterator[tuple]:
        blocks = extract_text_blocks(html)
        content_lines = set(main_text.split("\n"))
        for block, features in zip(blocks, _extract_features(blocks)):
            yield *map(float, features), block.text in content_lines

    pages = pages.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_content boolean"])
    return flat_map_rows(pages, [], ["html", "main_text"], label_page, schema)


def train_block_tree(
    blocks: DataFrame,
    max_depth: int = 9,
    min_leaf: int = 20,
    max_rows: int = 50_000,
    seed: int = 0,
) -> Tree:
    """Fit a tree to a seeded sample of at most `max_rows` distinct rows of `label_blocks` output.

    Rows with nulls are dropped. If no rows remain, the tree classifies every block as non-content.
    """
    valid_blocks = blocks.select(*FEATURES, "is_content").dropna()
    sample = seeded_sample(valid_blocks, max_rows, seed).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return Tree.fit(features, sample["is_content"].to_numpy(), max_depth, min_leaf)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add `text` (the content blocks in document order, one per line) and its length, `n_chars`.

    Null pages and pages without content yield an empty string. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        blocks_by_page = [extract_text_blocks(html) for html in html_batch.to_pylist()]
        features = [
            row for blocks in blocks_by_page for row in _extract_features(blocks)
        ]
        predictions = iter(
            tree.predict(np.array(features, float).reshape(-1, len(FEATURES)))
        )
        texts = [
            "\n".join(block.text for block in compress(page, predictions))
            for page in blocks_by_page
        ]
        return texts, [len(text) for text in texts]

    return pages.withColumns(
        compute_text_columns(html_col, extract_batch, "text string, n_chars long")
    )


def _extract_features(blocks: list[Block]) -> Iterator[tuple]:
    """Yield the `FEATURES` of each block on a page.

    Content words are those outside links and boilerplate. `family_share` is the content word count
    of a block's family (the block and its siblings) divided by the page's highest such count.
    Blocks inside a marked article always get a share of 1 and a title distance of 0.
    """
    total_words = Counter()
    linked_words = Counter()
    content_words = Counter()
    for block in blocks:
        total_words[block.family] += block.n_words
        linked_words[block.family] += block.n_words * block.link_density
        if not block.in_furniture:
            content_words[block.family] += block.n_words * (1 - block.link_density)
    max_content_words = max(content_words.values(), default=0)
    distances = _distances_from_title(blocks, content_words)
    max_level = max(
        (block.article_level for block in blocks if not block.in_furniture), default=0
    )
    for prev_block, block, next_block in zip(
        [_EMPTY_BLOCK, *blocks], blocks, [*blocks[1:], _EMPTY_BLOCK]
    ):
        hint = _markup_hint(block, max_level)
        yield (
            block.n_words,
            block.link_density,
            prev_block.n_words,
            prev_block.link_density,
            next_block.n_words,
            next_block.link_density,
            block.tag in _HEADINGS,
            block.tag == "p",
            hint,
            1 if hint == 2 else content_words[block.family] / (max_content_words or 1),
            linked_words[block.family] / total_words[block.family],
            0 if hint == 2 else distances[block.family],
        )


def _markup_hint(block: Block, max_level: int) -> int:
    """Return -2 for boilerplate, `max_level` for a block at that article level, and -1 otherwise."""
    if block.in_furniture:
        return -2
    return max_level if block.article_level == max_level else -1


def _distances_from_title(
    blocks: list[Block], content_words: Counter
) -> dict[int, int]:
    """Return each family's signed offset from the family of the first paragraph after the title.

    If there is no such paragraph, measure from the family with the most content words.
    """
    positions = {
        family: i for i, family in enumerate(dict.fromkeys(b.family for b in blocks))
    }
    candidate_blocks = (block for block in blocks if not block.in_furniture)
    below_title = dropwhile(lambda block: block.tag != "h1", candidate_blocks)
    largest_family = max(content_words, key=content_words.get, default=None)
    lead_family = next(
        (block.family for block in below_title if _is_prose(block)), largest_family
    )
    return {
        family: position - positions.get(lead_family, 0)
        for family, position in positions.items()
    }


def _is_prose(block: Block) -> bool:
    is_body_text = block.n_words >= 10 and block.link_density < 0.5
    return block.tag == "p" or (is_body_text and block.tag not in _HEADINGS)
