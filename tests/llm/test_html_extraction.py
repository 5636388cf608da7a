"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_ordered_by_id, make_docs_df, prose
from traceloom.llm.decision_tree import Tree
from traceloom.llm.html_blocks import extract_text_blocks
from traceloom.llm.html_extraction import (
    extract_main_text,
    label_blocks,
    train_block_tree,
)


def generate_labelled_pages(seed, count):
    """Yield `(html, main_text)` pairs.

    Menus are identifiable only by their links, and comments only by their CSS class.
    """
    rng = Random(seed)
    for _ in range(count):
        paragraphs = [prose(rng, rng.randint(4, 60)) for _ in range(rng.randint(1, 6))]
        links = [
            f"<div><a href=/>{prose(rng, 2)}</a></div>"
            for _ in range(rng.randint(1, 5))
        ]
        menu = "".join(links)
        article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        comments = f'<div class="comments"><p>{prose(rng, rng.randint(4, 60))}</div>'
        yield f"{menu}<div>{article}</div>{comments}{menu}", "\n".join(paragraphs)


@pytest.fixture(scope="module")
def tree(spark):
    rows = [*generate_labelled_pages(0, 60), (None, None)]
    pages_df = spark.createDataFrame(rows, "html string, main_text string")
    return train_block_tree(label_blocks(pages_df))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a <b>b</b>c<br>d<p>e\n\t f&nbsp;g ", ["a bc", "d", "e f g"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2", ["<p> &amp; é😀 © 1 < 2"]),
        ('<title>t</title><script>x="</p><p>y"</script ><style>p{}</style>z', ["z"]),
        (
            '<!DOCTYPE html><!-- <p>no --><a title="x>y" href=z>link</a><!-- open',
            ["link"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes<svg/>!</div></i>",
            ["yes!"],
        ),
        (
            "<table><tr><td>a<td hidden>b<tr><td>c</table><select><option>no</select>",
            ["a", "c"],
        ),
        ("a &#" + "9" * 5_000 + "; <b", ["a \ufffd"]),
    ],
)
def test_extracts_visible_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_blocks_include_link_density_and_context_features():
    html = """<header>site</header><article><header><h1>title</h1></header>
        <p>one <a href=x>two three</a> four<div class="adSlot">buy</div>
        <p class=lead>end</article>"""
    blocks = extract_text_blocks(html)
    assert [
        (b.text, b.link_density, b.article_level, b.in_furniture) for b in blocks
    ] == [
        ("site", 0, 0, True),
        ("title", 0, 2, False),
        ("one two three four", 0.5, 2, False),
        ("buy", 0, 2, True),
        ("end", 0, 2, False),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ p li td b a script <!-- --> = \" ' & x".split() + [" "])
    )
)
def test_malformed_html_yields_non_empty_whitespace_normalized_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""


@pytest.mark.parametrize(
    "piece", ["<div><b>", '<a x="', "<!--", "</i>", "<script ", "<p =' ", "&#0"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_text_blocks("start<p>" + piece * 100_000)[0].text == "start"


def test_decision_tree_learns_xor_interaction():
    features = np.random.default_rng(0).integers(0, 2, (400, 3)).astype(float)
    labels = features[:, 0] != features[:, 2]
    assert (
        Tree.fit(features, labels, max_depth=3, min_leaf=1).predict(features) == labels
    ).all()


def test_exact_match_accuracy_on_held_out_pages(spark, tree):
    htmls, expected_texts = zip(*generate_labelled_pages(1, 100))
    pages_df = make_docs_df(spark, htmls).toDF("page_id", "html")
    assert (
        np.mean(
            np.array(collect_ordered_by_id(extract_main_text(pages_df, tree), "text"))
            == expected_texts
        )
        >= 0.97
    )


def test_handles_edge_case_pages_and_column_name_collisions(spark, tree):
    long_text = " ".join(["wörd😀"] * 100_000)
    htmls = [None, "", "<footer><p>no article on this page at all", f"<p>{long_text}"]
    pages_df = make_docs_df(spark, htmls).toDF("page_id", "html")
    extracted_df = extract_main_text(
        pages_df.union(pages_df).withColumn("text", F.lit(1)), tree
    )
    assert (
        collect_sorted_rows(extracted_df, "text", "n_chars")
        == [("", 0)] * 6 + [(long_text, len(long_text))] * 2
    )


def test_handles_empty_tables(spark):
    pages_df = spark.createDataFrame(
        [("<p>text", "text")], "html string, main_text string"
    )
    tree = train_block_tree(label_blocks(pages_df.limit(0)))
    assert collect_sorted_rows(extract_main_text(pages_df, tree), "text") == [("",)]
    assert extract_main_text(pages_df.limit(0), tree).collect() == []
