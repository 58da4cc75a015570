"""Tests for main-text extraction. All pages are synthetic test data."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studytide.errors import NoDataError
from studytide.llm.extraction import (
    extract_main_text,
    label_by_markup,
    load_extractor,
    sample_pages,
    save_extractor,
    train_extractor,
)
from studytide.llm.kernels.crf import LabelledSequences, Crf, negative_log_likelihood
from studytide.llm.kernels.dom import (
    Page,
    describe,
    label_blocks,
    extract_article_by_markup,
    parse,
)
from studytide.llm.queries import read_table
from studytide.session import create_small_df
from tests.llm.texts import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = [
    f"<{end}{tag}>"
    for end in ("", "/")
    for tag in ("p", "b", "li", "td", "tr", "div", "a")
]


def table_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a table-layout page with no semantic markup."""
    rng = random.Random(seed)
    paragraphs = [
        generate_text(rng.random(), rng.randint(1, 60))
        for _ in range(rng.randint(3, 8))
    ]
    menu = "".join(
        f'<p><a href="/">{generate_text(rng.random(), 2)}</a>' for _ in range(4)
    )
    cells = f"<td>{menu}<td><p>{'<p>'.join(paragraphs)}<tr><td><center>{generate_text(rng.random(), 12)}</center>"
    return f"<table><tr>{cells}</table>", " ".join(paragraphs)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p><b>one<br>two<p>thr<i>ee</i> \n four</p>five",
            ["one two", "three four", "five"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><p>a<script>x</script>b",
            ["ab"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;1 < 2 &unknown;",
            ["<b> &amp; ééé 1 < 2 &unknown;"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><th>f</table>",
            list("abcdef"),
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span>d<noscript><p>e</noscript>f",
            ["bdf"],
        ),
        ("</div></b>a<div>b</span>c<div>d</div>e", ["a", "bc", "d", "e"]),
        ("<div>" * 100_000 + "deep", ["deep"]),
    ],
    ids=[
        "unclosed",
        "unseen",
        "references",
        "implied ends",
        "hidden",
        "stray ends",
        "deep",
    ],
)
def test_parses_html_into_leaf_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*TAGS, "x"])))
def test_preserves_text_in_malformed_html(tokens):
    page = Page("".join(tokens))
    assert "".join(block.text for block in page.blocks).count("x") == tokens.count("x")
    assert len(describe(page)[0]) == len(page.blocks)


def test_derives_labels_from_markup_or_main_text():
    page = Page(
        "<header>News</header><nav>News</nav><article><header><h1>News</h1></header><p>News of the day</p>"
        '<div class="adSlot">day</div><section id="comments"><article>First</article></section></article>'
    )
    assert extract_article_by_markup(page) == "News News of the day"
    assert label_blocks(page, "News\nNews of the day") == [0, 0, 1, 1, 0, 0]


def test_page_wide_form_or_layout_wrapper_is_not_boilerplate():
    inner_html = f"<nav>Home</nav><h1>Title</h1><p>{generate_text(1, 40)}<div class=sidebar>Beside</div>"
    page = parse(
        f'<body style="display:none"><form><div class="sidebar-left">{inner_html}</div></form>'
    )
    assert [set(block.furniture) for block in page.blocks] == [
        {"menu"},
        set(),
        set(),
        {"sidebar"},
    ]
    assert parse(f"<aside>{generate_text(1, 40)}</aside>").blocks[0].furniture == {
        "sidebar"
    }


def test_crf_loss_gradient_and_decoding_match_brute_force():
    rng = np.random.default_rng(0)
    lengths, names = np.array([1, 5, 3]), list("abcd")
    ids = rng.integers(0, 4, (9, 2))
    links = rng.integers(0, 2, 9)
    labels = rng.integers(0, 2, 9)
    loss = negative_log_likelihood(
        LabelledSequences(lengths, np.full(9, 2), ids.ravel(), names, links, labels)
    )
    for parameters in rng.normal(size=(20, 12)):
        transitions, expected = parameters[4:].reshape(2, 2, 2), 0
        for rows in np.split(np.arange(9), [1, 6]):
            scores = {
                path: parameters[ids[rows]].sum(axis=1) @ path
                + transitions[links[rows[1:]], path[:-1], path[1:]].sum()
                for path in product((0, 1), repeat=len(rows))
            }
            expected += (
                np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[rows])]
            )
            crf = Crf(dict(zip(names, parameters)), transitions.tolist())
            assert tuple(crf.decode(np.array(names)[ids[rows]], links[rows])) == max(
                scores, key=scores.get
            )
        value, gradient = loss(parameters)
        assert value == pytest.approx(expected)
        numerical_gradient = [
            (loss(parameters + 1e-6 * step)[0] - value) / 1e-6 for step in np.eye(12)
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_learns_non_semantic_layout_from_labels(spark, tmp_path):
    examples = [*map(table_page, range(80)), (None, "a"), ("a", None)]
    labelled_df = create_small_df(spark, examples, "html string, main_text string")
    extractor = train_extractor(labelled_df, max_pages=50)
    assert (
        train_extractor(labelled_df.union(labelled_df).repartition(5), max_pages=50)
        == extractor
    )
    save_extractor(spark, extractor, f"{tmp_path}/field.json")
    held_out = {seed: table_page(seed) for seed in range(100, 200)}
    pages_df = create_small_df(
        spark,
        [(seed, None, page) for seed, (page, _) in held_out.items()],
        PAGES_SCHEMA,
    )
    rows = extract_main_text(
        pages_df, load_extractor(spark, f"{tmp_path}/field.json")
    ).collect()
    assert np.mean([row.text == held_out[row.page_id][1] for row in rows]) >= 0.98


def test_sampling_respects_limits_and_training_requires_text(spark):
    pages_df = create_small_df(
        spark, [(n, None, f"{n:010d}") for n in range(100)], PAGES_SCHEMA
    )
    assert (
        sample_pages(pages_df, 20).count(),
        sample_pages(pages_df, 20, max_bytes=75).count(),
    ) == (20, 7)
    for examples in ([], [("<br>", "")]):
        with pytest.raises(NoDataError):
            train_extractor(
                create_small_df(spark, examples, "html string, main_text string")
            )


def test_extracts_text_from_held_out_and_edge_case_pages(spark, given_dir):
    pages_df = read_table(spark, given_dir, "pages")
    extractor = train_extractor(label_by_markup(pages_df), max_pages=40)

    def extract_article_text(markup: str) -> str:
        article_html = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages_df.collect()
    ]
    assert collect_sorted_tuples(extract_main_text(pages_df, extractor)) == sort_rows(
        expected
    )

    line = f"{generate_text(1, 30)}."
    short_page, long_page = (
        f"<article>{f'<p>{line}' * count}</article>" for count in (1, 20_000)
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<script>x"),
        *[(None, "u", short_page)] * 2,
        (4, "u", long_page),
    ]
    edge_cases_df = with_conflicting_columns(
        create_small_df(spark, rows, PAGES_SCHEMA)
    ).withColumnRenamed("doc", "text")
    texts = ["", "", "", line, line, " ".join([line] * 20_000)]
    assert collect_sorted_tuples(
        extract_main_text(edge_cases_df, extractor)
    ) == sort_rows((*row[:2], text) for row, text in zip(rows, texts))
    assert extract_main_text(edge_cases_df.limit(0), extractor).collect() == []
