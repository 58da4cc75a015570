import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studytide.llm import queries
from studytide.llm.kernels import repetition
from studytide.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def base_measures(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_ngram_positions(words, 3)),
    }


def all_measures(text: str | None, min_repeat_words: int) -> dict:
    words = WORD.findall(text or "")
    repeated_positions = find_repeated_ngram_positions(words, min_repeat_words)
    return base_measures(text) | {
        "n_repeat_spans": sum(
            pos - 1 not in repeated_positions for pos in repeated_positions
        ),
        "covered_chars": sum(len(words[pos]) for pos in repeated_positions),
        "longest_repeat": max(
            (
                size
                for size in range(len(words))
                if find_repeated_ngram_positions(words, size)
            ),
            default=0,
        ),
    }


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    symbols = [*values, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        next(n for n in range(99) if symbols[a + n] != symbols[b + n])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert repetition.build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert repetition.build_lcp_array(
        np.array(symbols), np.array(suffix_array)
    ).tolist() == [0, *expected_lcp]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aé#  \n\n\t\r\xa0😀", max_size=80), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_metrics_match_brute_force(texts, min_repeat_words):
    metrics = repetition.measure(
        pa.array(["skipped", *texts], pa.string())[1:], min_repeat_words
    )
    assert metrics.to_pylist() == [
        all_measures(text, min_repeat_words) for text in texts
    ]


def test_each_threshold_rejects_independently(spark):
    short_passage = generate_text(1, 20)
    long_passage = generate_text(2, 201)
    texts = {
        "clean": generate_text(3, 50),
        "one quotation": f"{short_passage} {generate_text(4, 200)} {short_passage}",
        "short": generate_text(5, 49),
        "stuck": "again " * 80,
        "covered": f"{short_passage} {generate_text(6, 60)} {short_passage}",
        "long repeat": f"{long_passage} {generate_text(7, 2000)} {long_passage}",
    }
    rows = (
        evaluate_quality(make_documents_df(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [name for name, row in zip(texts, rows) if row.base_failed] == [
        "short",
        "stuck",
    ]
    assert [name for name, row in zip(texts, rows) if row.kept] == [
        "clean",
        "one quotation",
    ]
    assert (
        rows[-1].longest_repeat == 201
        and rows[-1].covered_fraction < QualityRules().max_covered_fraction
    )


def test_handles_edge_case_rows(spark):
    clean_text = generate_text(1, 100)
    repetitive_text = "tick tock " * 300_000
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (None, clean_text),
            (3, clean_text),
            (3, clean_text),
            (4, repetitive_text),
        ],
    )
    quality_df = evaluate_quality(with_conflicting_columns(docs)).select(
        "doc_id", "n_words", "n_repeat_words", "kept"
    )
    assert collect_sorted_tuples(quality_df) == [
        (1, 0, 0, False),
        (2, 0, 0, False),
        (3, 100, 0, True),
        (3, 100, 0, True),
        (4, 600_000, 600_000, False),
        (None, 100, 0, True),
    ]
    wide_df = with_conflicting_columns(docs)
    assert collect_sorted_tuples(filter_by_quality(wide_df)) == collect_sorted_tuples(
        wide_df.filter(wide_df.text == clean_text)
    )
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark, given_dir):
    plan = (
        filter_by_quality(queries.read_table(spark, given_dir, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        plan.toString().count("ArrowEvalPython") == 1
        and "Exchange" not in plan.toString()
    )


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, given_dir):
    texts = dict(
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    high_quality_ids = {
        row.doc_id
        for row in queries.read_table(spark, given_dir, "labels")
        .filter("quality = 1")
        .collect()
    }
    rows = queries.quality_rules(spark, given_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert base_measures(texts[row.doc_id]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if row.doc_id in high_quality_ids and not row.base_failed
            ]
        )
        > 0.98
    )
