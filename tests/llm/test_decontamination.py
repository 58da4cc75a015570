import math
from collections import Counter

import numpy as np
import pytest

from studytide.llm import queries
from studytide.llm.decontamination import drop_contaminated, find_leaks, index_items
from studytide.llm.kernels.wand import BlockMaxIndex
from studytide.session import create_small_df
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def find_leaked_ids(docs, items, **kwargs) -> list[tuple]:
    return collect_sorted_tuples(
        find_leaks(docs, items, **kwargs).select("doc_id", "leaks.item_id")
    )


@pytest.mark.parametrize("block", [1, 4, 32])
@pytest.mark.parametrize("threshold", [1e-9, 0.5, 1.5, 99])
def test_wand_matches_brute_force_scoring(block, threshold):
    rng = np.random.default_rng(block)
    impacts = rng.random((60, 300)) ** 3 * (
        rng.random((60, 300)) < 0.9 / np.arange(1, 61)[:, None]
    )
    query_terms = rng.random((80, 60)) < rng.random((80, 1))
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block)
    hits = sorted(index.search(*np.nonzero(query_terms), threshold))
    scores = query_terms @ impacts
    assert [list(hit[:2]) for hit in hits] == np.argwhere(scores >= threshold).tolist()
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_impacts_are_normalised_bm25_weights(spark):
    texts = ["a b b c", "a c d", "a e e e e f g"]
    index = index_items(
        create_small_df(
            spark, list(enumerate(texts)), "item_id bigint, question string"
        )
    )
    term_counts = [Counter(text.split()) for text in texts]
    for row in index.collect():
        item_counts, weights = term_counts[row.item_id], {}
        for term, tf in item_counts.items():
            doc_freq = sum(term in counts for counts in term_counts)
            saturation = 1.2 * (0.25 + 0.75 * item_counts.total() / (14 / 3))
            weights[term] = (
                math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
                * tf
                * 2.2
                / (tf + saturation)
            )
        expected = {
            term: weight / sum(weights.values()) for term, weight in weights.items()
        }
        assert {
            posting.term: posting.impact for posting in row.postings
        } == pytest.approx(expected)


@pytest.mark.parametrize("max_shard_terms", [10_000, 100])
def test_detects_leaked_items_without_false_positives(spark, max_shard_terms):
    # The questions and answers are synthetic test data.
    question_only = generate_text(1, 40)
    question = generate_text(2, 30)
    answer = generate_text(3, 3)
    long_question = generate_text(4, 500)
    chinese_question = "什么东西越洗越脏而且不洗的时候还有人喝"
    items = [
        (1, question_only, None),
        (2, question, answer),
        (3, long_question, None),
        (4, chinese_question, None),
    ]
    words = question_only.split()
    expected_by_text = {
        f"{generate_text(10, 100)} {question_only} {generate_text(11, 100)}": [1],
        ",\n".join(words).upper(): [1],
        " ".join([*words[:15], "edited", *words[16:]]): [1],
        " ".join(words[:24]): [1],
        " ".join(words[:10]): [],
        " ".join(sorted(words)): [],
        f"«{question}» {generate_text(12, 20)} Answer: {answer}. {question_only}": [
            1,
            2,
        ],
        f"{question} {generate_text(13, 20)}": [],
        f"{generate_text(14, 33)} {long_question}": [3],
        f"{generate_text(15, 150_000)} {question_only}": [1],
        f"问题是{chinese_question}呢": [4],
        generate_text(16, 300): [],
    }
    docs = make_documents_df(spark, list(enumerate(expected_by_text)))
    actual = find_leaked_ids(
        docs,
        create_small_df(spark, items, ITEMS_SCHEMA),
        max_shard_terms=max_shard_terms,
    )
    assert actual == sort_rows(enumerate(expected_by_text.values()))


def test_detects_item_at_every_offset(spark):
    item = generate_text(1, 64)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(10 + n, n)} {item} {generate_text(300 + n, n % 7)}")
            for n in range(140)
        ],
    )
    leaks = find_leaks(
        docs, create_small_df(spark, [(1, item, None)], ITEMS_SCHEMA)
    ).collect()
    assert [
        (round(row.leaks[0].score, 9), row.leaks[0].question_overlap) for row in leaks
    ] == [(1, 1)] * 140


def test_handles_null_empty_and_duplicate_rows(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 20)
    items = [
        (1, first, None),
        (1, first, None),
        (2, first, ""),
        (None, None, second),
        (3, None, None),
        (4, "?!", ""),
    ]
    rows = [(1, None), (2, ""), (3, first), (3, first), (None, second), (4, "?!")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    items = with_conflicting_columns(create_small_df(spark, items, ITEMS_SCHEMA))
    assert find_leaked_ids(docs, items) == [
        (1, []),
        (2, []),
        (3, [1, 2]),
        (3, [1, 2]),
        (4, []),
        (None, [None]),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, items)
    ) == collect_sorted_tuples(docs.filter("doc_id IN (1, 2, 4)"))
    assert collect_sorted_tuples(
        drop_contaminated(docs, items.limit(0))
    ) == collect_sorted_tuples(docs)
    assert find_leaked_ids(docs.limit(0), items) == []


def test_query_finds_all_verbatim_matches_with_few_false_positives(spark, given_dir):
    items = queries.load_benchmark_items(spark, given_dir).collect()
    texts = dict(
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.benchmark_decontamination(spark, given_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    false_positives = 0
    for row in rows:
        verbatim_ids = {
            item.item_id
            for item in items
            if item.question.lower() in texts[row.doc_id].lower()
        }
        assert verbatim_ids <= set(row.item_ids) and row.contaminated == bool(
            row.item_ids
        )
        false_positives += row.n_items - len(verbatim_ids)
    assert false_positives <= len(rows) / 200
