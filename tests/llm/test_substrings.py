import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studytide.llm import queries
from studytide.llm.kernels.collection_bwt import sorted_suffixes
from studytide.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    """Count every sliding byte window to find duplicates, and return (doc_id, n_bytes, spans, kept) per document."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[pos : pos + window]
        for data in encoded_texts
        for pos in range(len(data) - window + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return sort_rows(results)


def found(docs, *args) -> list[tuple]:
    rows = find_duplicate_spans(docs, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(
    deadline=None,
    max_examples=150,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(st.lists(st.integers(1, 4), max_size=12), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path, strings, block_rows):
    symbols = [symbol for string in strings for symbol in (*string, 0)]
    suffixes = sorted(
        (symbols[pos : symbols.index(0, pos)], pos) for pos in range(len(symbols))
    )
    expected_lcp = [
        len(os.path.commonprefix([a, b]))
        for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]
    blocks = list(
        sorted_suffixes(np.array(symbols, np.int32), str(tmp_path), block_rows)
    )
    bwt, lcp, suffix_array = (
        np.concatenate(column).tolist() for column in zip(*blocks)
    )
    assert suffix_array == [pos for _, pos in suffixes]
    assert bwt == [symbols[pos - 1] for pos in suffix_array]
    assert lcp == [0, *expected_lcp]
    assert max(len(block.lcp) for block in blocks) <= block_rows and not any(
        tmp_path.iterdir()
    )


@pytest.mark.parametrize(
    ("window", "max_key_segments"), [(2, 1000), (11, 1000), (16, 3), (20, 1)]
)
def test_matches_brute_force_on_binary_alphabet(spark, window, max_key_segments):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(window**2 // 2)
    ]
    assert found(
        make_documents_df(spark, rows), window, max_key_segments
    ) == brute_force_deduplicate(rows, window)


@pytest.mark.parametrize("max_key_segments", [2048, 4])
def test_matches_brute_force_on_injected_duplicates_and_edge_cases(
    spark, many_partitions, max_key_segments
):
    digits = "".join(random.Random(0).choices("0123456789", k=1000))
    passage = generate_text(1, 70)
    long_text = generate_text(2, 40_000)
    rows = [
        *(
            (
                100 + n,
                f"{generate_text(10 + n, n)} {passage[n:]} {generate_text(60 + n, 40)}",
            )
            for n in range(40)
        ),
        *((1, f"<{digits[:199]}>"), (2, f"[{digits[:199]}]")),
        *((3, f"<{digits[200:400]}>"), (4, f"[{digits[200:400]}]")),
        *((5, digits[400:550]), (6, digits[550:700]), (7, digits[400:700])),
        (8, f"{digits[700:950]} é {digits[700:950]} è"),
        *((9, "z" * 200), (10, "y" * 201), (11, "tick tock " * 500)),
        *((12, None), (13, ""), (None, passage), (None, generate_text(3, 50))),
        *(
            (14, generate_text(4, 50)),
            (14, generate_text(4, 50)),
            (14, generate_text(5, 50)),
        ),
        *((15, long_text), (16, long_text[60_000:140_000])),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert found(docs, 200, max_key_segments) == brute_force_deduplicate(rows, 200)


@pytest.mark.parametrize("max_key_segments", [2048, 1])
def test_matches_brute_force_on_piecewise_periodic_texts(spark, max_key_segments):
    rng = random.Random(1)
    periodic_texts = [
        "".join(rng.choices("abc", k=period)) * rng.randint(1, 900 // period)
        for period in range(1, 150)
    ]
    rows = [
        (
            n,
            "".join(
                part[: rng.randrange(900)] for part in rng.choices(periodic_texts, k=4)
            ),
        )
        for n in range(60)
    ]
    assert found(
        make_documents_df(spark, rows), 200, max_key_segments
    ) == brute_force_deduplicate(rows, 200)


def test_scales_to_long_single_character_run(spark):
    size = 20_000_000
    assert found(make_documents_df(spark, [(1, f"<{'a' * size}>")])) == [
        (1, size + 2, [(1, size + 1)], b"<>")
    ]


def test_span_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"one ä{passage}é end"),
        (2, f"two Ĥ{passage}è fin"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    cleaned_df = remove_duplicate_spans(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(
        cleaned_df.select("doc_id", "text", "n_chars", "spans")
    ) == [
        (1, "one  end", 8, "own spans"),
        (2, "two  fin", 8, "own spans"),
        (4, None, -1, "own spans"),
        (5, "", -1, "own spans"),
        (6, "alone", -1, "own spans"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert found(make_documents_df(spark, [])) == []


def test_query_matches_brute_force(spark, given_dir):
    rows = collect_sorted_tuples(
        queries.read_table(spark, given_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_deduplicate(rows, 200)
    ]
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, given_dir)
    ) == sort_rows(expected)
