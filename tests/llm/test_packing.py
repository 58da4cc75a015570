import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studytide.llm import queries
from studytide.llm.kernels.tokens import Encoder
from studytide.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_chunks,
    tokenize_into_chunks,
)
from studytide.llm.patterns import (
    enumerate_patterns,
    solve_pattern_counts,
    plan_layouts,
)
from studytide.session import create_small_df
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict, capacity: int) -> int:
    """Assert that the packing plan matches the chunk length histogram exactly, and return the sequence count."""
    layouts = plan_layouts(histogram, capacity)
    planned_counts = Counter()
    for runs, count in layouts:
        assert (
            count > 0 and sum(length * repeats for length, repeats in runs) <= capacity
        )
        for length, repeats in runs:
            planned_counts[length] += repeats * count
    assert planned_counts == Counter(histogram)
    return sum(layout.count for layout in layouts)


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text("ab's \n\t1.é\xa0\x1c\x85"))
def test_token_ids_match_tokenizers_library(encoder, ids_of, text):
    assert encoder.fast and encoder.encode(text).tolist() == ids_of(text)


def test_encoder_handles_special_tokens_long_whitespace_and_custom_normalizer(
    encoder, ids_of, definition
):
    for text in ("one<|endoftext|>two", " " * 1_100_000 + "x"):
        assert encoder.encode(text).tolist() == ids_of(text)
    lowercase_encoder = Encoder(
        json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
    )
    assert not lowercase_encoder.fast and lowercase_encoder.encode(
        "Hello World"
    ).tolist() == ids_of("hello world")


def test_enumerates_all_patterns():
    assert enumerate_patterns(5, 3).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


@given(st.lists(st.integers(0, 1000), min_size=12, max_size=12))
def test_pattern_counts_satisfy_optimality_conditions(length_counts):
    patterns = enumerate_patterns(12, 3)
    matrix = np.array(
        [np.bincount(pattern, minlength=13)[1:] for pattern in patterns]
    ).T
    pattern_counts = solve_pattern_counts(
        patterns, np.array([0, *length_counts], float)
    )
    x = np.array([pattern_counts.get(pattern, 0) for pattern in range(len(patterns))])
    gradient = matrix.T @ (length_counts - matrix @ x)
    assert (
        x.min() >= 0
        and gradient.max() < 1e-5
        and np.abs(gradient[x > 0]).max(initial=0) < 1e-5
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12) | st.integers(1, 5)))
def test_plan_matches_any_histogram_exactly(histogram):
    count_planned_sequences(histogram, 30)


@pytest.mark.parametrize("median", [30, 300, 700])
def test_planned_sequence_count_is_near_lower_bound(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.9, 300_000).astype(int)
        % 2048
        + 1
    )
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 2048)
        <= 1.01 * lengths.sum() / 2048
    )


def test_packing_round_trips_every_document(spark, ids_of):
    rows = [
        *((n, generate_text(n, 3 * n)) for n in range(40)),
        (40, None),
        (41, generate_text(1, 30_000)),
        (42, " a" * 63),
    ]
    packed_df = pack_chunks(
        tokenize_into_chunks(
            with_conflicting_columns(make_documents_df(spark, rows)), capacity=64
        ),
        64,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 64
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    for doc_id, text in rows:
        ordered_chunks = [
            chunks_by_doc[doc_id][index] for index in range(len(chunks_by_doc[doc_id]))
        ]
        assert [token for chunk in ordered_chunks for token in chunk] == [
            *ids_of(text),
            0,
        ]
        assert all(len(chunk) == 64 for chunk in ordered_chunks[1:])


def test_packing_handles_duplicate_rows_and_skewed_lengths(spark, many_partitions):
    rows = (
        [(None, 3)] * 50
        + [(n, 5) for n in range(9000)]
        + [(n, 1 + n % 16) for n in range(160)]
    )
    chunks_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, length int")
    )
    packed_df = pack_chunks(chunks_df, 16)
    assert collect_sorted_tuples(packed_df.select("doc_id", "length")) == sort_rows(
        rows
    )
    # Packed separately, the three groups of rows need 10, 3000 and 85 sequences.
    assert count_sequences(packed_df.collect(), 16) <= 1.01 * (10 + 3000 + 85)
    assert collect_sorted_tuples(
        pack_chunks(packed_df.repartition(7), 16)
    ) == collect_sorted_tuples(packed_df)


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_small_df(spark, [(0,), (9,), (None,), (8,)], "length int"), 8
        )


def test_query_packs_every_token_once(spark, given_dir, ids_of):
    texts = (
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    rows = sorted(queries.pattern_packing(spark, given_dir).collect())
    token_counts = Counter()
    for row in rows:
        assert row.start == token_counts[row.doc_id] and (
            row.piece == 0 or row.length == 2048
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert count_sequences(rows, 2048) <= 1.01 * token_counts.total() / 2048
