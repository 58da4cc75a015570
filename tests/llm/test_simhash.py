import random
from itertools import combinations

import pytest
import xxhash

from studytide.llm import queries
from studytide.llm.components import connected_components
from studytide.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from studytide.session import create_small_df
from tests.llm.texts import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 256), (1, 256), (2, 256), (2, 8), (3, 40), (6, 256)],
)
def test_hamming_pairs_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance + 1)))
        for _ in range(400)
    )
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    pairs_df = find_hamming_pairs(
        create_small_df(spark, list(zip(fingerprints)), "fingerprint bigint"),
        max_distance,
        max_bucket,
    )
    expected = {
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= max_distance
    }
    assert set(collect_sorted_tuples(pairs_df)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1050))]
    edges += [tuple(rng.sample(range(3000, 3100), 2)) for _ in range(70)]
    roots_df = connected_components(
        create_small_df(spark, list(map(sorted, edges)), "low bigint, high bigint")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(roots_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    duplicate_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    rows = [
        *((9, None), (7, ""), (8, " \n\t")),
        *((11, "Two WORDS"), (10, "two\vwords "), (12, "É"), (13, "é")),
        *((21, long_text), (20, f"{long_text} postscript")),
        *(
            (30, duplicate_text),
            (30, duplicate_text),
            (None, duplicate_text),
            (None, null_id_text),
        ),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    group_ids = [7, 7, 7, 10, 10, 12, 13, 20, 20, 30, 30, 30, None]
    expected = [
        (doc_id, to_signed_int64(compute_simhash(text)), group_id)
        for (doc_id, text), group_id in zip(rows, group_ids, strict=True)
    ]
    assert collect_sorted_tuples(find_near_duplicate_groups(docs)) == sort_rows(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "root")) == sort_rows(
        (group_id, "own root") for group_id in set(group_ids)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, given_dir):
    docs = (
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in docs}
    group_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(
        queries.simhash_near_dedup(spark, given_dir)
    ) == sort_rows(expected)
