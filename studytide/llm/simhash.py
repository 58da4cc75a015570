"""Near-duplicate detection using SimHash and the pigeonring filter of Qin and Xiao (2018).

The fingerprint bits are treated as a ring of ``m`` segments. If two fingerprints differ in at most ``d``
bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits. With ``m = 2 d + 1`` the first two segments must match, so they form the join key.
Longer chains prune the candidate pairs before the full Hamming distance check.

Fingerprints are deduplicated before the search. Oversized buckets skip the self-join: their members
share the key bits, so the filter is applied recursively to a smaller ring of the remaining bits.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.llm.batches import apply_text_kernel
from studytide.llm.components import connected_components
from studytide.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    find_frequent_keys,
    materialize,
)
from studytide.llm.kernels.fingerprints import fingerprints

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the group's ``component_id`` for each input row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Text shorter than one shingle
    is treated as a single shingle. Groups are the connected components of fingerprints within Hamming
    distance ``max_distance``, and each is identified by its minimum document id.

    Null and blank texts have fingerprint zero and are matched like any other. Rows with null ids are
    grouped but do not determine ``component_id``, which is null if all ids in the group are null.
    Duplicate rows are preserved. All shingles contribute to the fingerprint, regardless of text length.
    Empty input returns an empty DataFrame.
    """
    members = _assign_components(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``find_near_duplicate_groups``, choosing the lowest id (nulls last)."""
    members = _assign_components(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    canonical_keys = materialize(
        members.groupBy("root")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    # Rows with the same id and text are deduplicated both before and after the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.to_json(F.col("doc").dropFields("text"))
        )
    )
    deduplicated = (
        with_document_key(docs).withColumn("copy", row_number).filter("copy = 1")
    )
    return deduplicated.join(canonical_keys, DOCUMENT_KEY, "left_semi").select("doc.*")


def find_hamming_pairs(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``low < high`` of ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair may appear more than once. ``max_bucket_size`` limits the number of fingerprints per join
    key and does not affect which pairs are found.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31.")
    n_segments = 2 * max_distance + 1
    n_bits = 64
    pair_dfs = []
    rings = df.select(
        "fingerprint", F.col("fingerprint").alias("ring"), F.lit(0).alias("bucket")
    ).distinct()
    while True:
        key_bits = min(2, n_segments) * n_bits // n_segments
        rotations = _bucket_rotations(materialize(rings), n_bits, n_segments, key_bits)
        hot_buckets = find_frequent_keys(rotations, "bucket", max_bucket_size)
        if key_bits == 0 or hot_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                pair_dfs,
                _find_pairs_within_distance(
                    rotations, n_bits, n_segments, max_distance
                ),
            )
        pair_dfs.append(
            _find_pairs_within_distance(
                rotations.join(hot_buckets, "bucket", "left_anti"),
                n_bits,
                n_segments,
                max_distance,
            )
        )
        rings = rotations.join(hot_buckets, "bucket", "left_semi").withColumn(
            "ring", F.shiftrightunsigned("ring", key_bits)
        )
        n_bits -= key_bits


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its component's minimum fingerprint as ``root``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint = apply_text_kernel(
        partial(fingerprints, shingle_words=shingle_words), "bigint", "doc.text"
    )
    doc_fingerprints = materialize(
        with_document_key(docs).select(
            *DOCUMENT_KEY, "doc.doc_id", fingerprint.alias("fingerprint")
        )
    )
    roots = connected_components(
        find_hamming_pairs(doc_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return doc_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _bucket_rotations(
    rings: DataFrame, n_bits: int, n_segments: int, key_bits: int
) -> DataFrame:
    """Explode each ring into one rotation per segment, with that segment in the low bits, and bucket by join key."""
    offsets = (segment * n_bits // n_segments for segment in range(1, n_segments))
    rotations = [
        _low_bits(
            F.shiftrightunsigned("ring", offset).bitwiseOR(
                F.shiftleft("ring", n_bits - offset)
            ),
            n_bits,
        )
        for offset in offsets
    ]
    exploded = rings.select(
        "fingerprint",
        "bucket",
        F.posexplode(F.array("ring", *rotations)).alias("start", "ring"),
    )
    bucket = F.xxhash64("bucket", "start", _low_bits(F.col("ring"), key_bits))
    return exploded.select("fingerprint", "ring", bucket.alias("bucket"))


def _find_pairs_within_distance(
    rotations: DataFrame, n_bits: int, n_segments: int, max_distance: int
) -> DataFrame:
    low = F.col("a.fingerprint")
    high = F.col("b.fingerprint")
    diff_bits = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    chain_filters = [
        F.bit_count(_low_bits(diff_bits, length * n_bits // n_segments))
        <= length * max_distance // n_segments
        for length in range(3, n_segments)
    ]
    within_distance = F.bit_count(low.bitwiseXOR(high)) <= max_distance
    join_conditions = [
        F.col("a.bucket") == F.col("b.bucket"),
        low < high,
        *chain_filters,
        within_distance,
    ]
    return (
        rotations.alias("a")
        .join(rotations.alias("b"), join_conditions)
        .select(low.alias("low"), high.alias("high"))
    )


def _low_bits(value: Column, n_bits: int) -> Column:
    return (
        value
        if n_bits == 64
        else value.bitwiseAND(F.lit((1 << n_bits) - 1).cast("bigint"))
    )
