"""Exact substring deduplication: remove all occurrences of long substrings that are repeated in the corpus.

1. Split texts into overlapping segments so that identical windows fall in segments with the same key.
   Only keys and locations are shuffled. A segment with a unique key cannot contain a duplicate.
2. Fetch the bytes of the remaining segments, then count and deduplicate identical segments.
3. Split hot keys (those with too many distinct segments) by longer shared substrings, up to the
   full window. This bounds the work per key without missing any matches.
4. In each task, build the Burrows-Wheeler transform and LCP array for collections of segments,
   column by column using sequential file I/O, and extract the duplicate windows from them.
5. Join the duplicates back to their locations and merge them into spans per document.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    find_frequent_keys,
    materialize,
)
from studytide.llm.kernels.collection_bwt import MAX_SYMBOLS
from studytide.llm.kernels.segments import cut, find_repeats, locate, narrow
from studytide.session import temporary_folder

MIN_LENGTH = 200
MAX_KEY_SEGMENTS = 2048
BAND_FAN_OUT = 6
_LOCATION_SCHEMA = "doc_key bigint, text_hash bigint, start int, key bigint, lead smallint, further int"
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, digest binary, content binary"


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_key_segments: int = MAX_KEY_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for each input row.

    A UTF-8 byte is removed if it falls in a window of ``min_length`` bytes that also occurs at another
    position in any document; all occurrences are removed. ``spans`` lists the maximal ranges of removed
    bytes in order, as ``start`` and exclusive ``end``. ``max_key_segments`` limits memory use per task and
    does not affect the result.

    Null text is treated as empty. Each row is treated as a document, even if its id is null or duplicated,
    so identical rows count as duplicates of each other. Long texts are scanned in blocks, without
    truncation. Empty input returns an empty DataFrame.
    """
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), min_length, max_key_segments
    )
    retained_bytes = F.concat_ws("", _retained_fragments()).cast("binary")
    return docs_with_spans.select(
        "doc.doc_id",
        F.length(_text_bytes()).cast("bigint").alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_key_segments: int = MAX_KEY_SEGMENTS,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, and update ``n_chars`` if present.

    Partially removed multi-byte characters are stripped entirely, and documents left empty are dropped.
    Rows without duplicate spans, including those with null or empty text, are returned unchanged.
    """

    def trim_partial_characters(fragment: Column) -> Column:
        return F.when(F.is_valid_utf8(fragment), fragment).otherwise(
            F.btrim(F.make_valid_utf8(fragment), F.lit("�"))
        )

    has_no_spans = F.size("spans") == 0
    cleaned_doc = F.col("doc").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    return (
        _with_spans(docs, min_length, max_key_segments)
        .withColumn(
            "rest",
            F.concat_ws(
                "", F.transform(_retained_fragments(), trim_partial_characters)
            ),
        )
        .filter(has_no_spans | (F.col("rest") != ""))
        .select(F.when(has_no_spans, F.col("doc")).otherwise(cleaned_doc).alias("doc"))
        .select("doc.*")
    )


def _with_spans(docs: DataFrame, window: int, max_key_segments: int) -> DataFrame:
    if not 2 <= window <= MAX_SYMBOLS // 2:
        raise ValueError(f"min_length must lie between 2 and {MAX_SYMBOLS // 2}.")
    keyed_docs = with_document_key(docs)
    texts = keyed_docs.select(*DOCUMENT_KEY, _text_bytes().alias("text"))
    with temporary_folder(docs.sparkSession) as folder:
        candidates = materialize(
            texts.join(
                _find_candidate_segments(texts, window, folder), DOCUMENT_KEY
            ).mapInArrow(cut, _SEGMENT_SCHEMA),
            folder,
        )
        spans = _find_merged_spans(
            _split_hot_keys(candidates, window, max_key_segments, folder),
            window,
            folder,
        )
    return keyed_docs.join(spans, DOCUMENT_KEY, "left").select(
        "doc", F.coalesce("spans", F.array()).alias("spans")
    )


def _find_candidate_segments(texts: DataFrame, window: int, folder: str) -> DataFrame:
    """Return the locations of segments whose key occurs more than once, grouped by document."""
    location = F.struct(
        "start", (F.col("start") + F.col("size")).alias("end"), "key", "lead", "further"
    )
    with temporary_folder(texts.sparkSession) as scratch_folder:
        locations = materialize(
            texts.mapInArrow(
                partial(locate, window=window), f"{_LOCATION_SCHEMA}, size smallint"
            ),
            scratch_folder,
        )
        candidates = locations.join(
            find_frequent_keys(locations, "key", 1), "key", "left_semi"
        )
        return materialize(
            candidates.groupBy(*DOCUMENT_KEY).agg(
                F.array_sort(F.collect_set(location)).alias("wanted")
            ),
            folder,
        )


def _split_hot_keys(
    segments: DataFrame, window: int, max_key_segments: int, folder: str
) -> DataFrame:
    """Repeatedly split keys with more than ``max_key_segments`` distinct segments, preserving all windows."""
    completed_dfs, band = [], window
    while band > 1:
        hot_keys = find_frequent_keys(
            segments.select("key", "digest").distinct(), "key", max_key_segments
        )
        if hot_keys.isEmpty():
            break
        band = max(band // BAND_FAN_OUT, 1)
        completed_dfs.append(segments.join(hot_keys, "key", "left_anti"))
        split_segments = partial(narrow, window=window, band=band)
        segments = materialize(
            segments.join(hot_keys, "key", "left_semi").mapInArrow(
                split_segments, _SEGMENT_SCHEMA
            ),
            folder,
        )
    return reduce(DataFrame.unionByName, completed_dfs, segments)


def _find_merged_spans(segments: DataFrame, window: int, folder: str) -> DataFrame:
    """Return the merged spans for each document that contains a duplicate window."""
    search_segments = partial(find_repeats, window=window, folder=folder)
    segment_counts = segments.groupBy("key", "digest", "lead", "content").agg(
        F.count("*").alias("copies")
    )
    partitioned = segment_counts.repartition("key").sortWithinPartitions("key")
    repeats = materialize(
        partitioned.mapInArrow(search_segments, "digest binary, first int, stop int"),
        folder,
    )

    byte_range = F.expr(
        "named_struct('start', start + first, 'end', start + stop + further)"
    )
    ranges = (
        segments.join(repeats, "digest")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(byte_range).alias("ranges"))
    )
    bounds = ranges.select(
        *DOCUMENT_KEY,
        *(F.sort_array(f"ranges.{edge}").alias(edge) for edge in ("start", "end")),
    )
    span_starts = F.filter(
        "start", lambda offset, i: F.coalesce(offset > F.get("end", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "end", lambda offset, i: F.coalesce(offset < F.get("start", i + 1), F.lit(True))
    )
    return materialize(
        bounds.select(
            *DOCUMENT_KEY,
            F.arrays_zip(span_starts.alias("start"), span_ends.alias("end")).alias(
                "spans"
            ),
        )
    )


def _text_bytes() -> Column:
    return F.coalesce("doc.text", F.lit("")).cast("binary")


def _retained_fragments() -> Column:
    """Return the text fragments outside the spans. A fragment may start or end inside a multi-byte character."""

    def extract_fragments(text_bytes: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the bytes to a lambda argument so they are computed once per document rather than once per fragment.
    return F.transform(F.array(_text_bytes()), extract_fragments)[0]
