"""Main-text extraction from HTML using a conditional random field (CRF) over each page's leaf blocks.

The CRF is trained on a bounded sample of labelled pages. The model has at most a few hundred weights,
and inference runs map-side, so it needs no shuffle.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.errors import NoDataError
from studytide.llm.batches import apply_text_kernel
from studytide.llm.kernels.crf import LabelledSequences, Crf, fit
from studytide.llm.kernels.dom import (
    describe,
    label_blocks,
    extract_article_by_markup,
    parse,
)
from studytide.sources import files

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BYTES = 64 * 1024 * 1024
_SEQUENCE_SCHEMA = (
    "features array<array<string>>, links array<bigint>, labels array<bigint>"
)


def sample_pages(
    pages: DataFrame, max_pages: int, max_bytes: int = MAX_TRAINING_BYTES
) -> DataFrame:
    """Return a deterministic random sample of distinct pages within both limits. Sorts hashes, not full pages."""
    hashed = pages.select(F.struct("*").alias("page"), F.xxhash64("html").alias("draw"))
    sizes = hashed.select("draw", F.octet_length("page.html").alias("bytes")).filter(
        F.col("bytes") > 0
    )
    sampled_hashes = []
    for page_hash, size in sizes.distinct().orderBy("draw").take(max_pages):
        if size <= max_bytes:
            sampled_hashes.append(page_hash)
            max_bytes -= size
    sampled = hashed.filter(
        f"draw IN ({', '.join(map(str, sampled_hashes)) or 'NULL'})"
    )
    return sampled.dropDuplicates(["draw"]).select("page.*")


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``main_text`` for pages with article markup, for use as fallback training labels."""

    def extract_articles(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_by_markup(parse(html)) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.select(
        "html",
        apply_text_kernel(extract_articles, "string", _valid_utf8_html()).alias(
            "main_text"
        ),
    ).dropna()


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    l2: float = 1.0,
    max_iterations: int = 80,
) -> Crf:
    """Train the CRF on at most ``max_pages`` and ``max_bytes`` of ``html`` labelled with ``main_text``.

    Rows with a null in either column are dropped. Raises ``NoDataError`` if no example contains text.
    """

    def build_sequences(html_batch: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = map(parse, html_batch.to_pylist())
        rows = [
            (*describe(page), label_blocks(page, text))
            for page, text in zip(pages, main_texts.to_pylist())
        ]
        features_type = pa.list_(pa.list_(pa.string()))
        int_list_type = pa.list_(pa.int64())
        return pa.array(
            rows,
            pa.struct(
                {
                    "features": features_type,
                    "links": int_list_type,
                    "labels": int_list_type,
                }
            ),
        )

    sample = sample_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages, max_bytes
    )
    sequences = sample.select(
        F.xxhash64("html").alias("draw"),
        F.arrow_udf(build_sequences, _SEQUENCE_SCHEMA)(_valid_utf8_html(), "main_text"),
    )
    features, links, labels = (
        sequences.toArrow().sort_by("draw").column(1).combine_chunks().flatten()
    )
    lengths = pc.list_value_length(labels).to_numpy()
    block_features = features.flatten()
    if not len(block_features):
        raise NoDataError("No labelled page holds any text.")
    feature_names = block_features.flatten().unique().sort()
    examples = LabelledSequences(
        lengths=lengths[lengths > 0],
        n_features=pc.list_value_length(block_features).to_numpy(),
        feature_ids=pc.index_in(block_features.flatten(), feature_names).to_numpy(),
        feature_names=feature_names.to_pylist(),
        links=links.flatten().to_numpy(),
        labels=labels.flatten().to_numpy(),
    )
    return fit(examples, l2, max_iterations)


def extract_main_text(pages: DataFrame, extractor: Crf) -> DataFrame:
    """Return one row per input row with ``page_id``, ``url`` and the main ``text`` predicted by the CRF.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a single space. Null or empty ``html``, or a page with no main blocks, yields an
    empty string. Long and deeply nested pages are parsed in full. IDs and URLs pass through unchanged,
    including nulls and duplicates, and other columns are ignored. Empty input yields an empty result.
    """

    def extract_page(html: str | None) -> str:
        page = parse(html)
        return " ".join(
            block.text
            for block, label in zip(page.blocks, extractor.decode(*describe(page)))
            if label
        )

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, html_batch.to_pylist()), pa.string())

    return pages.select(
        "page_id",
        "url",
        apply_text_kernel(extract_batch, "string", _valid_utf8_html()).alias("text"),
    )


def save_extractor(spark: SparkSession, extractor: Crf, path: str) -> None:
    files.write_json(spark, path, extractor._asdict())


def load_extractor(spark: SparkSession, path: str) -> Crf:
    return Crf(**files.read_json(spark, path))


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8("html")
