"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
Only ``doc_id`` and ``text`` are read, so other columns may have any name and contain nulls. Texts are
never truncated, and an empty input produces an empty output.

When run as a script, takes the input directory and writes the tokenized sequences to a new output directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from studytide.llm.decontamination import drop_contaminated
from studytide.llm.frames import materialize
from studytide.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from studytide.llm.quality import filter_by_quality
from studytide.llm.queries import (
    load_benchmark_items,
    build_packing_manifest,
    read_table,
)
from studytide.llm.simhash import drop_near_duplicates
from studytide.llm.substrings import remove_duplicate_spans
from studytide.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short and repetitive documents, including those with null or empty text.

    Rows are evaluated independently, so rows with null or duplicate ids are kept if their text passes.
    """
    return filter_by_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows collapse to one, and null ids sort last. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated span of at least 200 bytes, and drop documents that become empty.

    Updates ``n_chars``. Null and empty texts are kept, ids may be null, and identical rows count as duplicates.
    """
    return remove_duplicate_spans(docs, min_length=200)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts never match. Rows are evaluated independently, regardless of id.
    """
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text becomes a single EOS token. Rows with null or duplicate ids are all packed.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in stages:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, but keep the token ids and assemble them into one row per sequence."""
    return assemble_sequences(
        pack_chunks(tokenize_into_chunks(run(spark, sf_dir, STAGES[:-1])))
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    build_training_sequences(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
