"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

Only the chunk length histogram is collected to the driver. The resulting plan maps the n-th chunk of
each length to a sequence and offset. Spark then ranks the chunks by length group and joins them to the plan.
"""

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.llm.frames import add_group_row_number, materialize
from studytide.llm.kernels import tokens
from studytide.llm.patterns import PackingLayout, plan_layouts
from studytide.session import create_small_df

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_RUN_SCHEMA = "length bigint, first_rank bigint, stop_rank bigint, times bigint, first_sequence bigint, first_offset bigint"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split the tokens into chunks.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Documents
    longer than ``capacity`` are split so that every chunk except the first is full. ``ids`` is encoded
    as little-endian unsigned 32-bit integers. The ``tokenizers`` file is read on the driver, by
    default from the directory in the ``TOKENIZER_DIR`` environment variable.

    Null or empty text produces one chunk containing only ``eos_token_id``. Each row is treated as a
    document, even if its id is null or duplicated. Empty input returns an empty DataFrame.
    """
    with open(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tokens.pieces(batches, tokenizer_broadcast.value, capacity, eos_token_id)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    The only required column is ``length``, which must be between 1 and ``capacity``. Other columns
    pass through, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate
    rows are packed separately. Packing is deterministic, and empty input returns an empty DataFrame.
    """
    row = F.struct(
        *(
            chunks[f"`{name}`"]
            for name in chunks.columns
            if name not in ("sequence_id", "offset")
        )
    )
    materialized = materialize(
        chunks.select(
            F.col("length").cast("bigint"),
            F.xxhash64(row).alias("turn"),
            row.alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    # The plan is small: a few layouts per length, each with at most sqrt(2 * capacity) distinct lengths.
    runs = create_small_df(
        chunks.sparkSession,
        list(_assign_rank_ranges(plan_layouts(histogram, capacity))),
        _RUN_SCHEMA,
    )
    ranked = add_group_row_number(materialized, "length", ["turn"], "rank")
    assigned = ranked.join(F.broadcast(runs), "length").filter(
        "first_rank <= rank AND rank < stop_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks in offset order into one row per ``sequence_id`` with ``ids``, ``n_tokens`` and ``pieces``."""
    chunk_struct = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(chunk_struct)).alias("members")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.aggregate(
            "members.length", F.lit(0).cast("bigint"), lambda acc, length: acc + length
        ).alias("n_tokens"),
        F.transform("members", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _assign_rank_ranges(layouts: Iterable[PackingLayout]) -> Iterator[tuple]:
    """Assign each run in the layouts a contiguous range of ranks among the chunks of its length."""
    next_rank, sequence_id = Counter(), 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, n_chunks in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + n_chunks * n_sequences, n_chunks, sequence_id, offset
            next_rank[length] += n_chunks * n_sequences
            offset += n_chunks * length
        sequence_id += n_sequences
