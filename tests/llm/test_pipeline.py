import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from studytide.llm.packing import TOKENIZER_FILE
from studytide.llm.queries import build_packing_manifest
from studytide.session import create_small_df, stage
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEM = generate_text(1, 25)
PASSAGE = generate_text(2, 60)
ARTICLE = generate_text(3, 3000)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, folder):
    rows = [
        *((1, None), (2, ""), (3, "too short"), (4, "round and " * 100)),
        *(
            (10, ARTICLE),
            (11, ARTICLE),
            (12, f"{ARTICLE} postscript"),
            (13, generate_text(4, 80)),
            (13, generate_text(4, 80)),
        ),
        *(
            (20, f"{generate_text(5, 60)}<{PASSAGE}>"),
            (21, f"[{PASSAGE}]{generate_text(6, 60)}"),
        ),
        (30, f"{generate_text(7, 60)} {ITEM.upper()} {generate_text(8, 60)}"),
        *((40, generate_text(9, 100_000)), (None, generate_text(10, 80))),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{folder}/documents.parquet"
    )
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")

    doc_ids_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [10, 11, 12, 13, 13, 20, 21, 30, 40, None],
        [10, 13, 20, 21, 30, 40, None],
        [10, 13, 20, 21, 30, 40, None],
        [10, 13, 20, 21, 40, None],
    ]
    expected = dict(rows) | {
        20: f"{generate_text(5, 60)}<>",
        21: f"[]{generate_text(6, 60)}",
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(build_packing_manifest(docs))


@pytest.mark.parametrize(("number", "rows_left"), list(enumerate([0, 1, 4, 4, 4])))
def test_each_stage_handles_nulls_empty_text_and_empty_input(
    spark, folder, number, rows_left
):
    _, apply_stage = corpus_pipeline.STAGES[number]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, None), (1, None), (2, ""), (None, None)])
    )
    assert len(apply_stage(spark, docs, folder).collect()) == rows_left
    assert apply_stage(spark, docs.limit(0), folder).collect() == []


def test_main_writes_sequences_that_decode_to_retained_documents(spark, folder):
    texts = [generate_text(20, 90), generate_text(21, 120)]
    make_documents_df(
        spark, list(enumerate([*texts, *texts, "too short"]))
    ).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    [sequence] = spark.read.parquet(f"{folder}/sequences").collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    decoded = {
        chunk.doc_id: tokenizer.decode(ids[chunk.offset :][: chunk.length - 1])
        for chunk in sequence.pieces
    }
    assert decoded == dict(enumerate(texts))
