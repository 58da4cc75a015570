import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from studytide.errors import MissingInputError
from studytide.llm import queries
from studytide.llm.sharding import (
    SlotMap,
    to_records,
    assign_shards,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def shard_bytes(rows, position_col: str = "position") -> list[int]:
    """Assert that positions in each shard are contiguous from 0, and return the shard sizes in bytes."""
    sizes, counts = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row[position_col]):
        assert row[position_col] == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in range(len(sizes))]


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_size(
    spark, many_partitions
):
    rows = [(n, generate_text(n % 1500, 1 + n % 1500 % 40)) for n in range(4000)] + [
        (-n, generate_text(0, 20)) for n in range(2000)
    ]
    records_df = to_records(make_documents_df(spark, rows))
    assigned_rows = assign_shards(records_df, plan_shards(records_df, 8)).collect()
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.record.text].add(row.shard)
    assert len(shards_by_text.pop(generate_text(0, 20))) == 8 and set(
        map(len, shards_by_text.values())
    ) == {1}
    assert len(assigned_rows) == len(rows) and max(
        shard_bytes(assigned_rows)
    ) < 1.005 * min(shard_bytes(assigned_rows))


@pytest.mark.parametrize(("n_shards", "moved_share"), [(8, 0), (9, 1 / 9), (6, 2 / 8)])
def test_rebalance_minimizes_data_movement(spark, tmp_path, n_shards, moved_share):
    records_df = to_records(
        make_documents_df(
            spark, [(n, generate_text(n, 1 + n % 40)) for n in range(5000)]
        )
    )
    map_dir = str(tmp_path)
    with pytest.raises(MissingInputError):
        SlotMap.load(spark, map_dir)
    plan_shards(records_df, 8).save(spark, map_dir)
    rebalance(records_df, SlotMap.load(spark, map_dir), n_shards).save(spark, map_dir)
    old_map = SlotMap.load(spark, map_dir, version=1)
    new_map = SlotMap.load(spark, map_dir)
    rows = assign_shards(records_df, new_map).collect()
    sizes = shard_bytes(rows)
    assert (
        new_map.version == 2
        and len(sizes) == n_shards
        and max(sizes) < 1.006 * min(sizes)
    )
    moved_bytes = sum(
        row.size for row in rows if row.shard != old_map.shard_of[row.virtual_slot]
    )
    assert moved_bytes == pytest.approx(moved_share * sum(sizes), rel=0.02)


def test_edge_case_rows_are_written_once_and_in_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "x" * 3_000_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assigned_df = assign_shards(to_records(docs), plan_shards(to_records(docs), 3))
    assert sorted(row.size for row in assigned_df.collect()) == [
        8,
        8,
        10,
        12,
        12,
        3_000_008,
    ]
    write_shards(assigned_df, f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards").select("record.*")
    ) == collect_sorted_tuples(docs)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        positions = [
            n
            for file in sorted(shard_dir.glob("part-*"))
            for n in pq.read_table(file)["position"].to_pylist()
        ]
        assert positions == list(range(len(positions)))


def test_slot_map_for_empty_input_uses_every_shard(spark):
    records_df = to_records(make_documents_df(spark, []))
    slot_map = plan_shards(records_df, 4)
    assert Counter(slot_map.shard_of) == dict.fromkeys(range(4), 1024)
    assert assign_shards(records_df, slot_map).collect() == []


def test_query_assigns_all_documents_to_balanced_shards(spark, given_dir):
    docs = (
        queries.read_table(spark, given_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.slot_sharding(spark, given_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_bytes(rows, "slot")
    assert len(sizes) == 24 and max(sizes) < 1.01 * min(sizes)
