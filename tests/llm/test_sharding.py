import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm.queries import balanced_shards
from gridtally.llm.sharding import ShardStore, SlotMap
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    make_text,
    records,
)


def assert_contiguous_positions(shard_positions):
    positions_by_shard = defaultdict(list)
    for shard, position in shard_positions:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def sum_bytes_by(key, store, version=None):
    return [
        total
        for _, total in store.read(version).groupBy(key).agg(F.sum("size")).collect()
    ]


def test_shards_are_balanced_despite_duplicate_text_skew(spark, tmp_path):
    sample = corpus.sample_rows()
    rows = [
        *sample,
        *((5000 + n, make_text(0, 300)) for n in range(500)),
        (-1, None),
        (-2, "é😀"),
    ]

    actual = index_by_doc_id(
        balanced_shards(spark, corpus.write_corpus(tmp_path, documents=rows))
    )

    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for doc_id, text in rows:
        row, content = actual[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shard_bytes[row["shard"]] += row["size"]
        shards_by_text[text].add(row["shard"])
    assert sorted(shard_bytes) == list(range(40)) and max(
        shard_bytes.values()
    ) < 1.02 * min(shard_bytes.values())
    assert all(len(shards_by_text[text]) == 1 for _, text in sample)
    assert_contiguous_positions((row["shard"], row["slot"]) for row in actual.values())


def test_oversized_slot_is_split_across_files_without_reassigning_records(
    spark, tmp_path
):
    docs = make_df(spark, [(n, make_text(n if n % 3 else 0, 20)) for n in range(3000)])
    store = ShardStore(spark, tmp_path)

    store.write(docs, 2, n_slots=64)
    store.write(docs, 2, file_bytes=20_000)

    unsplit, split = (
        index_by_doc_id(store.read(version).select("record.doc_id", "*"))
        for version in (1, 2)
    )
    assert split == unsplit and len({split[n]["shard"] for n in range(0, 3000, 3)}) == 1
    assert max(sum_bytes_by("virtual_slot", store)) > 150_000
    assert max(sum_bytes_by("_metadata.file_path", store)) < 2.2 * 20_000


@pytest.mark.parametrize("repeated", [(7, make_text(7, 20)), (None, None)])
def test_duplicate_rows_exceeding_shard_size_are_distributed_evenly(
    spark, tmp_path, repeated
):
    rows = [*((n, make_text(n, 5)) for n in range(2000)), *[repeated] * 1000]
    store = ShardStore(spark, tmp_path)

    store.write(make_df(spark, rows), 10)

    stored = records(store.read())
    shard_bytes = sum_bytes_by("shard", store)
    assert Counter(tuple(row["record"].values())[:2] for row in stored) == Counter(rows)
    assert len(shard_bytes) == 10 and max(shard_bytes) < 1.02 * min(shard_bytes)
    assert_contiguous_positions((row["shard"], row["position"]) for row in stored)


def test_adding_shard_updates_stored_slot_map_and_moves_few_records(spark, tmp_path):
    docs = make_df(spark, [(n, make_text(n, 5 + n % 40)) for n in range(3000)])
    store = ShardStore(spark, tmp_path / "shards[1]")
    old_map = store.write(docs, 5, n_slots=1024, file_bytes=20_000)

    new_map = ShardStore(spark, tmp_path / "shards[1]").write(docs, 6)

    assert (store.slot_map(1), store.slot_map(), new_map.version) == (
        old_map,
        new_map,
        2,
    )
    before, after = (
        index_by_doc_id(store.read(version).select("record.doc_id", "*"))
        for version in (1, 2)
    )
    moved = [
        after[doc_id]
        for doc_id in before
        if before[doc_id]["shard"] != after[doc_id]["shard"]
    ]
    assert {row["virtual_slot"] for row in moved} == set(new_map.moved_slots(old_map))
    total_bytes = sum(row["size"] for row in after.values())
    assert 0.16 < sum(row["size"] for row in moved) / total_bytes < 0.18
    assert_contiguous_positions(
        (row["shard"], row["position"]) for row in before.values()
    )


def test_rebalancing_only_moves_slots_from_removed_or_overloaded_shards():
    loads = np.random.default_rng(0).integers(0, 100, 2048)
    initial_map = SlotMap.blank(2048).rebalanced(loads, 8, tolerance=0.01)
    shards = np.array(initial_map.shard_of_slot)
    skewed_loads = np.where(shards == 0, 3 * loads, loads)

    assert initial_map.rebalanced(loads, 8, 0.01).moved_slots(initial_map) == []
    assert set(
        shards[initial_map.rebalanced(loads, 7, 0.01).moved_slots(initial_map)]
    ) == {7}
    rebalanced_map = initial_map.rebalanced(skewed_loads, 8, 0.01)
    assert set(shards[rebalanced_map.moved_slots(initial_map)]) == {0}
    assert (
        np.bincount(rebalanced_map.shard_of_slot, skewed_loads).max()
        < 1.01 * skewed_loads.sum() / 8
    )


def test_edge_case_rows_round_trip_and_empty_write_creates_version(spark, tmp_path):
    docs = make_df(spark, [*EDGE_CASE_ROWS, *INVALID_KEY_ROWS])
    store = ShardStore(spark, tmp_path)

    store.write(make_df(spark, []), 3)
    store.write(docs, 3)

    assert records(store.read(1)) == [] and set(store.slot_map(1).shard_of_slot) == {
        0,
        1,
        2,
    }
    stored = records(store.read())
    assert sorted((row["record"] for row in stored), key=str) == sorted(
        records(docs), key=str
    )
    assert_contiguous_positions((row["shard"], row["position"]) for row in stored)
