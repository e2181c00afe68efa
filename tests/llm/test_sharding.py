import random
import zlib
from collections import Counter, defaultdict

from starmart.llm import queries
from starmart.llm.sharding import assign_shards, partition_by_differencing
from tests.helpers import rows
from tests.llm.corpus import documents, make_edge_case_documents


def compute_shard_loads(sizes: list[int], initial_loads: list[int]) -> list[int]:
    partitions = partition_by_differencing(sizes, initial_loads)
    assert sorted(sum(partitions, [])) == list(range(len(sizes)))
    return [
        load + sum(sizes[item] for item in partition)
        for load, partition in zip(initial_loads, partitions)
    ]


def assert_slots_are_contiguous(assignments: list) -> None:
    row_counts = Counter(row.shard for row in assignments)
    expected = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected


def test_differencing_matches_textbook_result_and_balances_initial_loads():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert compute_shard_loads([1] * 30, [10, 100, 0]) == [20, 100, 20]


def test_differencing_balances_better_than_greedy_largest_first():
    sizes = random.Random(1).sample(range(10**5, 10**6), 400)
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, [0] * 8)
    assert max(loads) - min(loads) < (max(greedy_loads) - min(greedy_loads)) / 5


def test_balances_shards_with_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(2)
    texts = [f"{doc_id}" + "é" * rng.randrange(100) for doc_id in range(4_000)]
    texts += ["copied " * 10] * 1_200 + ["y" * 40_000, "z" * 9_000]
    docs_df = documents(spark, texts)
    shards_df = assign_shards(docs_df, 4, groups_per_part=64)
    assignments = shards_df.collect()
    loads = Counter()
    shards_by_text = defaultdict(set)
    for row in assignments:
        loads[row.shard] += len(texts[row.doc_id].encode()) + 1
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(loads) == 4 and max(loads.values()) < 1.001 * min(loads.values())
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}
    assert_slots_are_contiguous(assignments)
    assert rows(assign_shards(docs_df.repartition(3), 4, groups_per_part=64)) == rows(
        shards_df
    )


def test_assigns_shard_and_slot_to_every_edge_case_row(spark, odd_corpus_dir):
    assignments = queries.document_shards(spark, odd_corpus_dir).collect()
    encoded_docs = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes")
        for doc_id, content in encoded_docs
    ]
    assert Counter(row[:4] for row in assignments) == Counter(expected)
    assert {row.shard for row in assignments} == set(range(16))
    assert_slots_are_contiguous(assignments)
