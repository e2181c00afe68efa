"""Detect near duplicates by Jaccard similarity of word shingles, using a chosen-path join.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Route the representatives down the ``chosen_path`` trees.
3. Group documents that repeatedly collide with the same document (``family``) and compare them
   in blocks. This resolves a near-duplicate cluster of any size with linear work.
4. Treat a node as a leaf once few of its members are outside its main component, and compare
   its sketches pairwise. Other nodes keep branching until the depth limit, where they are also
   compared pairwise, in tiles.
5. When two sketches match, compare the two documents' blocks on their full shingle sets.

Pairs are materialized only within a task, which emits at most one edge per document.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm import chosen_path, shingles
from starmart.llm.batches import map_groups, map_batch_slices, to_utf8_bytes
from starmart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_forest_edges,
)
from starmart.llm.identity import (
    RUNTIME_BLOOM_FILTER_CONF,
    prepare_id_filter,
    deduplicate_by_id,
    filter_kept_documents,
)
from starmart.llm.tiles import (
    TILE_KEYS,
    cell_layouts,
    replicate_to_tiles,
    get_candidate_pairs,
)
from starmart.operators.joins import join_lookup
from starmart.operators.tables import union_all
from starmart.scratch import keeps_only_result, materialize, store_with_metrics
from starmart.session import configured

# Sketches match unless they fall more than this many standard deviations below the threshold.
_SKETCH_MARGIN = 4
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class SearchConfig:
    """Similarity and recall settings for the near-duplicate search.

    A pair exactly at the ``threshold`` is found with probability ``recall`` even if the search
    reaches ``max_depth``. Nearly all pairs are more similar or reach a leaf much earlier, and are
    almost certain to be found. A node is a leaf if it has at most ``leaf_size`` members outside
    its main component.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 256
    max_depth: int = 9
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if min(self.shingle_words, self.leaf_size, self.max_depth) < 1:
            raise ValueError("shingle_words, leaf_size and max_depth must be positive")

    @property
    def steps(self) -> int:
        return math.ceil(self.max_depth / chosen_path.LEVELS_PER_STEP)

    @property
    def trees(self) -> int:
        depth = self.steps * chosen_path.LEVELS_PER_STEP
        return chosen_path.required_tree_count(self.threshold, depth, self.recall)

    @property
    def min_equal_tokens(self) -> float:
        expected = shingles.SKETCH_TOKENS * self.threshold
        return expected - _SKETCH_MARGIN * math.sqrt(expected * (1 - self.threshold))


@keeps_only_result
def near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning the id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents are connected
    if the Jaccard similarity of their full shingle sets meets the threshold. Each component is
    labelled with its minimum id, and that document is kept. Null texts and texts with no words
    have no shingles or edges. Rows with a null id are dropped and the rest are deduplicated by
    id. Empty input produces empty output.
    """
    texts = deduplicate_by_id(docs, id_col, text_col).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")
    )
    sketches = materialize(
        map_batch_slices(
            texts,
            "text",
            partial(_sketch_texts, search=search),
            "id bigint, n_shingles bigint, digest binary, sketch binary",
        )
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    identical_edges = _find_identical_set_edges(non_empty.select("id", "digest"))
    representatives = non_empty.drop("digest").join(
        identical_edges.select("id"), "id", "left_anti"
    )
    with configured(docs.sparkSession, RUNTIME_BLOOM_FILTER_CONF):
        similar_edges = _find_similar_set_edges(
            texts, materialize(representatives), search
        )
    components = connected_components(identical_edges.unionByName(similar_edges))

    component_id = F.coalesce("component_id", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per ``near_duplicates`` component, preserving all columns."""
    decisions = near_duplicates(docs, search, id_col=id_col, text_col=text_col)
    return filter_kept_documents(docs, decisions, id_col, text_col)


def _find_identical_set_edges(digests: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the minimum id with the same shingle set."""
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("lower"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter(F.col("size") > 1))
    duplicates = join_lookup(digests, duplicate_groups, "digest").filter(
        F.col("id") != F.col("lower")
    )
    return materialize(duplicates.select("id", "lower"))


def _find_similar_set_edges(
    texts: DataFrame, sketches: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return edges spanning the components of ``sketches`` (``id``, ``n_shingles``, ``sketch``)."""
    roots = F.array(
        *(F.xxhash64(F.lit(search.seed), F.lit(tree)) for tree in range(search.trees))
    )
    frontier = sketches.select("id", "sketch", roots.alias("cells"))
    members = _with_pivots(
        materialize(chosen_path.expand_frontier(frontier, search.threshold))
    )

    anchored_docs = materialize(_assign_anchors(members, search).join(sketches, "id"))
    group_members = anchored_docs.select(
        "id", "n_shingles", F.posexplode("anchors").alias("turn", "family")
    )
    blocks = _assign_blocks(group_members, search).select(
        "id", F.col("home").alias("meeting")
    )
    initial_edges = _verify_candidates(
        texts, blocks.filter(F.col("meeting").isNotNull()), search
    )
    components = connected_components(initial_edges)

    candidates = _reassign_blocks(anchored_docs, components, search)
    leaves = _expand_to_leaf_nodes(members.select("cell", "id"), candidates, search)
    sketch_matches = map_groups(
        replicate_to_tiles(leaves, search.leaf_size).join(
            candidates.drop("core"), "id"
        ),
        TILE_KEYS,
        ["id"],
        partial(_compare_sketches, min_equal_tokens=search.min_equal_tokens),
        "meeting bigint, guests array<bigint>",
    )
    candidate_ids = F.array_distinct(F.flatten(F.collect_list("guests")))
    candidate_groups = sketch_matches.groupBy("meeting").agg(
        F.explode(candidate_ids).alias("id")
    )
    return components.toDF("id", "lower").unionByName(
        _verify_candidates(texts, candidate_groups, search)
    )


def _with_pivots(paths: DataFrame) -> DataFrame:
    """Drop singleton nodes and add each node's minimum id to its members as ``pivot``."""
    nodes = paths.groupBy("cell").agg(
        F.min("id").alias("pivot"), F.count("*").alias("size")
    )
    shared_nodes = materialize(nodes.filter(F.col("size") > 1))
    return materialize(
        join_lookup(paths, shared_nodes.filter(F.col("size") > 1), "cell").drop("size")
    )


def _assign_anchors(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Assign two ``anchors`` per id: its lowest frequent pivot and its most frequent pivot.

    ``neighbourhood`` is the id's lowest pivot regardless of frequency. These are only blocking
    heuristics for which documents are compared early and together. No edge depends on them.
    """
    pivot_counts = members.groupBy("id", "pivot").count()
    is_frequent = F.col("count") >= search.trees / 3
    lowest_frequent = F.min(F.when(is_frequent, F.col("pivot")))
    most_frequent = F.min(F.when(is_frequent, F.struct(-F.col("count"), "pivot")))[
        "pivot"
    ]
    anchors = F.array(
        *(F.coalesce(anchor, "id") for anchor in (lowest_frequent, most_frequent))
    )
    return pivot_counts.groupBy("id").agg(
        anchors.alias("anchors"), F.min("pivot").alias("neighbourhood")
    )


def _assign_blocks(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Split each ``family`` group into task-sized blocks, keyed by ``home`` (null for singletons).

    ``turn`` salts the hash, so the blocks of a large group overlap and can be connected.
    """
    load = F.col("n_shingles") / _SHINGLES_PER_BLOCK + 1 / (2 * search.leaf_size)
    groups = members.groupBy("family").agg(
        F.ceil(F.sum(load.cast("decimal(20, 9)"))).cast("bigint").alias("blocks"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    )
    block = F.pmod(F.xxhash64("id", "turn"), "blocks")
    joined = join_lookup(members, groups.filter("is_shared"), "family", "left")
    return joined.withColumn(
        "home", F.when(F.col("is_shared"), F.xxhash64("family", block))
    )


def _reassign_blocks(
    anchored_docs: DataFrame, components: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return ``id``, ``sketch``, ``core`` (current component) and ``home`` (new block key).

    Each large component gets its own group, so the few outside candidates near it share only a
    few blocks.
    """
    large_components = (
        components.groupBy("component_id")
        .count()
        .filter(F.col("count") > search.leaf_size / 8)
    )
    component_members = join_lookup(
        components, large_components, "component_id", "left"
    )
    is_large = F.col("count").isNotNull()
    group_key = F.when(is_large, F.xxhash64("component_id")).otherwise(
        F.col("neighbourhood")
    )
    members = materialize(
        anchored_docs.join(component_members, "id", "left").select(
            "id",
            "n_shingles",
            "sketch",
            F.coalesce("component_id", "id").alias("core"),
            group_key.alias("family"),
            F.lit(0).alias("turn"),
        )
    )
    block_key = F.coalesce("home", F.xxhash64("id")).alias("home")
    return materialize(
        _assign_blocks(members, search).select("id", "sketch", "core", block_key)
    )


def _expand_to_leaf_nodes(
    paths: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Expand oversized nodes up to the depth limit and return leaf members with their layouts."""
    leaves = []
    for step in range(1, search.steps + 1):
        members = materialize(paths.join(candidates.select("id", "core"), "id"))
        should_expand = (F.col("loose") > search.leaf_size) & F.lit(step < search.steps)
        layouts, metrics = store_with_metrics(
            materialize, cell_layouts(members), crowded=F.count_if(should_expand)
        )
        leaves.append(join_lookup(members, layouts.filter(~should_expand), "cell"))
        if not metrics["crowded"]:
            break
        members_to_expand = join_lookup(
            members, layouts.filter(should_expand).select("cell"), "cell"
        )
        frontier = members_to_expand.groupBy("id").agg(
            F.collect_list("cell").alias("cells")
        )
        frontier = frontier.join(candidates.select("id", "sketch"), "id")
        paths = chosen_path.expand_frontier(frontier, search.threshold)
    return union_all(leaves)


def _verify_candidates(
    texts: DataFrame, candidate_groups: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare full shingle sets within each candidate group (``meeting``) and return the edges."""
    groups_by_id = materialize(
        candidate_groups.groupBy("id").agg(F.collect_set("meeting").alias("meetings"))
    )
    candidate_texts = texts.join(
        prepare_id_filter(groups_by_id.filter(F.size("meetings") > 0)), "id"
    )
    return materialize(
        map_groups(
            candidate_texts.select(
                "id", "text", F.explode("meetings").alias("meeting")
            ),
            ["meeting"],
            ["id"],
            partial(_compare_sets, search=search),
            EDGE_SCHEMA,
        )
    )


def _sketch_texts(batch: pa.RecordBatch, search: SearchConfig) -> Sequence:
    sets = shingles.shingle_sets(to_utf8_bytes(batch["text"]), search.shingle_words)
    sketches = [
        shingles.minhash_sketch(shingle_set, search.seed) if len(shingle_set) else None
        for shingle_set in sets
    ]
    return batch["id"], list(map(len, sets)), list(map(xxh3_128_digest, sets)), sketches


def _compare_sketches(tile: pa.RecordBatch, min_equal_tokens: float) -> Iterator[tuple]:
    """Return both ids of every pair with matching sketches, grouped by block pair."""
    left, right, is_candidate = get_candidate_pairs(tile)
    tokens = shingles.sketch_matrix(tile["sketch"].to_pylist())
    rows, columns = np.nonzero(is_candidate)
    left, right = left[rows], right[columns]
    is_match = (
        np.count_nonzero(tokens[left] == tokens[right], axis=1) >= min_equal_tokens
    )
    left, right = left[is_match], right[is_match]

    ids = tile["id"].to_numpy()
    block_keys = tile["home"].to_numpy()
    ids_by_group = defaultdict(set)
    group_keys = block_keys[left] + block_keys[right]
    for group_key, *pair in zip(
        group_keys.tolist(), ids[left].tolist(), ids[right].tolist()
    ):
        ids_by_group[group_key].update(pair)
    return ((group_key, sorted(doc_ids)) for group_key, doc_ids in ids_by_group.items())


def _compare_sets(
    meeting: pa.RecordBatch, search: SearchConfig
) -> Iterator[tuple[int, int]]:
    sets = shingles.shingle_sets(to_utf8_bytes(meeting["text"]), search.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = shingles.pairwise_intersection_sizes(sets)
    threshold = Fraction(search.threshold).limit_denominator(1_000_000)
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    return spanning_forest_edges(
        meeting["id"].to_numpy(), *np.nonzero(np.triu(is_similar, 1))
    )
