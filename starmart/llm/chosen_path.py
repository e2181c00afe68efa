"""Randomized trees for the Chosen Path set similarity join.

Each node samples positions in the MinHash sketch and routes each of its documents to one child
per position, keyed by the document's token at that position. It samples ``1 / threshold``
positions on average, so a pair at the threshold shares one path in expectation at every depth,
while less similar pairs are pruned (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", 2018).
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import map_batch_slices
from starmart.llm.shingles import SKETCH_TOKENS, sketch_matrix
from starmart.llm.words import mix64

# Number of tree levels to expand between node size counts, each of which requires a shuffle.
LEVELS_PER_STEP = 3


def required_tree_count(threshold: float, depth: int, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at ``depth`` for pairs at threshold."""
    extra_prob, min_children = math.modf(1 / threshold)
    survival_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * survival_prob
        survival_prob = 1 - miss_prob**min_children * (
            1 - extra_prob + extra_prob * miss_prob
        )
    return (
        1
        if survival_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - survival_prob))
    )


def expand_frontier(frontier_df: DataFrame, threshold: float) -> DataFrame:
    """Expand ``(id, sketch, cells)`` rows into ``(cell, id)`` rows ``LEVELS_PER_STEP`` levels down."""
    expand_fn = partial(_expand_batch, threshold=threshold)
    return map_batch_slices(frontier_df, "sketch", expand_fn, "cell bigint, id bigint")


def _expand_batch(batch: pa.RecordBatch, threshold: float) -> Sequence:
    tokens = sketch_matrix(batch["sketch"].to_pylist())
    row_idx = np.repeat(
        np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
    )
    nodes = batch["cells"].flatten().to_numpy().view(np.uint64)
    for _ in range(LEVELS_PER_STEP):
        hashes = mix64(nodes)
        fanout = (1 / threshold + hashes / 2.0**64).astype(np.int64)
        child_idx = np.arange(fanout.sum()) - np.repeat(
            np.cumsum(fanout) - fanout, fanout
        )
        row_idx = np.repeat(row_idx, fanout)
        hashes = np.repeat(hashes, fanout)
        positions = (hashes + child_idx.astype(np.uint64)) % np.uint64(SKETCH_TOKENS)
        nodes = mix64(
            hashes ^ (positions << np.uint64(32) | tokens[row_idx, positions])
        )
    return nodes.view(np.int64), batch["id"].to_numpy()[row_idx]
