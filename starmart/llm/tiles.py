"""Tiled pairwise comparison within cells of any size, using tasks of bounded size.

A cell's members are hashed into blocks, and each pair of blocks forms a tile. Members with the
same ``core`` are already known to match. A core that dominates a cell gets dedicated blocks that
are never paired with each other, so a very large duplicate group takes only linear work.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("cell", "low_block", "high_block")


def cell_layouts(members: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``main_core`` and the member counts inside and outside it.

    Cells with nothing to compare are omitted. A member with a null ``core`` has no known matches.
    """
    core_counts = members.groupBy("cell", "core").count()
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    core_size = F.coalesce(largest_core["count"], F.lit(0))
    layouts = core_counts.groupBy("cell").agg(
        largest_core["core"].alias("main_core"),
        core_size.alias("settled"),
        (F.sum("count") - core_size).alias("loose"),
    )
    return layouts.filter(
        (F.col("loose") > 0) & (F.col("loose") + F.col("settled") > 1)
    )


def replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to every tile of its block. Requires the cell layout columns."""
    core_size = F.col("settled")
    non_core_size = F.col("loose")
    isolated_size = F.when(core_size > block_size / 2, core_size).otherwise(0)
    num_regular_blocks = F.ceil(
        (core_size + non_core_size - isolated_size) / block_size
    )
    num_core_blocks = F.ceil(isolated_size / block_size)
    in_core = (isolated_size > 0) & F.col("core").eqNullSafe(F.col("main_core"))
    member_hash = F.xxhash64("cell", "id")
    block = F.when(
        in_core,
        num_regular_blocks + F.pmod(member_hash, F.greatest(num_core_blocks, F.lit(1))),
    )
    num_tiles = F.when(in_core, num_regular_blocks).otherwise(
        num_regular_blocks + num_core_blocks
    )
    return (
        members.withColumn(
            "block", block.otherwise(F.pmod(member_hash, num_regular_blocks))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("main_core", "settled", "loose", "partner")
    )


def get_candidate_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean matrix of candidate pairs.

    Across a cell's tiles, each pair of members without a common core is a candidate exactly once.
    """
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    core = tile["core"].fill_null(0).to_numpy()
    has_no_core = tile["core"].is_null().to_numpy(zero_copy_only=False)
    is_candidate = (
        (core[left, None] != core[right]) | has_no_core[left, None] | has_no_core[right]
    )
    return left, right, (np.triu(is_candidate, 1) if low == high else is_candidate)
