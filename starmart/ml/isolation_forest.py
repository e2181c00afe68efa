"""An isolation forest for Spark, since MLlib does not provide one.

Spark samples rows for each tree and builds one tree per group. The forest, at most 511 nodes per
tree, is serialised with the tasks, which score rows in Arrow batches. Flagging a row takes only
a few comparisons, so a query that does not select the scores stays in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform
from starmart.ml import isolation_trees
from starmart.ml.isolation_trees import ScoreGrid, Tree, grow, score_grid, walk
from starmart.scratch import discarding_intermediates, materialize, store_with_metrics
from starmart.session import run_concurrently
from starmart.sources.stored import publish_record, read_published

# Pickle the tree code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

TREES = 100
SAMPLE_SIZE = 256
CONTAMINATION = 0.05

# A value in a ``watched`` column is extreme if it exceeds this multiple of this percentile.
EXTREME_FACTOR, EXTREME_PERCENTILE = 10, 0.99

# Percentiles are computed over log-scale buckets whose values differ by at most 0.1%.
_CLASSES_PER_LOG = 1000

# An anomaly region with more cells than this is too complex to inline as a column expression.
_MAX_REGION_CELLS = 256

# Expected candidate rows per tree. The chance of fewer than SAMPLE_SIZE is 1 in 10^14.
_CANDIDATE_ROWS = 400
_TREE_SCHEMA = "features array<int>, cuts array<double>, path_lengths array<double>"
_MODEL_SCHEMA = f"""columns array<string>, cut double, trees array<struct<{_TREE_SCHEMA}>>,
    ceilings map<string, double>"""


@dataclass
class IsolationForest:
    """Isolation trees over numeric ``columns``. Rows scoring above ``cut`` are anomalies.

    A tree scores a value above its sample's range like the sample maximum, which may be common.
    A row that exceeds one of the ``ceilings`` therefore gets the top score regardless of the trees.
    Fewer than two training rows give no trees: scores are then null and nothing is flagged.
    """

    columns: Sequence[str]
    trees: Sequence[Tree] = ()
    cut: float = 1.0
    ceilings: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    @discarding_intermediates()
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        columns: Sequence[str],
        seed: int,
        contamination: float = CONTAMINATION,
        watched: Sequence[str] = (),
    ) -> "IsolationForest":
        """Fit on rows with a unique ``key`` and no nulls. Boolean columns count as 0 and 1.

        The threshold is the exact ``1 - contamination`` quantile of all rows' scores.
        Duplicates are scored once, and the quantile is computed from weighted distinct scores: at
        most about 50,000 for one numeric and one boolean feature, regardless of row count. Each
        ``watched`` column gets a ceiling if its ``EXTREME_PERCENTILE`` value is positive.
        """
        points, metrics = store_with_metrics(
            materialize,
            rows.groupBy(*columns).count(),
            size=F.zeroifnull(F.sum("count")),
        )
        if metrics["size"] < 2:
            return cls(columns)
        trees, *percentiles = run_concurrently(
            rows.sparkSession,
            [
                partial(_grow_trees, rows, key, columns, metrics["size"], seed),
                *(partial(_approx_high_percentile, points, name) for name in watched),
            ],
        )
        ceilings = {
            name: EXTREME_FACTOR * value
            for name, value in zip(watched, percentiles)
            if value > 0
        }
        forest = cls(columns, trees, ceilings=ceilings)
        scored_df = points.select(forest.score().alias("score"), "count")
        score_counts_df = scored_df.groupBy("score").agg(F.sum("count").alias("count"))
        forest.cut = score_counts_df.agg(
            F.percentile("score", 1 - contamination, F.col("count"))
        ).first()[0]
        return forest

    def score(self) -> Column:
        """Return each row's anomaly score in (0, 1]. Higher is more anomalous."""
        if not self.trees:
            return F.lit(None).cast("double")
        score = self._score_batches(
            *(F.col(name).cast("double") for name in self.columns)
        )
        for name, ceiling in self.ceilings.items():
            score = F.when(F.col(name) > ceiling, 1.0).otherwise(score)
        return score

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` and ``flagged`` to a batch or streaming DataFrame."""
        flagged = F.coalesce(self._is_above_cut(), F.lit(False))
        return rows.withColumn("score", self.score()).withColumn("flagged", flagged)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model to ``path``, replacing any existing one."""
        trees = [tree._asdict() for tree in self.trees]
        record = (list(self.columns), self.cut, trees, list(self.ceilings.items()))
        publish_record(spark, record, _MODEL_SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load the latest model saved at ``path``."""
        record = read_published(spark, path).first()
        trees = [Tree(*map(np.array, tree)) for tree in record.trees]
        return cls(
            record.columns, trees, record.cut, record.asDict().get("ceilings", {})
        )

    def _is_above_cut(self) -> Column:
        """Build ``score > cut``, directly on the features if the anomaly region is simple."""
        score_predicate = F.col("score") > self.cut
        if self._grid is None:
            return score_predicate
        mask, edges = self._grid.region_above(self.cut)
        if mask.size > _MAX_REGION_CELLS:
            return score_predicate
        is_anomaly = _is_in_region(
            mask, edges, [F.col(name).cast("double") for name in self.columns]
        )
        for name, ceiling in self.ceilings.items():
            is_anomaly = F.when(F.col(name) > ceiling, self.cut < 1).otherwise(
                is_anomaly
            )
        return is_anomaly

    @cached_property
    def _grid(self) -> ScoreGrid | None:
        return score_grid(self.trees, len(self.columns)) if self.trees else None

    @cached_property
    def _score_batches(self):
        score_points = (
            partial(walk, self.trees) if self._grid is None else self._grid.look_up
        )

        @F.pandas_udf("double")
        def isolation_score(*values: pd.Series) -> pd.Series:
            return pd.Series(score_points(np.column_stack(values)))

        return isolation_score


def _is_in_region(
    mask: np.ndarray, edges: Sequence[np.ndarray], values: Sequence[Column]
) -> Column:
    """Test whether the values fall in a cell set in ``mask``, by binary search over the edges."""
    if mask.all() or not mask.any():
        return F.lit(bool(mask.any()))
    mid, (axis_edges, *other_edges) = len(mask) // 2, edges
    if not mid:
        return _is_in_region(mask[0], other_edges, values[1:])
    below = _is_in_region(mask[:mid], [axis_edges[:mid], *other_edges], values)
    above = _is_in_region(mask[mid:], [axis_edges[mid:], *other_edges], values)
    return F.when(values[0] > float(axis_edges[mid - 1]), above).otherwise(below)


def _approx_high_percentile(points: DataFrame, name: str) -> float:
    """Approximate ``EXTREME_PERCENTILE``, at most 0.1% too low and independent of row order."""
    value = F.col(name).cast("double")
    buckets = points.groupBy(
        F.signum(value), F.floor(F.ln(F.abs(value)) * _CLASSES_PER_LOG)
    )
    histogram_df = buckets.agg(
        F.min(value).alias("value"), F.sum("count").alias("count")
    )
    return histogram_df.agg(
        F.percentile("value", EXTREME_PERCENTILE, F.col("count"))
    ).first()[0]


def _grow_trees(
    rows: DataFrame, key: str, columns: Sequence[str], size: int, seed: int
) -> list[Tree]:
    """Grow each tree on its own uniform sample, in one pass without replicating the table.

    Each row is hashed onto a ring on which the trees are spaced one unit apart. A tree samples
    the nearest rows after its position. In a large table, most rows are too far from any tree
    to be candidates; in a small one, a row is a candidate for many trees.
    """
    max_distance = min(TREES * _CANDIDATE_ROWS / size, TREES)
    position = F.col("_place")
    tree_position = F.col("_behind")
    candidates_df = (
        rows.withColumn("_place", fast_uniform(seed, "isolation forest", key) * TREES)
        .where(position - F.floor(position) < max_distance)
        .withColumn(
            "_behind",
            F.explode(
                F.sequence(F.floor(position - max_distance) + 1, F.floor(position))
            ),
        )
        .select(
            F.pmod(tree_position, F.lit(TREES)).alias("_tree"),
            (position - tree_position).alias("_distance"),
            *(F.col(name).cast("double") for name in columns),
        )
    )
    feature_cols = list(columns)
    is_boolean = np.array(
        [dict(rows.dtypes)[name] == "boolean" for name in feature_cols]
    )

    def grow_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["_tree"].iloc[0])
        points = candidates_pdf[feature_cols].to_numpy()
        sample_indices = np.lexsort([*points.T, candidates_pdf["_distance"]])[
            :SAMPLE_SIZE
        ]
        tree = grow(
            points[sample_indices],
            is_boolean,
            np.random.default_rng([abs(seed), tree_id]),
        )
        return pd.DataFrame([{"number": tree_id, **tree._asdict()}])

    tree_rows = (
        candidates_df.groupBy("_tree")
        .applyInPandas(grow_tree, f"number int, {_TREE_SCHEMA}")
        .collect()
    )
    return [Tree(*map(np.array, tree)) for _, *tree in sorted(tree_rows)]
