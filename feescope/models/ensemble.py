"""The persistable boosted tree ensemble used for auditing and serving."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from feescope.functions.arrays import double_array
from feescope.functions.quotes import log_send_amount
from feescope.models.features import FeatureSpace, can_be_scored, model_inputs
from feescope.models.leaf_masks import LeafMasks
from feescope.schema import COST, NUMERICS, PREDICTION
from feescope.workspace import collect_at_most, create_small_dataframe

# The model is serialized to every task, so its size is capped. 500 trees of depth 6 have 63,500 nodes.
MAX_NODES = 250_000

TREES_SCHEMA = (
    "tree_id long, nodes array<struct<feature_name: string, threshold: double, "
    "below_node: int, else_node: int, leaf_value: double>>"
)


class Node(NamedTuple):
    """A leaf, or a split that routes to ``below_node`` if the feature is less than ``threshold``."""

    feature_name: str | None = None
    threshold: float | None = None
    below_node: int | None = None
    else_node: int | None = None
    leaf_value: float | None = None


class TreeEnsemble:
    """An additive tree model that predicts the sum of a row's leaf values. Node 0 is each tree's root."""

    def __init__(self, trees: Mapping[int, Sequence[Node]], features: FeatureSpace):
        self.trees = dict(sorted(trees.items()))
        self.features = features
        # Levels unused by any split need no slots, so scoring cost does not grow with the feature list.
        split_features = {
            node.feature_name for nodes in self.trees.values() for node in nodes
        }
        self._tested = FeatureSpace.from_names(
            name for name in features.names if name in split_features
        )
        self._layout = self._tested.layout([self.thresholds(name) for name in NUMERICS])
        split_masks = self._sides_of_tests()
        leaves = [
            list(self._leaves(nodes, split_masks)) for nodes in self.trees.values()
        ]
        self._masks = LeafMasks(leaves, self._layout.n_slots)

    @classmethod
    def from_table(
        cls, model_trees: DataFrame, features: FeatureSpace, max_nodes: int = MAX_NODES
    ) -> "TreeEnsemble":
        """Load a stored model. Raise an error rather than truncate if it exceeds ``max_nodes`` nodes."""
        nodes_df = model_trees.select(
            "tree_id", posexplode("nodes").alias("position", "node")
        )
        nodes_df = nodes_df.select(
            "tree_id", "position", *(f"node.{name}" for name in Node._fields)
        )
        rows = sorted(
            collect_at_most(nodes_df, max_nodes, "tree nodes"), key=lambda row: row[:2]
        )
        if not rows:
            raise ValueError("the stored model has no trees")
        by_tree = groupby(rows, key=lambda row: row[0])
        return cls(
            {tree_id: [Node(*row[2:]) for row in nodes] for tree_id, nodes in by_tree},
            features,
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        if not self.trees:
            raise ValueError("a model that was fitted on no quotes cannot be stored")
        trees = [
            (tree_id, [node._asdict() for node in nodes])
            for tree_id, nodes in self.trees.items()
        ]
        return {
            "model_trees": create_small_dataframe(spark, trees, TREES_SCHEMA)
        } | self.features.to_tables(spark)

    def thresholds(self, feature: str) -> list[float]:
        nodes = (node for tree in self.trees.values() for node in tree)
        return sorted(
            {node.threshold for node in nodes if node.feature_name == feature}
        )

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a prediction column without a shuffle. The prediction is null if any numeric input is null."""
        layout, masks = self._layout, self._masks

        @arrow_udf("double")
        def sum_of_leaves(*inputs: pa.Array) -> pa.Array:
            return pa.array(masks.totals(layout.encode(inputs)))

        # Marked nondeterministic only to stop filter pushdown from evaluating the UDF twice.
        score = sum_of_leaves.asNondeterministic()(*model_inputs())
        return df.withColumn(
            output_col, when(can_be_scored() & lit(bool(self.trees)), score)
        )

    def with_amount_band(self, df: DataFrame, amount_col: str) -> DataFrame:
        """Add ``log_send_usd``, bucketed by the ensemble's split thresholds.

        Each value is rounded down to the nearest threshold, which gives exactly the same
        prediction. Scoring once per bucket makes scoring cost independent of the number of requests.
        """
        lower_bounds = [
            -np.inf,
            *(t for t in self.thresholds("log_send_usd") if np.isfinite(t)),
        ]
        if len(lower_bounds) == 1:
            return df.withColumn("log_send_usd", lit(lower_bounds[0]))
        bucketizer = Bucketizer(
            splits=[*lower_bounds, np.inf], inputCol="log_send_usd", outputCol="_band"
        )
        bucketed = bucketizer.transform(
            df.withColumn("log_send_usd", log_send_amount(col(amount_col)))
        )
        lower_bound = get(double_array(lower_bounds), col("_band").cast("int"))
        return bucketed.withColumn("log_send_usd", lower_bound).drop("_band")

    def error_curve(self, prepared: DataFrame) -> DataFrame:
        """Compute RMSE and MAE after each tree in a single pass that emits one row per tree and task."""
        layout = self._layout
        masks = self._masks
        n_trees = len(self.trees)

        def staged_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n = np.zeros(n_trees, int)
            sum_squared = np.zeros(n_trees)
            sum_abs = np.zeros(n_trees)
            for batch in batches:
                cost, *inputs = batch.columns
                errors = cost.to_numpy()[:, None] - masks.running_totals(
                    layout.encode(inputs)
                )
                n += len(errors)
                sum_squared += np.square(errors).sum(axis=0)
                sum_abs += np.abs(errors).sum(axis=0)
            stage = np.arange(1, n_trees + 1)
            yield pa.record_batch(
                {"n_trees": stage, "n": n, "squared": sum_squared, "absolute": sum_abs}
            )

        curve = (
            prepared.select(COST, *model_inputs())
            .mapInArrow(
                staged_errors, "n_trees long, n long, squared double, absolute double"
            )
            .groupBy("n_trees")
            .agg(
                F.sum("n").alias("n_quotes"),
                sqrt(try_divide(F.sum("squared"), F.sum("n"))).alias("rmse"),
                try_divide(F.sum("absolute"), F.sum("n")).alias("mae"),
            )
        )
        stages = create_small_dataframe(
            prepared.sparkSession,
            list(enumerate(self.trees, 1)),
            "n_trees long, tree_id long",
        )
        curve = stages.join(curve, "n_trees", "left").fillna({"n_quotes": 0})
        return curve.select("tree_id", "n_trees", "n_quotes", "rmse", "mae")

    def _sides_of_tests(self) -> dict[tuple[str, float], tuple[np.ndarray, np.ndarray]]:
        """Map each distinct split to masks of the slots allowed in its below and else branches."""
        layout = self._layout
        feature_index = {name: index for index, name in enumerate(self._tested.names)}
        split_masks = {}
        for name, threshold in {
            node[:2] for tree in self.trees.values() for node in tree
        }:
            if name is None:
                continue
            if name not in feature_index:
                raise ValueError(
                    f"a tree tests {name}, which is not in the model's feature list"
                )
            if name in NUMERICS:
                input_index = feature_index[name]
                slot_values = np.r_[-np.inf, layout.edges[input_index]]
            else:
                is_level = layout.is_test & (layout.feature_of == feature_index[name])
                input_index = layout.input_of[is_level][0]
                slot_values = is_level[layout.input_of == input_index]
            below_mask, else_mask = np.ones((2, layout.n_slots), dtype=bool)
            below_mask[layout.input_of == input_index] = slot_values < threshold
            else_mask[layout.input_of == input_index] = ~(slot_values < threshold)
            split_masks[name, threshold] = below_mask, else_mask
        return split_masks

    def _leaves(
        self, nodes: Sequence[Node], split_masks: Mapping
    ) -> Iterator[tuple[float, np.ndarray]]:
        stack = [(nodes[0], np.ones(self._layout.n_slots, dtype=bool))]
        while stack:
            node, slot_mask = stack.pop()
            if node.feature_name is None:
                yield node.leaf_value, slot_mask
            else:
                below_mask, else_mask = split_masks[node.feature_name, node.threshold]
                stack.append((nodes[node.below_node], slot_mask & below_mask))
                stack.append((nodes[node.else_node], slot_mask & else_mask))
