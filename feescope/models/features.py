"""Feature definitions shared by model training and scoring."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from feescope.functions.quotes import fill_unknown
from feescope.models.slots import SlotLayout
from feescope.operators.encoding import unpivot_categoricals
from feescope.schema import CATEGORICALS, NUMERICS
from feescope.workspace import create_small_dataframe


def model_inputs() -> list[Column]:
    """Return the input columns that ``SlotLayout.encode`` expects."""
    numerics = [col(name).cast("double").alias(name) for name in NUMERICS]
    return numerics + [fill_unknown(name).alias(name) for name in CATEGORICALS]


def can_be_scored() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in NUMERICS))


@dataclass(frozen=True)
class FeatureSpace:
    """The numeric features, followed by a one-hot indicator for each level in ``indicators``.

    Baseline and unseen levels are encoded as all zeros in their column's indicators.
    """

    indicators: Mapping[str, Sequence[str]]
    baselines: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def learn(cls, prepared: DataFrame) -> "FeatureSpace":
        """Build the feature space from all observed levels, with no frequency or cardinality limit."""
        observed = unpivot_categoricals(prepared).distinct().collect()
        levels = {
            name: sorted(level for c, level in observed if c == name)
            for name in CATEGORICALS
        }
        return cls(
            indicators={name: values[1:] for name, values in levels.items()},
            baselines={name: values[0] for name, values in levels.items() if values},
        )

    @classmethod
    def from_names(cls, names: Iterable[str]) -> "FeatureSpace":
        indicators = {column: [] for column in CATEGORICALS}
        for name in names:
            column = next((c for c in CATEGORICALS if name.startswith(f"{c}_")), None)
            if column:
                indicators[column].append(name.removeprefix(f"{column}_"))
            elif name not in NUMERICS:
                raise ValueError(
                    f"the model has a feature that quotes cannot supply: {name}"
                )
        return cls(indicators)

    @classmethod
    def from_table(cls, model_features: DataFrame) -> "FeatureSpace":
        """Load from ``model_features`` or a stored ``feature_schema``, skipping baselines (null index)."""
        indexed = model_features.select("feature_index", "feature_name").dropna()
        return cls.from_names(name for _, name in sorted(indexed.collect()))

    @property
    def names(self) -> list[str]:
        return [*NUMERICS, *(f"{column}_{level}" for column, level in self._pairs())]

    def layout(
        self, edges: Sequence[Sequence[float]] = ((),) * len(NUMERICS)
    ) -> SlotLayout:
        """Build the slot layout for these features, binning numeric features at ``edges``."""
        return SlotLayout(edges, [self.indicators[name] for name in CATEGORICALS])

    def vector(self, output_col: str = "features") -> Column:
        """Return the features as a sparse ML vector column for any ``pyspark.ml`` regressor.

        Indicators are marked binary in the metadata, so tree learners find rare levels without sampling.
        """
        layout = self.layout()

        @arrow_udf(VectorUDT())
        def sparse_vector(*inputs: pa.Array) -> pa.Array:
            indices, values = layout.sparse_rows(inputs)
            nonzero = values != 0
            offsets = np.append(0, nonzero.sum(axis=1).cumsum())
            type_and_size = (
                np.zeros(len(values), np.int8),
                np.full(len(values), layout.n_features, np.int32),
            )
            entries = (
                pa.ListArray.from_arrays(offsets, arr[nonzero])
                for arr in (np.int32(indices), values)
            )
            return pa.StructArray.from_arrays(
                [*type_and_size, *entries], VectorUDT.sqlType().names
            )

        attributes = [
            {"idx": index, "name": feature} for index, feature in enumerate(self.names)
        ]
        attrs_by_type = {
            "numeric": attributes[: len(NUMERICS)],
            "binary": attributes[len(NUMERICS) :],
        }
        ml_attr = {
            "attrs": {k: v for k, v in attrs_by_type.items() if v},
            "num_attrs": len(attributes),
        }
        return sparse_vector(*model_inputs()).alias(
            output_col, metadata={"ml_attr": ml_attr}
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        features = [(name, index) for index, name in enumerate(self.names)]
        levels = [
            (c, [baseline, *self.indicators[c]])
            for c, baseline in self.baselines.items()
        ]
        return {
            "model_features": create_small_dataframe(
                spark, features, "feature_name string, feature_index long"
            ),
            "model_levels": create_small_dataframe(
                spark, levels, "input_column string, levels array<string>"
            ),
        }

    def _pairs(self) -> list[tuple[str, str]]:
        return [
            (column, level)
            for column in CATEGORICALS
            for level in self.indicators[column]
        ]
