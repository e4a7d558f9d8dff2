"""Models for predicting transfer costs."""

import sys
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from feescope.schema import PREDICTION

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CostModel(Protocol):
    def predict(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add the predicted cost, in percent, to a DataFrame containing the model's input columns."""
