"""Adapter that lets any ``pyspark.ml`` regressor be compared and audited like the built-in cost models."""

from dataclasses import dataclass

from pyspark.ml.regression import RegressionModel, Regressor
from pyspark.sql import DataFrame

from feescope.models.features import FeatureSpace
from feescope.schema import COST, PREDICTION

_FEATURES_COLUMN = "_features"


@dataclass(frozen=True)
class FittedRegressor:
    features: FeatureSpace
    model: RegressionModel

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        encoded = df.select("*", self.features.vector(_FEATURES_COLUMN))
        return self.model.transform(
            encoded, {self.model.predictionCol: output_col}
        ).drop(_FEATURES_COLUMN)


def fit_regressor(
    train_df: DataFrame, features: FeatureSpace, regressor: Regressor
) -> FittedRegressor:
    """Fit ``regressor`` on prepared quotes, overriding its column parameters."""
    params = {regressor.featuresCol: _FEATURES_COLUMN, regressor.labelCol: COST}
    return FittedRegressor(
        features,
        regressor.fit(train_df.select(COST, features.vector(_FEATURES_COLUMN)), params),
    )
