"""Time-based backtests that measure accuracy on later quarters, which a random split cannot show."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from feescope.functions.arrays import position_in
from feescope.functions.errors import mae, residual, rmse
from feescope.models.boosting import SUBSAMPLED_BOOSTING, BoostingSettings, fit_boosting
from feescope.models.evaluation import side_by_side
from feescope.models.features import FeatureSpace
from feescope.models.linear import Moments, fit_linear, prediction_by
from feescope.operators.catalog import filter_by_periods, collect_recent_periods
from feescope.schema import COST, PREDICTION


def temporal_holdout(
    prepared: DataFrame,
    cutoff: str = "2023",
    boosting: BoostingSettings = SUBSAMPLED_BOOSTING,
) -> DataFrame:
    """Train once on periods that sort before ``cutoff`` and return the RMSEs for each remaining period."""
    features = FeatureSpace.learn(prepared)
    train_df = prepared.filter(col("period") < cutoff)
    fit_tasks = {
        "linear": lambda: fit_linear(train_df, features),
        "boosted": lambda: fit_boosting(train_df, features, boosting),
    }
    linear, boosted = side_by_side(prepared.sparkSession, fit_tasks).values()
    test_df = prepared.filter((col("period") >= cutoff) & lit(linear.n_rows > 0))
    return (
        boosted.predict(linear.predict(test_df, "linear"), "boosted")
        .groupBy("period")
        .agg(
            lit(linear.n_rows).cast("long").alias("n_train"),
            count("*").alias("n_test"),
            rmse(col(COST) - lit(linear.mean_cost)).alias("naive_rmse"),
            rmse(residual("linear")).alias("linear_rmse"),
            rmse(residual("boosted")).alias("boosted_rmse"),
        )
    )


def rolling_linear_backtest(prepared: DataFrame, n_periods: int = 8) -> DataFrame:
    """Run an expanding-window backtest of the least-squares model over the latest periods.

    All models are fitted in a single pass: each period's model is solved from the cumulative
    cross-product sums of the preceding periods.
    """
    features = FeatureSpace.learn(prepared)
    test_periods = sorted(collect_recent_periods(prepared, n_periods + 1))[1:]
    segment = position_in(test_periods, col("period"))
    moments = Moments.of(prepared, features, segment)
    models = [
        moments.fit(range(last_segment + 1))
        for last_segment in range(len(test_periods) + 1)
    ]
    n_train = get(lit([model.n_rows for model in models]), segment - 1)
    return (
        filter_by_periods(prepared, test_periods)
        .withColumn(PREDICTION, prediction_by(models, segment - 1))
        .groupBy("period")
        .agg(
            n_train.cast("long").alias("n_train"),
            count("*").alias("n_test"),
            rmse(residual()).alias("rmse"),
            mae(residual()).alias("mae"),
            avg(PREDICTION).alias("mean_prediction"),
            avg(COST).alias("mean_cost_pct"),
        )
    )
