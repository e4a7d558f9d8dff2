"""Training jobs for the cost models. Test-set costs are never used for fitting."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feescope.models import backtests, evaluation, sensitivity
from feescope.models.boosting import (
    PLAIN_BOOSTING,
    SUBSAMPLED_BOOSTING,
    BoostingSettings,
    fit_boosting,
)
from feescope.models.ensemble import TreeEnsemble
from feescope.models.features import FeatureSpace
from feescope.models.forest import RANDOM_FOREST, ForestSettings, fit_forest
from feescope.models.linear import fit_linear
from feescope.operators import audit
from feescope.operators.preparation import (
    PREPARATION_COLUMNS,
    filter_test_set,
    training,
)
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.plans.serving import answer_from_bundle
from feescope.sources.bundles import load_bundle, load_model, publish_bundle
from feescope.sources.reports import write_report
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import read_table
from feescope.workspace import store


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the three tree models. Jobs override their seeds with ``options.seed``."""

    forest: ForestSettings = RANDOM_FOREST
    plain: BoostingSettings = PLAIN_BOOSTING
    subsampled: BoostingSettings = SUBSAMPLED_BOOSTING

    def seeded(self, seed: int) -> "ModelSettings":
        return ModelSettings(
            *(replace(settings, seed=seed) for settings in vars(self).values())
        )


STANDARD = ModelSettings()


def _load_prepared_quotes(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    return inputs.materialize_prepared_quotes(inputs.quotes(spark, data_dir), options)


def _load_prepared_with_features(
    spark: SparkSession, data_dir: str, options: Options
) -> tuple[DataFrame, FeatureSpace]:
    prepared = _load_prepared_quotes(spark, data_dir, options)
    return prepared, FeatureSpace.learn(prepared)


def _save_and_reload(
    spark: SparkSession, model: TreeEnsemble, folder: str
) -> TreeEnsemble:
    model_store = SnapshotStore(spark, f"{folder}/model")
    model_store.publish(model.to_tables(spark))
    return load_model(spark, model_store.latest())


def naive_baseline(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the error of always predicting the training mean, the baseline every model must beat."""
    return evaluation.naive_baseline(inputs.prepared(spark, data_dir, options))


def linear_baseline_check(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Sanity-check the data by comparing linear regression errors with the mean baseline."""
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    metrics = evaluation.regression_metrics(
        fit_linear(training(prepared), features).predict(prepared)
    )
    n_features = lit(len(features.names)).cast("long").alias("n_features")
    return metrics.select("n_train", "n_test", n_features, *metrics.columns[2:])


def linear_regression(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Fit a least-squares linear regression and score the test set."""
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    return evaluation.held_out_predictions(
        prepared, fit_linear(training(prepared), features)
    )


def rolling_linear_backtest(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Backtest linear regression on each of the last eight quarters, training on all earlier data."""
    return backtests.rolling_linear_backtest(
        _load_prepared_quotes(spark, data_dir, options)
    )


def audit_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    min_volumes: Sequence[int] = (20, 50),
    held_out_pcts: Sequence[int] = (20, 30),
    seeds: Sequence[int] = (42, 43, 44),
) -> DataFrame:
    """Test the linear model's regional premiums for sensitivity to volume thresholds, splits and seeds."""
    return sensitivity.audit_sensitivity(
        inputs.quotes(spark, data_dir), min_volumes, held_out_pcts, seeds
    )


def random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Fit a random forest (200 trees of depth 20 by default) and score the test set."""
    settings = settings.seeded(options.seed)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    forest = fit_forest(training(prepared), features, settings.forest)
    return evaluation.held_out_predictions(prepared, forest)


def forest_depth_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Tune the random forest's depth with five-fold cross-validation, then refit and save the best model."""
    settings = settings.seeded(options.seed)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    scores, forest = evaluation.search_forest_depth(
        training(prepared), features, settings.forest
    )
    SnapshotStore(
        spark, f"{inputs.resolve_output_folder(spark, output_dir)}/forest"
    ).publish(forest.to_tables(spark))
    return scores


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Fit a gradient boosting model (300 trees of depth 4 by default) and score the test set."""
    settings = settings.seeded(options.seed)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    model = fit_boosting(training(prepared), features, settings.plain)
    return evaluation.held_out_predictions(prepared, model)


def subsampled_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Fit and save the model intended for serving (500 trees by default), then score the test set."""
    settings = settings.seeded(options.seed)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    model = fit_boosting(training(prepared), features, settings.subsampled)
    saved_model = _save_and_reload(
        spark, model, inputs.resolve_output_folder(spark, output_dir)
    )
    return evaluation.held_out_predictions(prepared, saved_model)


def top_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Return the most important features (20 by default) for random forest and subsampled boosting."""
    settings = settings.seeded(options.seed)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    train = training(prepared)
    fit_tasks = {
        "random_forest": lambda: fit_forest(train, features, settings.forest),
        "subsampled_boosting": lambda: fit_boosting(
            train, features, settings.subsampled
        ),
    }
    return evaluation.top_features(
        spark, evaluation.side_by_side(spark, fit_tasks), options.top_features
    )


def temporal_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Train on the quarters up to 2022 and evaluate on each later quarter."""
    settings = settings.seeded(options.seed)
    prepared = _load_prepared_quotes(spark, data_dir, options)
    return backtests.temporal_holdout(prepared, boosting=settings.subsampled)


def retrain_after_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Merge the release, fit and save a new model, and compare it with the deployed model by region."""
    settings = settings.seeded(options.seed)
    deployed_model = load_model(spark, data_dir)
    prepared = inputs.materialize_prepared_quotes(
        inputs.read_merged_quotes(spark, data_dir, PREPARATION_COLUMNS), options
    )
    model = fit_boosting(
        training(prepared), FeatureSpace.learn(prepared), settings.subsampled
    )
    saved_model = _save_and_reload(
        spark, model, inputs.resolve_output_folder(spark, output_dir)
    )
    return evaluation.compare_by_region(prepared, deployed_model, saved_model)


def train_publish_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Train the boosting model, publish it with a catalog, and serve requests from the published bundle.

    After a restart, ``serve_published_bundle`` can serve from the same ``output_dir`` without retraining.
    """
    settings = settings.seeded(options.seed)
    requests = read_table(spark, data_dir, "requests")
    catalog = inputs.catalog(spark, data_dir, options)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    tasks = {
        "model": lambda: fit_boosting(
            training(prepared), features, settings.subsampled
        ),
        "catalog": lambda: store(catalog, "catalog"),
    }
    model, saved_catalog = evaluation.side_by_side(spark, tasks).values()
    location = f"{inputs.resolve_output_folder(spark, output_dir)}/bundle"
    publish_bundle(location, model.to_tables(spark), saved_catalog)
    return answer_from_bundle(requests, load_bundle(spark, [location]))


def train_and_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    settings: ModelSettings = STANDARD,
) -> DataFrame:
    """Fit and compare all four models, save the subsampled boosting model, and write its audit reports."""
    settings = settings.seeded(options.seed)
    folder = inputs.resolve_output_folder(spark, output_dir)
    prepared, features = _load_prepared_with_features(spark, data_dir, options)
    train = training(prepared)
    fit_tasks = {
        "linear_regression": lambda: fit_linear(train, features),
        "random_forest": lambda: evaluation.search_forest_depth(
            train, features, settings.forest
        )[1],
        "gradient_boosting": lambda: fit_boosting(train, features, settings.plain),
        "subsampled_boosting": lambda: fit_boosting(
            train, features, settings.subsampled
        ),
    }
    models = evaluation.side_by_side(spark, fit_tasks)
    saved_model = _save_and_reload(spark, models["subsampled_boosting"], folder)
    predictions = store(saved_model.predict(filter_test_set(prepared)), "scored")
    models_to_explain = {
        name: models[name] for name in ("random_forest", "subsampled_boosting")
    }
    top_features = evaluation.top_features(
        spark, models_to_explain, options.top_features
    )
    reports = {
        "top_features": top_features.orderBy("model", "rank"),
        "fairness_audit": audit.fairness_audit(predictions),
        "residual_box_stats": audit.residual_box_stats(predictions),
        "prediction_report": audit.prediction_report(predictions),
        "fair_price_examples": audit.fair_price_examples(prepared, saved_model),
    }
    for name, report in reports.items():
        write_report(report, folder, name)
    comparison = evaluation.compare_models(prepared, models).coalesce(1)
    return write_report(comparison, folder, "model_comparison")
