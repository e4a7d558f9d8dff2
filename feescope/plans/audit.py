"""Jobs that audit quoted prices against the served model, which was not trained on any of them."""

from pyspark.sql import DataFrame, SparkSession

from feescope.models import evaluation
from feescope.operators import audit, estimates
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.sources.bundles import load_model
from feescope.sources.reports import write_report


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS
) -> DataFrame:
    """Report which destination regions pay more than predicted; export as CSV, highest premium first."""
    report = audit.fairness_audit(inputs.scored(spark, data_dir, options))
    return write_report(
        report, inputs.resolve_output_folder(spark, output_dir), "fairness_audit"
    )


def residual_box_stats(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the exact quartiles and box plot whiskers of the residuals per destination region."""
    return audit.residual_box_stats(inputs.scored(spark, data_dir, options))


def approx_residual_quartiles(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate each destination region's residual quartiles in one pass, within 0.1% rank error."""
    return estimates.residual_quartiles(inputs.scored(spark, data_dir, options))


def fairness_by_income(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Test whether lower-income destinations pay a premium that the model cannot explain."""
    return audit.fairness_by_income(inputs.scored(spark, data_dir, options))


def corridor_premium_ranking(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Rank each region's corridors by mean residual and count their quarters priced above prediction."""
    return audit.corridor_premium_ranking(inputs.scored(spark, data_dir, options))


def prediction_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS
) -> DataFrame:
    """Export the predicted and actual cost of every prepared quote as CSV."""
    report = audit.prediction_report(inputs.scored(spark, data_dir, options))
    return write_report(
        report, inputs.resolve_output_folder(spark, output_dir), "prediction_report"
    )


def fair_price_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS
) -> DataFrame:
    """Export one quote with its fair price for each of the first 15 corridors as CSV."""
    report = audit.fair_price_examples(
        inputs.prepared(spark, data_dir, options), load_model(spark, data_dir)
    )
    return write_report(
        report, inputs.resolve_output_folder(spark, output_dir), "fair_price_examples"
    )


def flag_overpriced_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS
) -> DataFrame:
    """Flag every quote above 1.25 times its fair price, and export 15 examples as CSV."""
    model = load_model(spark, data_dir)
    prepared = inputs.prepared(spark, data_dir, options)
    report_dir = inputs.resolve_output_folder(spark, output_dir)
    write_report(
        audit.overpriced_examples(prepared, model), report_dir, "overpriced_examples"
    )
    return audit.flag_overpriced(model.predict(prepared))


def overpriced_examples(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Return the first 15 held-out quotes with their overpriced flag."""
    return audit.overpriced_examples(
        inputs.prepared(spark, data_dir, options), load_model(spark, data_dir)
    )


def overpriced_firms(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Report each firm's share of overpriced quotes, affected corridor count and mean excess cost."""
    return audit.overpriced_firms(
        audit.flag_overpriced(inputs.scored(spark, data_dir, options))
    )


def recommendation_regret(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Measure per corridor how often the recommended quote was cheapest, and the extra cost when not."""
    return audit.recommendation_regret(inputs.scored(spark, data_dir, options))


def regression_metrics(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Evaluate the served model on the training and held-out quotes, as a baseline for new models."""
    return evaluation.regression_metrics(inputs.scored(spark, data_dir, options))


def model_error_by_period(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Track the served model's error and bias by quarter to detect model drift."""
    return audit.error_by_period(inputs.scored(spark, data_dir, options))


def boosting_error_curve(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the served model's error after each boosting round, to show how many trees are needed."""
    return load_model(spark, data_dir).error_curve(
        inputs.prepared(spark, data_dir, options)
    )
