"""Test what the training jobs read, write and return. Accuracy is tested separately, so a few trees suffice."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from feescope.functions.errors import residual, rmse
from feescope.functions.quotes import has_usable_cost, is_held_out
from feescope.operators.preparation import filter_test_set, prepare_quotes
from feescope.plans import inputs, intake, serving, training
from feescope.plans.options import Options
from feescope.sources.bundles import load_model
from feescope.sources.tables import write_table
from tests.support import assert_same_rows, read_report_rows

TREE_JOBS = (
    training.random_forest,
    training.gradient_boosting,
    training.subsampled_boosting,
)
FEW_TREES = training.ModelSettings(
    forest=replace(training.STANDARD.forest, n_trees=8),
    plain=replace(training.STANDARD.plain, n_trees=3),
    subsampled=replace(training.STANDARD.subsampled, n_trees=3),
)


def test_training_run_writes_all_reports_for_saved_model(
    spark, small_dir, prepared, tmp_path
):
    result = training.train_and_audit(spark, small_dir, tmp_path, settings=FEW_TREES)
    metrics = {row.model: row for row in result.collect()}
    assert set(metrics) == {
        "linear_regression",
        "random_forest",
        "gradient_boosting",
        "subsampled_boosting",
    }
    assert all(0 < row.mae_test <= row.rmse_test for row in metrics.values())
    baseline_metrics = (
        training.linear_baseline_check(spark, small_dir)
        .select(*result.columns[1:])
        .first()
    )
    assert metrics["linear_regression"][1:] == pytest.approx(tuple(baseline_metrics))

    boosted_metrics = metrics["subsampled_boosting"]
    predictions = load_model(spark, tmp_path).predict(filter_test_set(prepared))
    assert predictions.agg(rmse(residual())).first()[0] == pytest.approx(
        boosted_metrics.rmse_test
    )
    expected_row_counts = {
        "model_comparison": 4,
        "top_features": 40,
        "fair_price_examples": 15,
    }
    for name, n_rows in (
        expected_row_counts | {"prediction_report": boosted_metrics.n_test}
    ).items():
        assert len(read_report_rows(tmp_path, name)) == n_rows
    for name in ("fairness_audit", "residual_box_stats"):
        assert (
            sum(int(row["n_quotes"]) for row in read_report_rows(tmp_path, name))
            == boosted_metrics.n_test
        )


def test_training_run_applies_options_and_scans_quotes_twice(
    spark, small_dir, monkeypatch, tmp_path
):
    raw_quotes = inputs.quotes(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        inputs,
        "quotes",
        lambda *_: raw_quotes.mapInArrow(count_rows, raw_quotes.schema),
    )
    options = Options(top_features=3, held_out_pct=50, seed=7)
    row = training.train_and_audit(
        spark, small_dir, tmp_path, options=options, settings=FEW_TREES
    ).first()
    assert rows_read.value == 2 * raw_quotes.count()
    assert len(read_report_rows(tmp_path, "top_features")) == 6
    assert row.n_test == pytest.approx(row.n_train, rel=0.15)


def test_importances_are_ranked_normalized_and_use_known_features(
    spark, small_dir, features
):
    top_features = (
        training.top_feature_importance(spark, small_dir, settings=FEW_TREES)
        .orderBy("rank")
        .toPandas()
    )
    assert set(top_features.model) == {"random_forest", "subsampled_boosting"}
    for _, rows in top_features.groupby("model"):
        assert rows["rank"].tolist() == list(range(1, 21))
        assert (
            rows.importance.is_monotonic_decreasing and 0 < rows.importance.sum() <= 1
        )
        assert rows.feature_name.is_unique and set(rows.feature_name) <= set(
            features.names
        )
        assert "log_send_usd" in rows.feature_name[:10].tolist()


def test_published_bundle_serves_same_results_without_quotes(
    spark, small_dir, tmp_path
):
    initial_result = training.train_publish_and_serve(
        spark, small_dir, tmp_path, settings=FEW_TREES
    )
    shutil.copyfile(f"{small_dir}/requests.parquet", tmp_path / "requests.parquet")
    assert_same_rows(
        serving.serve_published_bundle(spark.newSession(), tmp_path, tmp_path),
        initial_result,
    )
    service_counts = serving.compare_services_summary(spark, small_dir).select(
        "request_id", "n_services"
    )
    assert_same_rows(initial_result.select(*service_counts.columns), service_counts)


def test_retraining_compares_both_models_on_the_merged_quotes(
    spark, messy_dir, tmp_path
):
    rows = training.retrain_after_release(
        spark, messy_dir, tmp_path, settings=FEW_TREES
    ).collect()
    [overall] = [row for row in rows if row.destination_region is None]
    test_set = filter_test_set(
        prepare_quotes(intake.merge_quarterly_release(spark, messy_dir))
    )
    assert sum(row.n_test for row in rows) == 2 * overall.n_test == 2 * test_set.count()
    models = {
        "served_rmse": load_model(spark, messy_dir),
        "new_rmse": load_model(spark, tmp_path),
    }
    for metric, model in models.items():
        assert overall[metric] == pytest.approx(
            model.predict(test_set).agg(rmse(residual())).first()[0]
        )
    assert all(row.improved == (row.new_rmse < row.served_rmse) for row in rows)


def test_temporal_holdout_trains_only_on_earlier_periods(spark, small_dir, prepared):
    quotes = prepared.toPandas()
    train_set = quotes[quotes.period < "2023"]
    test_set = quotes[quotes.period >= "2023"]
    result = (
        training.temporal_holdout(spark, small_dir, settings=FEW_TREES)
        .orderBy("period")
        .toPandas()
    )
    squared_errors = (
        (test_set.total_cost_pct - train_set.total_cost_pct.mean()) ** 2
    ).groupby(test_set.period)
    assert set(result.n_train) == {len(train_set)}
    assert (
        dict(zip(result.period, result.n_test, strict=True))
        == squared_errors.size().to_dict()
    )
    np.testing.assert_allclose(result.naive_rmse, np.sqrt(squared_errors.mean()))
    assert result[["linear_rmse", "boosted_rmse"]].gt(0).all(axis=None)
