import pytest
from feescope.plans import audit as jobs
from feescope.workspace import create_small_dataframe
from tests.support import read_report_rows


def scored(spark, residuals: dict[str, list[float]]):
    rows = [
        (region, 10.0 + value, 10.0)
        for region, values in residuals.items()
        for value in values
    ]
    return create_small_dataframe(
        spark,
        rows,
        "destination_region string, total_cost_pct double, prediction double",
    )


def test_audit_report_is_sorted_by_mean_residual_descending(spark, small_dir, tmp_path):
    jobs.fairness_audit(spark, small_dir, tmp_path)
    means = [
        float(row["mean_residual"])
        for row in read_report_rows(tmp_path, "fairness_audit")
    ]
    assert len(means) > 5
    assert means == sorted(means, reverse=True)


def test_flag_overpriced_quotes_writes_fifteen_examples(spark, small_dir, tmp_path):
    jobs.flag_overpriced_quotes(spark, small_dir, tmp_path)
    expected = [
        row.quote_id for row in jobs.overpriced_examples(spark, small_dir).collect()
    ]
    assert [
        int(row["quote_id"])
        for row in read_report_rows(tmp_path, "overpriced_examples")
    ] == expected
    assert len(expected) == 15
