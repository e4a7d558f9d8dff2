import pytest

from feescope.__main__ import available_jobs, main
from feescope.operators.preparation import prepare_quotes
from feescope.sources.tables import read_table
from tests.support import assert_same_rows, read_stored_rows


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in available_jobs())


def test_job_writes_output_tables_and_result(spark, small_dir, tmp_path, capsys):
    main(
        [
            "rejected_quotes",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--show",
            "3",
        ]
    )
    assert "reason" in capsys.readouterr().out
    result = read_stored_rows(tmp_path / "results", "rejected_quotes")
    assert len(result) == len(read_stored_rows(tmp_path, "rejected_quotes")) > 0


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="required table quotes is missing"):
        main(["stage_counts", "--data", str(tmp_path)])


def test_cli_options_are_passed_to_job(spark, small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    main(
        [
            "prepare_training_quotes",
            *path_args,
            "--min-quotes",
            "60",
            "--held-out-pct",
            "40",
            "--seed",
            "1",
        ]
    )
    expected = prepare_quotes(read_table(spark, small_dir, "quotes"), 60, 40, 1)
    assert_same_rows(
        read_table(spark, tmp_path / "results", "prepare_training_quotes"), expected
    )
    main(["recent_periods", *path_args, "--n-periods", "3"])
    assert len(read_stored_rows(tmp_path / "results", "recent_periods")) == 3


@pytest.mark.parametrize(
    ("job", "complaint"), [("target_summary", "no use"), ("recent_periods", "at least")]
)
def test_rejects_unsupported_or_out_of_range_option(job, complaint, capsys):
    with pytest.raises(SystemExit):
        main([job, "--data", "anywhere", "--n-periods", "0"])
    assert complaint in capsys.readouterr().err
