"""Tests for the command-line interface."""

import pytest

from stepwell.cli import main
from stepwell.plans import get_all_plans


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_plans()) <= set(capsys.readouterr().out.split())


def test_plan_accepts_parameters_as_options_and_prints_result(spark, small_dir, capsys):
    main(
        [
            "cohort_restatements",
            small_dir,
            "--first",
            "2026-01-01",
            "--last",
            "2026-01-06",
            "--show",
            "1",
        ],
        spark,
    )
    assert "|2026-01-05|" in capsys.readouterr().out


def test_array_columns_are_saved_to_csv_as_json(spark, small_dir, out):
    main(["request_validation", small_dir, "--save", out, "--format", "csv"], spark)
    assert (
        not spark.read.csv(out, header=True).filter("missing_fields = '[]'").isEmpty()
    )


def test_builds_one_dashboard_per_csv_file(spark, tmp_path, out, published):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(
        'Source,notes,steps_completed\nA,"two\nlines",6\nA,,2\nB,,2\nB,,1\n'
    )
    (tmp_path / "in/bad.csv").write_text("nothing,usable\n1,2\n")
    options = [
        "--target-pct",
        "75",
        "--order-value",
        "10",
        "--out",
        out,
        "--save",
        f"{tmp_path}/saved",
    ]
    main(["dashboard_from_files", f"{tmp_path}/in", *options], spark)
    saved_df = spark.read.parquet(f"{tmp_path}/saved").select(
        "file_name", "n", "top_abandon_step", "opportunity_gmv"
    )
    assert sorted(saved_df.collect()) == [
        ("bad.csv", 0, None, None),
        ("good.csv", 4, "add_store_details", 20),
    ]
    assert spark.read.parquet(published("insights")).count() == 2
