"""Tests for schema merging across files and schema drift between uploads. All files are synthetic."""

from stepwell.jobs.inferred_load import InferredLoad
from stepwell.operators.schemas import detect_schema_drift
from stepwell.operators.uploads import DEFAULT_ALIASES
from stepwell.plans import uploads
from tests.compare import assert_same_rows
from tests.plan_shapes import largest_partition_share
from tests.tables import write_data_folder, write_text_files, hour, upload, week

# Column name -> (its value in each of three files, expected common type).
TYPE_INFERENCE_CASES = {
    "whole": (["1", "4.0", ""], "integer"),
    "numbers": (["1", "0.5", ""], "decimal"),
    "huge": (["-9007199254740993", "0.5", "1"], "text"),
    "days": (["2026-02-02", "", "2026-02-03"], "date"),
    "day_or_number": (["2026-02-02", "7", ""], "text"),
    "worded": (["1", "2", "three"], "text"),
    "blank": (["", "", ""], "text"),
}


def workspace(folder, files: list[tuple]) -> str:
    """Write a data folder from (upload_id, workspace_id, hour, *lines) tuples and return its path."""
    upload_rows = [
        dict(
            upload_id=file[0],
            workspace_id=file[1],
            file_name="f",
            uploaded_ts=hour(file[2]),
        )
        for file in files
    ]
    lines = [line for file in files for line in upload(file[0], *file[3:])]
    return write_data_folder(folder, uploads=upload_rows, upload_lines=lines)


def test_infers_narrowest_common_type_per_workspace(spark, tmp_path):
    records = zip(*(values for values, _ in TYPE_INFERENCE_CASES.values()))
    files = [
        (upload_id, 1, 0, ",".join(TYPE_INFERENCE_CASES), ",".join(values))
        for upload_id, values in enumerate(records)
    ]
    files.append((9, 2, 0, "whole,, WHOLE", "1,2,x"))
    schema_df = uploads.upload_common_schema(spark, workspace(tmp_path, files))
    expected = [
        (1, name, dtype, 3) for name, (_, dtype) in TYPE_INFERENCE_CASES.items()
    ] + [(2, "whole", "text", 1)]
    assert_same_rows(
        schema_df.select(
            "workspace_id", "column_name", "column_type", "n_files"
        ).collect(),
        expected,
    )


def test_schema_drift_compares_with_previous_usable_upload_in_workspace(
    spark, tmp_path
):
    files = [
        (7, 1, 0, "Channel,n,share,note", "A,1,0.5,x"),
        (1, 1, 30, '"broken"header', "1"),
        (2, 1, 80, "note,SHARE,n,day", ",1,1.5,2026-02-02"),
        (3, 1, 80, "note,share,n,day", "4,1,1.5,W7"),
        (4, 2, 50, "other", "1"),
    ]
    expected = [
        (1, 2, 7, "channel", "channel", "removed", "text", None, True),
        (1, 2, 7, "day", None, "added", None, "date", False),
        (1, 2, 7, "n", None, "retyped", "integer", "decimal", True),
        (1, 2, 7, "share", None, "retyped", "decimal", "integer", False),
        (1, 3, 2, "day", None, "retyped", "date", "text", True),
    ]
    assert_same_rows(
        uploads.upload_schema_drift(spark, workspace(tmp_path, files)).collect(),
        expected,
    )


def test_schema_drift_avoids_partition_skew_on_hot_workspace(spark):
    ids_df = spark.range(30_000, numPartitions=8)
    files_df = ids_df.selectExpr(
        "id AS upload_id",
        "if(id % 3 = 0, 0, id % 500) AS workspace_id",
        "timestamp_seconds(id * 600) AS uploaded_ts",
    )
    columns_df = ids_df.selectExpr(
        *(
            "id AS upload_id",
            "1 AS column_no",
            "string(id % 7) AS column_name",
            "'text' AS column_type",
        ),
        *(
            f"1 AS {name}"
            for name in ("n_values", "n_null", "n_misfits", "min_number", "max_number")
        ),
    )
    assert (
        largest_partition_share(
            detect_schema_drift(columns_df, files_df, DEFAULT_ALIASES), 30_000
        )
        < 0.2
    )


def test_loads_folder_as_one_table_with_inferred_schema(spark, tmp_path, out):
    csv_files = {
        "a.csv": "Days,share,a.`b\n4.0,1,7\n4.0,1,7\n",
        "b.csv": "share,DAYS,A.`b,week\n0.5,,x,2026-02-02\n",
    }
    loader = InferredLoad(spark, out)
    loader.load(
        write_text_files(
            tmp_path / "in", csv_files | {"empty.csv": "", "broken.csv": '"a"b\n1\n'}
        )
    )
    merged_df = loader.merged()
    assert merged_df.dtypes == [
        ("days", "bigint"),
        ("share", "double"),
        ("a.`b", "string"),
        ("week", "date"),
    ]
    assert_same_rows(
        merged_df.collect(), [(4, 1.0, "7", None)] * 2 + [(None, 0.5, "x", week(0))]
    )
