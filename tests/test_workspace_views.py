"""Tests for the shuffle cost of applying every saved filter to each workspace."""

from itertools import product

from stepwell.plans.views import workspace_filtered_dashboards
from tests.plan_shapes import max_shuffle_rows
from tests.tables import write_data_folder, hour, upload


def test_rows_are_not_shuffled_once_per_filter(spark, tmp_path, out, stored_plans):
    # Synthetic merchants, each listed twice, some with a missing attribute.
    distinct_lines = [
        f"A,{device},{business_type},{steps}"
        for device, business_type, steps in product(
            ["", *"abc"], ["", *"defg"], range(7)
        )
    ]
    lines = upload(
        1,
        "channel,device,business_type,steps_completed",
        *distinct_lines,
        *distinct_lines,
    )
    upload_rows = [
        dict(upload_id=1, workspace_id=7, file_name="f", uploaded_ts=hour(1))
    ]
    saved_filters = [
        *(dict(filter_id=filter_id) for filter_id in range(19)),
        dict(filter_id=19, devices=["a"]),
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        uploads=upload_rows,
        upload_lines=lines,
        saved_filters=saved_filters,
    )
    cards_df = workspace_filtered_dashboards(spark, data_dir, out=out)
    assert sorted(cards_df.select("filter_id", "n").collect()) == [
        *((filter_id, 280) for filter_id in range(19)),
        (19, 140),
    ]
    assert (
        max_shuffle_rows(*stored_plans) < len(distinct_lines) * len(saved_filters) / 2
    )
