"""Test that rerunning an incremental job after new files arrive matches a single run over all files."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.java_gateway import ensure_callback_server_started

from stepwell.plans import get_all_plans, streams
from stepwell.plans.sql import render_sql
from tests.compare import assert_matches_sql

FEEDS = (
    streams.EVENTS_FEED,
    streams.UPLOADS_FEED,
    streams.REQUESTS_FEED,
    streams.REPLIES_FEED,
)
INCREMENTAL_PLANS = [name for name in get_all_plans() if name.startswith("stream_")] + [
    "progress_weekly_upsert"
]


def add_files(
    source_dir: str, target_dir: Path, deciles: slice, num_files: int
) -> None:
    """Append the given deciles of each feed table, ordered by arrival time and split round-robin across files."""
    for feed in FEEDS:
        rows = pq.read_table(f"{source_dir}/{feed.table}.parquet").sort_by(feed.clock)
        rows = rows[len(rows) * deciles.start // 10 : len(rows) * deciles.stop // 10]
        (target_dir / f"{feed.table}.parquet").mkdir(exist_ok=True)
        for i in range(num_files):
            pq.write_table(
                rows[i::num_files],
                target_dir / f"{feed.table}.parquet" / f"{deciles.start}-{i}.parquet",
            )


@pytest.fixture(scope="module")
def reruns(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since running them sequentially would leave most cores idle."""

    def run_case(name: str, initial_files: int, data_dir: Path) -> None:
        for table_name in ("funnel_steps", "field_aliases", "upload_lines"):
            shutil.copy(f"{awkward_dir}/{table_name}.parquet", data_dir)
        for deciles, num_files, num_batches in (
            (slice(0, 6), initial_files, 2),
            (slice(6, 10), 1, 1),
            (slice(0, 0), 0, 3),
        ):
            add_files(awkward_dir, data_dir, deciles, num_files)
            options = {"waves": num_batches} if name.startswith("stream_") else {}
            result_df = get_all_plans()[name](
                spark, str(data_dir), out=f"{data_dir}/out", **options
            )
        assert_matches_sql(result_df, render_sql(name), awkward_dir)

    # Start the callback server up front. The first stream would otherwise start it, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "reruns" in item.fixturenames
    ]
    cases = [(params["name"], params["files"]) for params in selected_params]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(run_case, *case, tmp_path_factory.mktemp("growing"))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_PLANS)
@pytest.mark.parametrize("files", [1, 4])
def test_incremental_rerun_matches_full_run(reruns, name, files):
    reruns[name, files].result()
