"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import get_ident
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spill directories that each thread may delete. Unlike a thread-local, a plain dict can be pickled with a task.
_spill_paths: dict[int, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without that setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stepwell-")
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating their lineage so that multiple consumers share one pass over the input."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use this instead of `materialize` in loops.

    A checkpoint retains its plan's size estimate, which every subsequent join would multiply.
    """
    path = new_scratch_path(rows.sparkSession, "spill")
    rows.write.parquet(path)
    _spill_paths.get(get_ident(), []).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasable_spills(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a function that deletes all but the latest directory that this thread's `spill` created in the block."""
    created_paths: list[str] = []

    def delete_old_spills() -> None:
        while len(created_paths) > 1:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(created_paths.pop(0))
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)

    _spill_paths[get_ident()] = created_paths
    try:
        yield delete_old_spills
    finally:
        _spill_paths.pop(get_ident(), None)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
