"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import queue
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barhouse.sources.folders import Folder, TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OBSERVATION_SECONDS = 5


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    spark_context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    if not path:
        if not spark_context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="barhouse-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    folder = TempFolder(get_checkpoint_folder(spark), purpose)
    folder.discard_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage. Use this for results that are read more than once."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass. The metrics must be bounded in size."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    materialized_df = materialize(rows.observe(observation, *aggregates))
    # Observations arrive over Spark's listener bus, which drops events under load, so wait with a timeout.
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return materialized_df, metrics_queue.get(timeout=OBSERVATION_SECONDS)
    except queue.Empty:
        return materialized_df, materialized_df.agg(*aggregates).first().asDict()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later reads benefit from column pruning."""
    return _checkpoint_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "spill")
    )


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``spill``, but delete the files when the context exits."""
    folder = TempFolder(get_checkpoint_folder(rows.sparkSession), "spill")
    try:
        yield _checkpoint_to_parquet(rows, folder.path)
    finally:
        folder.discard()


def _checkpoint_to_parquet(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
