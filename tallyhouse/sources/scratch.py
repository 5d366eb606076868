"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything here outlives the loss of an executor. Clearing the folder is left to its owner.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return posixpath.join(shared_folder(spark), f"{prefix}_{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and compute the numeric ``aggregates`` in the same pass."""
    observed_df = df.observe("measures", *aggregates)
    checkpointed_df = checkpoint(observed_df)
    # An Observation would block forever if a busy application dropped its completion event.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, [metrics.get(index) for index in range(len(aggregates))]


def checkpoint_sample(
    df: DataFrame, fraction: float, columns: Sequence[Column | str], *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`checkpoint_with_metrics`, but store only ``columns`` of a random sample.

    Any ``aggregates`` are still computed over all rows.
    """
    observed_df = df.observe("measures", *aggregates) if aggregates else df
    sample_df = observed_df.sample(fraction, seed=0).select(*columns)
    checkpointed_df = checkpoint(sample_df)
    metrics = sample_df._jdf.queryExecution().observedMetrics()
    return checkpointed_df, [
        metrics.apply("measures").get(index) for index in range(len(aggregates))
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Loops must use this instead of :func:`checkpoint`.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a dozen
    iterations, the estimate has millions of digits and planning takes longer than execution.
    """
    path = new_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
