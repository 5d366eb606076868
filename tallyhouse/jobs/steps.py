"""Runs a job as a list of steps that each write one output, so an interrupted job can resume."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from tallyhouse.sources.csv_records import list_files
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_CONCURRENT_STEPS = 8


@dataclass(frozen=True)
class Step:
    """A job step that writes the warehouse directory ``output``.

    It reads either the files in ``input_dir``, or the upstream output ``source`` and its ancestors.
    """

    output: str
    write: Callable[[Warehouse], object]
    source: str | None = None
    input_dir: str | None = None


def build_table_step(
    output: str, source: str, transform: Callable[[DataFrame], DataFrame]
) -> Step:
    """Build a step that applies ``transform`` to table ``source`` and writes table ``output``."""
    return Step(
        output,
        lambda warehouse: warehouse.replace(output, transform(warehouse.table(source))),
        source,
    )


def run_steps(
    warehouse: Warehouse, steps: Sequence[Step], resume: bool = False
) -> None:
    """Run each step once its source is written. A source must be listed before its dependents.

    With ``resume``, each completed output gets a marker file with the fingerprint of its input
    files, and a step whose marker already exists is skipped. The marker is stored in the output
    directory, so it is deleted along with the output.
    """
    futures: dict[str, Future[str | None]] = {}

    def run_step(step: Step) -> str | None:
        if step.source is not None:
            fingerprint = futures[step.source].result()
        else:
            fingerprint = (
                compute_path_fingerprint(warehouse.spark, step.input_dir)
                if resume
                else None
            )
        marker_path = posixpath.join(step.output, f"_built_from_{fingerprint}")
        if resume and warehouse.folder.exists(marker_path):
            if warehouse.has_table(step.output):
                warehouse.register(step.output)
            log.info("Kept %s, which is up to date", step.output)
        else:
            step.write(warehouse)
            if resume:
                warehouse.folder.create_text(marker_path, "")
            log.info("Stored %s", step.output)
        return fingerprint

    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        for step in steps:
            run_with_job_properties = inheritable_thread_target(warehouse.spark)(
                run_step
            )
            futures[step.output] = pool.submit(run_with_job_properties, step)
        wait(futures.values())
    finally:
        # Cancel pending steps so that none starts after an interrupt.
        pool.shutdown(cancel_futures=True)
    for future in futures.values():
        future.result()


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes whenever a file under ``path`` is added, removed or modified."""
    file_hash = xxhash64("path", "length", "modificationTime")
    fingerprint_df = list_files(spark, path).agg(F.hex(zeroifnull(bit_xor(file_hash))))
    return fingerprint_df.first()[0]
