"""Sales line table that supports merging corrections and cancellations.

Corrected lines retain their ``change_id`` and deleted lines are kept as tombstones, so an older
change never overwrites a newer one, regardless of how changes are batched or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.analysis.corrections import DELETE, newest_changes
from tallyhouse.session import fixed_partitions
from tallyhouse.sources.mergeable import MergeableTable

# Consecutive line ids share a bucket, so corrections to recent lines rewrite only a few buckets.
LINE_IDS_PER_RUN = 10_000


def create(
    table: MergeableTable,
    lines: DataFrame,
    n_buckets: int | None = None,
    ids_per_run: int = LINE_IDS_PER_RUN,
) -> None:
    """Create the table from ``lines``, with one bucket per shuffle partition by default."""
    n_buckets = n_buckets or fixed_partitions(table.spark)
    change_columns = {
        "change_id": lit(None).cast("long"),
        "change_kind": lit(None).cast("string"),
    }
    table.create(
        lines.withColumns(change_columns),
        f"pmod(line_id div {ids_per_run}, {n_buckets})",
    )


def apply_corrections(table: MergeableTable, changes: DataFrame) -> None:
    """Merge a batch of changes, each replacing or deleting all rows with its ``line_id``."""
    table.merge(newest_changes(changes), ["line_id"], resolve=newest_changes)


def read(table: MergeableTable) -> DataFrame:
    """Return the current lines, excluding tombstones."""
    df = table.read(resolve=newest_changes)
    return df.filter(~col("change_kind").eqNullSafe(DELETE)).drop(
        "change_id", "change_kind"
    )
