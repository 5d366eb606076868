"""A Parquet table that supports inserts, updates and deletes without a full rewrite."""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.filesystem import Folder

# Compact once pending changes reach both this row count and this fraction of the table.
MIN_ROWS_TO_COMPACT = 100_000
_SHARE_TO_COMPACT = 0.25

_BUNDLE_SIZE = 8
_BUCKET, _BATCH = "bucket", "_batch"

Resolver = Callable[[DataFrame], DataFrame]


def hash_buckets(keys: Sequence[str], n_buckets: int) -> str:
    """Return a SQL expression that hashes keys evenly into ``n_buckets`` buckets."""
    return f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {n_buckets})"


class MergeableTable:
    """A merge-on-read table made of bucketed base data and batches of pending changes.

    A merge writes only its own batch. Once pending changes reach a threshold fraction of the table,
    the affected buckets are compacted, so the amortized write cost per change is constant.

    Every write goes to a new folder and is committed by a small version file listing the current
    folders. Merges are therefore atomic for readers, and an interrupted one is safe to retry.
    Only one writer may run at a time. Files are never deleted; see :meth:`unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.exists(_version_file(1))

    def create(self, rows: DataFrame, bucket_expr: str) -> None:
        """Create the table from ``rows``, replacing any existing contents.

        ``bucket_expr`` is a SQL expression that maps a row's key to one of a bounded number of
        integers. It is persisted so that later sessions bucket rows the same way.
        """
        folders = self._write(_assign_buckets(rows, bucket_expr))
        metadata = {"schema": rows.schema.jsonValue(), "rule": bucket_expr}
        self._commit(self._settled(metadata, folders))

    def create_empty(self, schema: StructType, bucket_expr: str) -> None:
        """Create an empty table with the given schema. See :meth:`create`."""
        self._commit(
            self._settled({"schema": schema.jsonValue(), "rule": bucket_expr}, {})
        )

    def read(self, resolve: Resolver | None = None) -> DataFrame:
        """Return the current rows. ``resolve`` must match the function passed to :meth:`merge`."""
        version = self._current()
        base_df = self._read(version, version["folders"].values())
        if not version["changes"]:
            return base_df
        _, unchanged_df, updated_df = self._pending(version, base_df, resolve)
        return unchanged_df.unionByName(updated_df)

    def merge(
        self, changes: DataFrame, keys: Sequence[str], resolve: Resolver | None = None
    ) -> None:
        """Upsert ``changes``, replacing all existing rows for each key it contains.

        By default, a key's rows in ``changes`` replace the existing ones. With ``resolve``, they
        are replaced by its result on the union of the existing rows and any number of batches. All
        merges must use the same ``keys`` and ``resolve``, and the bucket expression may reference
        only ``keys``.
        """
        version = {
            **self._current(),
            "keys": list(keys),
            "resolved": resolve is not None,
        }
        batch = self._write_changes(
            changes.withColumn(_BATCH, lit(version["number"])), level=0
        )
        if not batch["n_rows"]:
            return
        version["changes"] = self._bundled([*version["changes"], batch])
        n_pending = sum(change["n_rows"] for change in version["changes"])
        if n_pending >= max(MIN_ROWS_TO_COMPACT, _SHARE_TO_COMPACT * version["n_rows"]):
            version = self._compacted(version, resolve)
        self._commit(version)

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, for use by a retention policy."""
        version = self._current()
        in_use = {change["folder"] for change in version["changes"]}
        in_use.update(version["folders"].values())
        data_dirs = [posixpath.join("data", name) for name in self.folder.names("data")]
        all_folders = [
            folder
            for data_dir in data_dirs
            for folder in self._buckets_in(data_dir).values()
        ]
        all_folders += [
            posixpath.join("changes", name) for name in self.folder.names("changes")
        ]
        return [
            self.folder.path(folder) for folder in all_folders if folder not in in_use
        ]

    def _pending(
        self, version: dict, base_df: DataFrame, resolve: Resolver | None
    ) -> tuple[Lookup, DataFrame, DataFrame]:
        """Apply pending changes and return the changed keys, unchanged rows and updated rows."""
        if version["resolved"] != (resolve is not None):
            raise ValueError(
                "A table must be read with the function that its merges resolve by"
            )
        keys = version["keys"]
        changes = self._read_changes(version["changes"])
        changed_keys = Lookup(
            changes.groupBy(*keys).agg(F.max(_BATCH).alias("_newest")), keys
        )
        matched_df, unchanged_df = changed_keys.split(base_df)
        if resolve is not None:
            return (
                changed_keys,
                unchanged_df,
                resolve(matched_df.unionByName(changes.drop(_BATCH))),
            )
        # A single level-0 folder contains only one batch, so none of its rows is superseded.
        if len(version["changes"]) > 1 or version["changes"][0]["level"] > 0:
            changes = changed_keys.join(changes).filter(col(_BATCH) == col("_newest"))
        return changed_keys, unchanged_df, changes.drop(_BATCH, "_newest")

    def _compacted(self, version: dict, resolve: Resolver | None) -> dict:
        bucket_expr = version["rule"]
        folders = dict(version["folders"])
        buckets = (
            self._read_changes(version["changes"]).selectExpr(bucket_expr).distinct()
        )
        affected = [f"{_BUCKET}={n}" for (n,) in buckets.collect()]
        base_df = self._read(
            version, [folders.pop(name) for name in affected if name in folders]
        )
        changed_keys, unchanged_df, updated_df = self._pending(
            version, base_df, resolve
        )
        # A broadcast join leaves the unchanged rows clustered by bucket, so they need no shuffle.
        unchanged_df = _assign_buckets(
            unchanged_df, bucket_expr, gather=not changed_keys.broadcasts("anti")
        )
        return self._settled(
            version,
            folders
            | self._write(
                unchanged_df.unionByName(_assign_buckets(updated_df, bucket_expr))
            ),
        )

    def _settled(self, version: dict, folders: dict[str, str]) -> dict:
        """Return version metadata with the given bucket folders and no pending changes."""
        n_rows = self._read(version, folders.values()).count() if folders else 0
        return {**version, "folders": folders, "n_rows": n_rows, "changes": []}

    def _bundled(self, changes: list[dict]) -> list[dict]:
        """Compact the latest same-level change folders into the next level to limit their count."""
        older = changes[:-_BUNDLE_SIZE]
        latest = changes[-_BUNDLE_SIZE:]
        level = latest[-1]["level"]
        if len(latest) < _BUNDLE_SIZE or latest[0]["level"] != level:
            return changes
        return self._bundled(
            [*older, self._write_changes(self._read_changes(latest), level + 1)]
        )

    def _write_changes(self, rows: DataFrame, level: int) -> dict:
        folder = posixpath.join("changes", uuid.uuid4().hex)
        rows.hint("rebalance").write.parquet(self.folder.path(folder))
        n_rows = (
            self.spark.read.schema(rows.schema)
            .parquet(self.folder.path(folder))
            .count()
        )
        return {"folder": folder, "level": level, "n_rows": n_rows}

    def _read_changes(self, changes: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self._current()["schema"]).add(_BATCH, "integer")
        paths = [self.folder.path(change["folder"]) for change in changes]
        return self.spark.read.schema(schema).parquet(*paths)

    def _read(self, version: dict, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version["schema"]))
        return reader.parquet(*(self.folder.path(folder) for folder in folders))

    def _write(self, bucketed_df: DataFrame) -> dict[str, str]:
        data_dir = posixpath.join("data", uuid.uuid4().hex)
        bucketed_df.write.partitionBy(_BUCKET).parquet(self.folder.path(data_dir))
        return self._buckets_in(data_dir)

    def _buckets_in(self, data_dir: str) -> dict[str, str]:
        names = [
            name
            for name in self.folder.names(data_dir)
            if name.startswith(f"{_BUCKET}=")
        ]
        return {name: posixpath.join(data_dir, name) for name in names}

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Versions are numbered consecutively from 1, and a stream creates too many to list.
        """

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _current(self) -> dict:
        if not self.exists():
            raise LookupError(f"There is no table in {self.folder.path()}")
        return json.loads(self.folder.read_text(_version_file(self._latest_number())))

    def _commit(self, version: dict) -> None:
        # A merge increments the version it read, so it fails if another merge has since committed.
        number = (version.get("number") or self._latest_number()) + 1
        self.folder.create_text(
            _version_file(number), json.dumps({**version, "number": number})
        )


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"


def _assign_buckets(
    rows: DataFrame, bucket_expr: str, gather: bool = True
) -> DataFrame:
    """Add the bucket column.

    With ``gather``, rebalance by bucket to avoid small files while still splitting skewed buckets.
    """
    bucketed_df = rows.withColumn(_BUCKET, expr(bucket_expr))
    return bucketed_df.hint("rebalance", _BUCKET) if gather else bucketed_df
