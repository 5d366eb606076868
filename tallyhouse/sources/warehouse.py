"""Manage named Parquet tables under one output folder."""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import using_database
from tallyhouse.sources.filesystem import Folder, check_safe_to_overwrite
from tallyhouse.sources.scratch import new_folder

# Commit marker: written once a table's data is complete, and removed when an overwrite starts.
_TABLE_METADATA_FILE = "_table.json"


class Warehouse:
    """A catalog database that stores each table in a subfolder of ``path``.

    A table is published only after its data is complete, so an interrupted job leaves it missing
    rather than partially written. Tables persist across sessions even without a metastore.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str = "default"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.database = _validate_identifier(database)
        self._registered: set[str] = set()
        if not spark.catalog.databaseExists(database):
            statement = (
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{location}}"
            )
            spark.sql(statement, location=self.folder.path())

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty warehouse with its own scratch folder and database."""
        path = new_folder(spark, prefix)
        return cls(spark, path, database=posixpath.basename(path))

    def path(self, name: str) -> str:
        """Return the folder path of the named output."""
        return self.folder.path(_validate_identifier(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table with ``df``, regardless of its old schema, and return it."""
        self.write_files(name, df)
        return self.publish(name, df.schema)

    def write_files(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Unregister a table and overwrite its files. It is unavailable until published."""
        check_safe_to_overwrite(df, self.path(name))
        self._unregister(name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))

    def publish(self, name: str, schema: StructType, subfolder: str = "") -> DataFrame:
        """Commit and register the completed Parquet files in a table's folder or ``subfolder``."""
        self.folder.make(posixpath.join(name, subfolder))
        metadata = {"schema": schema.jsonValue(), "subfolder": subfolder}
        self.folder.create_text(
            posixpath.join(name, _TABLE_METADATA_FILE), json.dumps(metadata)
        )
        return self.register(name)

    def register(self, name: str) -> DataFrame:
        """Register a published table in the catalog, replacing any existing entry."""
        location, schema = self._definition(name)
        self._unregister(name)
        table = self.spark.catalog.createTable(
            self._qualified(name), location, "parquet", schema
        )
        self._registered.add(name)
        return table

    def table(self, name: str) -> DataFrame:
        """Read a table published by this or an earlier session."""
        location, schema = self._definition(name)
        return self.spark.read.schema(schema).parquet(location)

    def has_table(self, name: str) -> bool:
        """Return whether a published table with this name exists."""
        return self.folder.exists(posixpath.join(name, _TABLE_METADATA_FILE))

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        return [name for name in self.folder.names() if self.has_table(name)]

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that can reference published tables by unqualified name."""
        with using_database(self.spark, self.database):
            for name in set(self.table_names()) - self._registered:
                self.register(name)
            return self.spark.sql(query)

    def _definition(self, name: str) -> tuple[str, StructType]:
        if not self.has_table(name):
            raise LookupError(
                f"There is no finished table {name!r} in {self.folder.path()}"
            )
        metadata = json.loads(
            self.folder.read_text(posixpath.join(name, _TABLE_METADATA_FILE))
        )
        return self.folder.path(name, metadata["subfolder"]), StructType.fromJson(
            metadata["schema"]
        )

    def _unregister(self, name: str) -> None:
        self._registered.discard(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_identifier(name)}`"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name
