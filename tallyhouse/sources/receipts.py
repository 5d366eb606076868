"""Track which deliveries have been loaded into a table, so that loads are idempotent."""

import json
import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull

from tallyhouse.functions.columns import column
from tallyhouse.sources.filesystem import Folder


class DeliveryLog:
    """A commit log with one small file per delivery, containing a fingerprint of its rows."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._folder = Folder(spark, Folder(spark, table_path).path("_deliveries"))

    def folders(self) -> list[str]:
        """Return the folder recorded for each committed delivery."""
        names = (
            name for name in self._folder.names() if not name.startswith(("_", "."))
        )
        return [self._read(name)["folder"] for name in names]

    def holds(self, delivery_id: str, df: DataFrame) -> bool:
        """Return whether ``df`` has already been committed under ``delivery_id``.

        Raises ``ValueError`` if the ID is invalid or was committed with different rows.
        """
        if not re.fullmatch(r"[^\W_][\w.-]*", delivery_id):
            raise ValueError(
                f"{delivery_id!r} is not a name of letters, digits, dots and dashes"
            )
        if not self._folder.exists(delivery_id):
            return False
        if self._read(delivery_id)["fingerprint"] != _fingerprint(df):
            raise ValueError(
                f"Other rows have already been delivered as {delivery_id!r}"
            )
        return True

    def confirm(
        self,
        delivery_id: str,
        df: DataFrame,
        folder: str = "",
        hash_sum: Decimal | None = None,
    ) -> None:
        """Record that the delivery has been fully written.

        This scans ``df`` unless its precomputed :func:`row_hash_sum` is passed as ``hash_sum``.
        """
        fingerprint = _fingerprint(df) if hash_sum is None else str(hash_sum)
        entry = {"fingerprint": fingerprint, "folder": folder}
        self._folder.create_text(delivery_id, json.dumps(entry))

    def _read(self, delivery_id: str) -> dict[str, str]:
        return json.loads(self._folder.read_text(delivery_id))


def row_hash_sum(df: DataFrame) -> Column:
    """Return an aggregate that sums row hashes, independent of row order and partitioning."""
    columns = [column(name) for name in sorted(df.columns)]
    row_hash = xxhash64(*columns, *(col.isNull() for col in columns))
    return zeroifnull(F.sum(row_hash.cast("decimal(38,0)")))


def _fingerprint(df: DataFrame) -> str:
    return str(df.agg(row_hash_sum(df)).first()[0])
