"""Test data builders. All names, amounts and malformed records here are synthetic."""

import os
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

NAN = float("nan")

SALES_HEADER = (
    "Line ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,"
    "City,State,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity"
)
LISTING_HEADER = ",".join(schemas.LISTING.names)

_LINE = {
    "line_id": 1,
    "order_id": "o1",
    "order_date": "03/07/2021",
    "ship_date": "03/09/2021",
    "ship_mode": "Ground",
    "customer_id": "c1",
    "customer_name": "Ash",
    "segment": "Household",
    "country": "Norland",
    "city": "Rome",
    "state": "Lowmark",
    "region": "West",
    "product_id": "p1",
    "category": "Technology",
    "sub_category": "Displays",
    "product_name": "Panel",
    "sales": 100,
    "quantity": 1,
    "loaded_at": datetime(2021, 3, 8),
}

_LISTING = {
    "product_id": 1,
    "title": "lamp",
    "category": "home",
    "final_price": "499",
    "list_price": 800.0,
    "rating": 4.0,
    "stock": 3,
    "seller": "Shop",
    "description": "Bright.",
}


def make_line(**changes):
    """Return a default stored order line with ``changes`` applied as overrides."""
    row = {**_LINE, **changes}
    return {
        **row,
        "sales": None if row["sales"] is None else Decimal(str(row["sales"])),
    }


def make_listing(**changes):
    """Return a default listing with ``changes`` applied as overrides."""
    return {**_LISTING, **changes}


def make_upsert(change_id, line_id, **changes):
    return {
        "change_id": change_id,
        "change_kind": "upsert",
        **make_line(line_id=line_id, **changes),
    }


def make_delete(change_id, line_id):
    tombstone = {
        **dict.fromkeys(_LINE),
        "line_id": line_id,
        "loaded_at": _LINE["loaded_at"],
    }
    return {"change_id": change_id, "change_kind": "delete", **tombstone}


def arrow_table(rows, schema):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_frame(spark, rows, schema):
    """Create a DataFrame from dicts or tuples; ``schema`` may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def lines_frame(spark, rows):
    return make_frame(spark, rows, schemas.STORED_LINE)


def listings_frame(spark, rows):
    return make_frame(spark, rows, schemas.LISTING)


def csv_record(values):
    """Format ``values`` as a CSV record, quoting fields only where required."""
    fields = ["" if value is None else str(value) for value in values]
    quoted = [
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"\r\n') else f
        for f in fields
    ]
    return ",".join(quoted)


def sales_record(**changes):
    return csv_record({**_LINE, **changes}[name] for name in schemas.SALES_LINE.names)


def listing_record(**changes):
    return csv_record(make_listing(**changes).values())


def write_csv_files(folder, files, encoding="utf-8"):
    """Write each list of records to its named file and return the directory path as a string."""
    os.makedirs(folder, exist_ok=True)
    for name, records in files.items():
        with open(
            os.path.join(folder, name), "w", encoding=encoding, newline=""
        ) as file:
            file.writelines(f"{record}\n" for record in records)
    return str(folder)


def write_dataset(
    folder,
    lines=(),
    corrections=(),
    listings=(),
    sales_files=(),
    listing_files=(),
    shop_orders=(),
):
    """Write all input tables as Parquet and return the directory path as a string."""
    tables = {
        "order_lines": arrow_table(lines, schemas.STORED_LINE),
        "line_corrections": arrow_table(corrections, schemas.LINE_CORRECTION),
        "listings": arrow_table(listings, schemas.LISTING),
        "shop_orders": arrow_table(shop_orders, schemas.SHOP_ORDER),
        "order_line_csv": _build_archive_table(
            dict(sales_files), "record_bytes", "latin1"
        ),
        "listing_csv": _build_archive_table(dict(listing_files), "record_text", None),
    }
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def _build_archive_table(files, record_column, encoding):
    rows = [
        (name, i, text) for name, texts in files.items() for i, text in enumerate(texts)
    ]
    random.Random(0).shuffle(rows)
    records = [text.encode(encoding) if encoding else text for _, _, text in rows]
    return pa.table(
        {
            "record_id": pa.array(range(len(rows)), pa.int64()),
            "file_name": pa.array([name for name, _, _ in rows], pa.string()),
            "record_no": pa.array([record_no for _, record_no, _ in rows], pa.int64()),
            record_column: pa.array(records, pa.binary() if encoding else pa.string()),
        }
    )
