"""Schemas of the retailer's tables. No source declares keys, so every field is nullable."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One order line item, as delivered by the sales system. Dates are month/day/year strings.
SALES_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("ship_date", StringType()),
        StructField("ship_mode", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("segment", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("region", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
        StructField("product_name", StringType()),
        StructField("sales", DecimalType(18, 4)),
        StructField("quantity", LongType()),
    ]
)

# A sales line with its ingestion timestamp.
STORED_LINE = StructType([*SALES_LINE, StructField("loaded_at", TimestampNTZType())])

# A change record for a line: a 'delete' or a full replacement row. A higher change_id is newer.
LINE_CORRECTION = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_kind", StringType()),
        *STORED_LINE,
    ]
)

# One observation of a product listing. final_price is the raw, unparsed price string.
LISTING = StructType(
    [
        StructField("product_id", LongType()),
        StructField("title", StringType()),
        StructField("category", StringType()),
        StructField("final_price", StringType()),
        StructField("list_price", DoubleType()),
        StructField("rating", DoubleType()),
        StructField("stock", LongType()),
        StructField("seller", StringType()),
        StructField("description", StringType()),
    ]
)

# A cleaned listing: final_price is numeric, and stock may hold a fractional imputed mean.
_DOUBLE_FIELDS = {
    name: StructField(name, DoubleType()) for name in ("final_price", "stock")
}
CLEANED_LISTING = StructType(
    [
        *(_DOUBLE_FIELDS.get(field.name, field) for field in LISTING),
        StructField("quantity", LongType()),
        StructField("total_amount", DoubleType()),
    ]
)

# One web shop order. customer_id is null for guests and is unrelated to a sales line's customer_id.
SHOP_ORDER = StructType(
    [
        StructField("order_no", LongType()),
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("sales", DecimalType(18, 4)),
    ]
)
