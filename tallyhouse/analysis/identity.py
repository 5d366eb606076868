"""Entity resolution that maps customer records and web shop accounts to buyers.

Records with the same id belong to one buyer, regardless of name or location. Two ids are linked
if they share a location or contact detail under an identical or similar name, and the match is
unlikely to be coincidental; see :mod:`tallyhouse.operators.name_matching`. Links are transitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    nullif,
    regexp_replace,
    struct,
    substr,
    to_json,
    trim,
    when,
)

from tallyhouse.analysis.dimensions import DIMENSIONS, build_customer_table_with_sales
from tallyhouse.functions.columns import total
from tallyhouse.functions.text import name_key, spelling_key
from tallyhouse.operators import ranking
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.name_matching import link_accounts
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# Records without an id get a surrogate account key. These prefixes sort such keys after real ids.
_KNOWN, _ANONYMOUS = "0", "1"


def match_buyers(lines: DataFrame) -> DataFrame:
    """Return the customer table with ``n_lines``, ``sales`` and a resolved ``buyer_id``.

    Name matching is blocked by segment and city. ``buyer_id`` is the buyer's smallest customer id.
    A record with no id and no match in its block falls back to a name match, provided exactly one
    buyer has that name. ``matched_by`` gives the match type: ``id``, ``name_and_place`` or
    ``name``. Both columns are null if the record does not resolve to a single buyer.
    """
    name, buyer_id = col("name"), col("buyer_id")
    blocking_key = array(
        *(name_key(col(c)) for c in ("segment", "country", "state", "city"))
    )
    records = _assign_buyer_ids(
        build_customer_table_with_sales(lines),
        [when(trim("city") != "", to_json(blocking_key))],
    )

    unmatched = records.filter(buyer_id.isNull() & (name != ""))
    unmatched_names = Lookup(unmatched.select(name).distinct(), ["name"])
    unique_buyer = when(F.min(buyer_id) == F.max(buyer_id), F.min(buyer_id)).alias(
        "sole_buyer"
    )
    buyer_by_name = Lookup(
        unmatched_names.join(records, "semi").groupBy(name).agg(unique_buyer), ["name"]
    )
    match_type = (
        when(buyer_id == col("customer_id"), "id")
        .when(buyer_id.isNotNull(), "name_and_place")
        .when(col("sole_buyer").isNotNull(), "name")
    )
    return buyer_by_name.join(records, "left").select(
        *DIMENSIONS["customers"],
        "n_lines",
        "sales",
        coalesce(buyer_id, "sole_buyer").alias("buyer_id"),
        match_type.alias("matched_by"),
    )


def match_shop_buyers(orders: DataFrame) -> DataFrame:
    """Return ``n_orders``, ``sales`` and ``buyer_id`` per account and set of contact details.

    Name matching is blocked by email address, phone number or street address. Duplicate orders
    are counted once. ``buyer_id`` is one of the buyer's account ids, or null for a guest who
    matches no account.
    """
    identity_cols = ["customer_id", "customer_name", "email", "phone", "street", "city"]
    records = orders.distinct().groupBy(*identity_cols)
    records = records.agg(
        count("*").alias("n_orders"), total(orders, "sales").alias("sales")
    )
    email = name_key(col("email"))
    street = spelling_key(col("street"))
    blocking_keys = [
        when(email.contains("@"), email),
        nullif(regexp_replace("phone", "[^0-9]", ""), lit("")),
        when(street != "", concat(street, lit(", "), spelling_key(col("city")))),
    ]
    return _assign_buyer_ids(records, blocking_keys).select(
        *records.columns, col("buyer_id").cast("long")
    )


def rank_buyers(matched: DataFrame) -> DataFrame:
    """Return each :func:`match_buyers` buyer's most frequent name, id count, total and rank."""
    records = checkpoint(matched.filter(col("buyer_id").isNotNull()))
    name = col("customer_name")
    most_frequent_name = F.min(when(name != "", struct(-col("n_lines"), name)))[
        "customer_name"
    ]
    name_counts = records.groupBy("buyer_id", name).agg(
        F.sum("n_lines").alias("n_lines")
    )
    account_sales = records.groupBy("buyer_id", "customer_id").agg(
        F.sum("sales").alias("sales")
    )
    buyers = (
        union_all(name_counts, account_sales)
        .groupBy("buyer_id")
        .agg(
            most_frequent_name.alias("buyer_name"),
            count("customer_id").alias("n_ids"),
            F.sum("sales").alias("total_sales"),
        )
    )
    return ranking.rank_by(buyers, "total_sales", "sales_rank")


def _assign_buyer_ids(records: DataFrame, blocking_keys: list[Column]) -> DataFrame:
    """Add the normalised ``name`` and a string ``buyer_id`` resolved from ids and blocking keys."""
    known_key = concat(lit(_KNOWN), col("customer_id").cast("string"))
    surrogate_key = concat(lit(_ANONYMOUS), md5(concat_ws("|", "name", "contexts")))
    keyed_records = checkpoint(
        records.withColumn("name", spelling_key(col("customer_name")))
        .withColumn("contexts", array(*blocking_keys))
        .withColumn("account", coalesce(known_key, surrogate_key))
    )
    groups = link_accounts(keyed_records.withColumn("context", explode("contexts")))
    canonical_key = coalesce("group_id", "account")
    buyer_id = when(
        canonical_key.startswith(_KNOWN), substr(canonical_key, lit(2))
    ).alias("buyer_id")
    linked = Lookup(groups, ["account"]).join(keyed_records, "left")
    return linked.select(*records.columns, "name", buyer_id)
