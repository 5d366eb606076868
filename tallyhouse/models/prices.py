"""Predict a listing's price from its other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    least,
    lit,
    log,
    percentile_approx,
    substring_index,
    when,
    zeroifnull,
)

from tallyhouse.analysis.listings import PRICE_COLUMN
from tallyhouse.functions.text import name_key
from tallyhouse.models.holdout import TRAIN, assign_split
from tallyhouse.operators.cleaning import parse_prices
from tallyhouse.operators.skew import Lookup
from tallyhouse.sources.scratch import checkpoint

# A group effect estimated from this many rows is shrunk halfway toward zero.
_SHRINKAGE_PRIOR_ROWS = 3
_MEDIAN_ACCURACY = 200
_MAX_LOG_PRICE = 700.0


def predict_prices(listings_df: DataFrame) -> DataFrame:
    """Return each listing's id, title and parsed price with its ``split`` and ``predicted_price``.

    The model is a median polish of log prices. The estimate starts from the list price and is
    adjusted by the median residual overall, then per category, then per brand. Effects are fitted
    separately for listings with a list price (a discount) and without one (a price level). Medians
    minimize absolute error and are robust to outlier prices.
    """
    features_df = checkpoint(_build_features(listings_df))
    train_df = features_df.filter(col("split") == TRAIN)
    n_train, median_log_price = train_df.agg(
        count("*"), _approx_median(_safe_log(col(PRICE_COLUMN)))
    ).first()
    if median_log_price is None:
        prediction = lit(0.0 if n_train else None).cast("double")
    else:
        features_df = features_df.fillna({"estimate": median_log_price})
        for keys in ([], ["category"], ["brand"]):
            features_df = _apply_median_correction(
                features_df, ["has_list_price", *keys]
            )
        prediction = exp(least("estimate", lit(_MAX_LOG_PRICE)))
    return features_df.select(
        "product_id",
        "title",
        PRICE_COLUMN,
        "split",
        prediction.alias("predicted_price"),
    )


def _build_features(listings_df: DataFrame) -> DataFrame:
    return parse_prices(listings_df, PRICE_COLUMN).select(
        "product_id",
        "title",
        PRICE_COLUMN,
        assign_split(col(PRICE_COLUMN)).alias("split"),
        _safe_log(col("list_price")).isNotNull().alias("has_list_price"),
        name_key(col("category")).alias("category"),
        substring_index(name_key(col("title")), " ", 1).alias("brand"),
        _safe_log(col("list_price")).alias("estimate"),
    )


def _apply_median_correction(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add each group's median training residual, shrunk toward zero, to ``estimate``."""
    residual = _safe_log(col(PRICE_COLUMN)) - col("estimate")
    shrinkage_factor = count(residual) / (count(residual) + _SHRINKAGE_PRIOR_ROWS)
    train_df = df.filter(col("split") == TRAIN)
    effects_df = train_df.groupBy(*keys).agg(
        (shrinkage_factor * _approx_median(residual)).alias("effect")
    )
    return (
        Lookup(effects_df, keys)
        .join(df, "left")
        .withColumn("estimate", col("estimate") + zeroifnull("effect"))
        .drop("effect")
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _safe_log(price: Column) -> Column:
    """Return the log of a positive, finite price, or null for any other value, including NaN."""
    return when((price > 0) & (price < float("inf")), log(price))
