"""Predict which customers will make a repeat purchase in the coming year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    make_date,
    sqrt,
    when,
)

from tallyhouse.analysis.trends import filter_valid_order_dates
from tallyhouse.sources.scratch import checkpoint


def predict_repeat_purchase(lines_df: DataFrame, year: int) -> DataFrame:
    """Return the ``probability`` of an order in ``year`` for each customer who ordered before it.

    A logistic regression is trained on features as of the start of ``year - 1``, labeled by
    whether the customer ordered in that year, and then scores features as of the start of
    ``year``. ``bought_again`` holds the actual outcome for evaluation; no data from ``year`` or
    later leaks into training or prediction.
    """
    order_year = F.year("ordered_on")
    customers_df = checkpoint(
        filter_valid_order_dates(lines_df)
        .filter(col("customer_id").isNotNull() & (order_year <= year))
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("ordered_on").alias("ordered_on"),
            bool_or(order_year == year - 1).alias("bought_before"),
            bool_or(order_year == year).alias("bought_again"),
        )
        .groupBy("customer_id")
        .agg(
            count(when(order_year < year, col("order_id"))).alias("n_orders"),
            bool_or("bought_before").cast("double").alias("label"),
            bool_or("bought_again").alias("bought_again"),
            _aggregate_purchase_features(year - 1).alias("earlier_habits"),
            _aggregate_purchase_features(year).alias("habits"),
        )
        .filter(col("habits").isNotNull())
    )
    train_df = customers_df.filter(col("earlier_habits").isNotNull()).select(
        array_to_vector(col("earlier_habits")).alias("features"), "label"
    )
    probability = _fit_and_predict(train_df, col("habits")).alias("probability")
    return customers_df.select("customer_id", "n_orders", "bought_again", probability)


def _aggregate_purchase_features(year: int) -> Column:
    """Aggregate a customer's orders before ``year`` into features, or null if there are none."""
    days_ago = datediff(make_date(lit(year), lit(1), lit(1)), "ordered_on")
    years_ago = when(days_ago > 0, days_ago / 365)
    features = array(
        log1p(count(years_ago)),
        log1p(count_if(years_ago <= 1)),
        log1p(count_if(years_ago <= 0.25)),
        sqrt(F.min(years_ago)),
        # Expected number of orders since the last one, at the customer's historical order rate.
        log1p(F.min(years_ago) * count(years_ago) / (F.max(years_ago) + 0.25)),
    )
    return when(count(years_ago) > 0, features)


def _fit_and_predict(train_df: DataFrame, features: Column) -> Column:
    """Fit a logistic regression and return the predicted probability for ``features``.

    Falls back to a smoothed base rate if the training data has fewer than two classes.
    """
    n_train, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_train):
        return lit((n_positive + 1) / (n_train + 2))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
    score = sum(
        features[i] * weight for i, weight in enumerate(model.coefficients.tolist())
    )
    return 1 / (1 + exp(-(score + model.intercept)))
