"""A year of monthly revenue per category, forecast from all the months before it."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from tallyhouse.analysis.trends import filter_valid_order_dates
from tallyhouse.functions import dates
from tallyhouse.functions.columns import total
from tallyhouse.sources.scratch import checkpoint

# Sharply downweight a month whose line count is below this fraction of later months' average.
_SPARSE_MONTH_FRACTION = 0.25


def forecast_revenue(
    lines_df: DataFrame, year: int, half_life: float = 36
) -> DataFrame:
    """Return ``forecast`` and ``actual_revenue`` per month of ``year`` and previously seen category.

    The forecast is the category's linear trend multiplied by a seasonal index. The index is fitted
    on line counts across all categories, so a single outlier sale cannot distort it. No data from
    ``year`` or later leaks into the forecast.

    The fit uses every earlier month that has order lines. Weights halve every ``half_life``
    months, and months with far fewer lines than later ones (e.g. from a mistyped year) are
    downweighted. If the history ends well before ``year``, the trend resumes from the last
    observed month instead of being extrapolated across the gap.
    """
    start_month = 12 * year
    month_no = col("month_no")
    monthly_df = checkpoint(
        filter_valid_order_dates(lines_df)
        .filter(col("category").isNotNull())
        .groupBy("category", dates.to_month_index(col("ordered_on")).alias("month_no"))
        .agg(total(lines_df, "sales").alias("revenue"), count("*").alias("n_lines"))
    )
    history_df = monthly_df.filter(month_no < start_month)
    # Safe to collect: at most one row per month of the years 1 to 9999.
    line_counts = sorted(history_df.groupBy(month_no).sum("n_lines").collect()) or [
        (start_month - 1, 1)
    ]
    months, n_lines = np.array(line_counts).T
    seasonal_index, level_coefs, slope_coefs = _fit_seasonal_trend(
        months, n_lines, half_life
    )
    coefs_df = lines_df.sparkSession.createDataFrame(
        list(zip(months.tolist(), level_coefs.tolist(), slope_coefs.tolist())),
        "month_no int, to_level double, to_slope double",
    )

    revenue = zeroifnull(col("revenue").cast("double"))
    trend = col("level") + col("slope") * (month_no - start_month)
    forecasts_df = (
        history_df.join(broadcast(coefs_df), "month_no")
        .groupBy("category")
        .agg(
            *(
                F.sum(revenue * col(f"to_{term}")).alias(term)
                for term in ("level", "slope")
            )
        )
        .withColumn(
            "month_no", explode(sequence(lit(start_month), lit(start_month + 11)))
        )
        .withColumn("forecast", lit(seasonal_index.tolist())[month_no % 12] * trend)
    )
    return forecasts_df.join(monthly_df, ["category", "month_no"], "left").select(
        "category",
        dates.format_month_index(month_no).alias("month"),
        zeroifnull("revenue").alias("actual_revenue"),
        greatest("forecast", lit(0.0)).alias("forecast"),
    )


def _fit_seasonal_trend(
    months: np.ndarray, n_lines: np.ndarray, half_life: float
) -> tuple[np.ndarray, ...]:
    """Return the seasonal index and the coefficients mapping monthly revenue to level and slope."""
    time = months - months[-1] - 1
    decay = 0.5 ** (-time / half_life)
    avg_later_lines = (np.cumsum((decay * n_lines)[::-1]) / np.cumsum(decay[::-1]))[
        ::-1
    ]
    volume_weights = (
        np.minimum(n_lines / (_SPARSE_MONTH_FRACTION * avg_later_lines), 1) ** 10
    )
    weights = decay * volume_weights / (decay @ volume_weights)

    # Estimating seasonality needs one year of data; separating it from the trend needs two.
    n_years = round(volume_weights.sum()) // 12
    seasonal_index = (
        _fit_seasonal_index(months, n_lines, weights, n_years > 1)
        if n_years
        else np.ones(12)
    )
    centered_time = time - weights @ time
    slope_coefs = (
        weights * centered_time / (weights @ centered_time**2)
        if n_years > 1
        else 0 * weights
    )
    level_coefs = weights - slope_coefs * (weights @ time)
    return (
        seasonal_index,
        level_coefs / seasonal_index[months % 12],
        slope_coefs / seasonal_index[months % 12],
    )


def _fit_seasonal_index(
    months: np.ndarray, n_lines: np.ndarray, weights: np.ndarray, with_growth: bool
) -> np.ndarray:
    """Fit the January-to-December seasonal index by weighted least squares on log line counts.

    With ``with_growth``, the fit also controls for a constant growth rate.
    """
    years = (months - weights @ months) / 12
    log_counts = np.log(n_lines)
    design_matrix = np.column_stack([np.eye(12)[months % 12], years * with_growth])
    # A small ridge penalty keeps calendar months with no observations at the average.
    normal_matrix = design_matrix.T @ (
        design_matrix * weights[:, None]
    ) + 1e-4 * np.eye(13)
    index = np.exp(
        np.linalg.solve(
            normal_matrix,
            design_matrix.T @ (weights * (log_counts - weights @ log_counts)),
        )[:12]
    )
    return index / index.mean()
