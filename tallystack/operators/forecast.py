"""Forecast of monthly revenue from the monthly trend series.

A robust linear trend: months whose revenue lies more than ``clip`` scaled
median absolute deviations from the median (keying errors, one-off bulk
orders) are pulled back to that bound, then a least-squares line over month
index is fitted with Spark's regression aggregates (``regr_slope``,
``regr_intercept``) and projected ``horizon`` months past the last complete
month, with a band of ``z`` residual standard deviations. The month holding
``as_of`` is usually partial and is left out of the fit by default.
Everything is a handful of aggregates over the (small, one row per month)
series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystack.settings import DEFAULT_AS_OF, utc_instant

FORECAST_COLUMNS = ["month", "forecast_revenue", "lower", "upper", "method", "trained_months"]


def _month_index(month_col: str = "month") -> F.Column:
    parts = F.split(F.col(month_col), "-")
    return parts[0].cast("int") * 12 + parts[1].cast("int") - 1


def _index_to_month(idx: F.Column) -> F.Column:
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


# Scale of the median absolute deviation to a normal standard deviation.
MAD_TO_SD = 1.4826


def clip_outliers(series: DataFrame, clip: float | None) -> DataFrame:
    """Pull each y back to median +/- clip * 1.4826 * MAD of the series."""
    if clip is None:
        return series
    med = series.agg(F.percentile("y", 0.5).alias("med"))
    mad = series.crossJoin(F.broadcast(med)).agg(
        F.percentile(F.abs(F.col("y") - F.col("med")), 0.5).alias("mad"), F.first("med").alias("med")
    )
    bound = F.lit(clip * MAD_TO_SD) * F.col("mad")
    return series.crossJoin(F.broadcast(mad)).select(
        "t", F.least(F.greatest(F.col("y"), F.col("med") - bound), F.col("med") + bound).alias("y")
    )


def fit_trend(series: DataFrame, clip: float | None = 3.0) -> DataFrame:
    """One row: slope, intercept, residual deviation and size of the fit over (t, y)."""
    series = clip_outliers(series, clip)
    fit = series.agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.count(F.lit(1)).alias("n"),
        F.max("t").alias("last_t"),
    )
    resid = series.crossJoin(F.broadcast(fit)).select(
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"), "n"
    )
    sigma = resid.agg(
        F.sqrt(F.sum(F.col("r") * F.col("r")) / F.greatest(F.max("n") - 2, F.lit(1))).alias("sigma")
    )
    return fit.crossJoin(sigma)


def training_series(monthly: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """(t, y) points: month index and revenue, without the month that holds ``as_of``."""
    s = monthly.select(_month_index().alias("t"), F.col("total_revenue").cast("double").alias("y"))
    if as_of is not None:
        cut = F.year(utc_instant(as_of)) * 12 + F.month(utc_instant(as_of)) - 1
        s = s.where(F.col("t") < cut)
    return s


def monthly_revenue_forecast(
    monthly: DataFrame, horizon: int = 3, as_of: str | None = DEFAULT_AS_OF, z: float = 1.96, clip: float | None = 3.0
) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after the last complete month."""
    fit = fit_trend(training_series(monthly, as_of), clip)
    ahead = fit.select("*", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"))
    point = F.col("intercept") + F.col("slope") * F.col("t")
    band = F.lit(z) * F.coalesce(F.col("sigma"), F.lit(0.0))
    return ahead.select(
        _index_to_month(F.col("t")).alias("month"),
        point.alias("forecast_revenue"),
        (point - band).alias("lower"),
        (point + band).alias("upper"),
        F.lit("linear_trend" if clip is None else "robust_linear_trend").alias("method"),
        F.col("n").cast("int").alias("trained_months"),
    )


def backtest(
    monthly: DataFrame, holdout: int = 3, as_of: str | None = DEFAULT_AS_OF, clip: float | None = 3.0
) -> DataFrame:
    """Fit on all but the last ``holdout`` complete months and score the forecast on them.

    Returns (month, actual, forecast_revenue, abs_pct_error) for the held-out months.
    """
    series = training_series(monthly, as_of)
    last = series.agg(F.max("t").alias("last_t"))
    train = series.crossJoin(F.broadcast(last)).where(F.col("t") <= F.col("last_t") - holdout).drop("last_t")
    test = series.crossJoin(F.broadcast(last)).where(F.col("t") > F.col("last_t") - holdout).drop("last_t")
    fit = fit_trend(train, clip)
    scored = test.crossJoin(F.broadcast(fit.select("slope", "intercept")))
    pred = F.col("intercept") + F.col("slope") * F.col("t")
    return scored.select(
        _index_to_month(F.col("t")).alias("month"),
        F.col("y").alias("actual"),
        pred.alias("forecast_revenue"),
        (F.abs(F.col("y") - pred) / F.abs(F.col("y"))).alias("abs_pct_error"),
    )
