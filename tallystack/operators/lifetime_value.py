"""Predicted spend per customer phone over the coming weeks.

The prediction is the number of orders to expect times the value to expect of an order.

* Orders: a Poisson regression on how often the phone has ordered since the first order of all, for which share of that
  time it has been a customer, and how long ago its last order was. It is fitted on the period just before the cutoff, which plays the future of everything before it.
* Order value: the phone's own mean, drawn towards the mean of all phones as far as its orders are few and the values of
  one phone differ among themselves more than those of different phones do. Logarithms keep mistyped totals from counting much.

Only sums over all phones reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 90
FEATURES = ["pace", "age", "since_last"]
#: Fewer phones with orders before the training period than this give no regression.
FEWEST_PHONES = 50


def _days(start: Column, end: Column) -> Column:
    return (end.cast("double") - start.cast("double")) / 86400


def purchase_histories(lines: DataFrame, cutoff: Column, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per phone with a line before ``cutoff``: its orders up to then, those of the last ``horizon`` days apart, and what followed.

    ``lines`` needs order_id, mobile_number, order_date_time and total_amount. An order counts from its first line on.
    Orders are summed up first, so a phone with very many lines is spread over the tasks.
    """
    time, amount = F.col("order_date_time"), F.col("total_amount")
    past = time < cutoff
    end = cutoff + F.make_interval(days=F.lit(horizon))
    start = cutoff - F.make_interval(days=F.lit(horizon))
    by_order = lines.groupBy("mobile_number", "order_id").agg(
        F.min(F.when(past, time)).alias("placed"),
        F.sum(F.when(past, amount)).cast("double").alias("value"),
        F.sum(F.when((time >= cutoff) & (time <= end), amount)).alias("followed"),
    )
    placed, log_value = F.col("placed"), F.log("value")
    early = placed < start
    histories = by_order.groupBy("mobile_number").agg(
        F.count("placed").alias("orders"),
        F.min("placed").alias("first"),
        F.max("placed").alias("last"),
        F.count_if(early).alias("early_orders"),
        F.max(F.when(early, placed)).alias("early_last"),
        F.sum("value").alias("value"),
        F.sum(log_value).alias("log_value"),
        F.sum(log_value * log_value).alias("log_squares"),
        F.coalesce(F.sum("followed"), F.lit(0)).cast("decimal(28,4)").alias("actual_value"),
    )
    return histories.where("orders > 0")


def _features(orders: str, last: str, now: Column, opening: datetime) -> dict[str, Column]:
    observed = _days(F.lit(opening), now) + 1
    return {
        "pace": F.log(F.col(orders) / observed),
        "age": F.log((_days(F.col("first"), now) + 1) / observed),
        "since_last": F.log1p(_days(F.col(last), now)),
    }


def expected_orders(histories: DataFrame, cutoff: Column, horizon: int = HORIZON_DAYS) -> Column:
    """Orders to expect of a phone within ``horizon`` days after ``cutoff``.

    Without enough earlier orders to learn from, a phone keeps the pace it had since its first order, counted as at
    least ``horizon`` days.
    """
    start = cutoff - F.make_interval(days=F.lit(horizon))
    opening = histories.agg(F.min("first")).first()[0]
    early = histories.where("early_orders > 0").select(
        (F.col("orders") - F.col("early_orders")).cast("double").alias("label"),
        *[value.alias(name) for name, value in _features("early_orders", "early_last", start, opening).items()],
    )
    phones, later = early.agg(F.count(F.lit(1)), F.sum("label")).first()
    if phones < FEWEST_PHONES or not later:
        return F.col("orders") * horizon / F.greatest(_days(F.col("first"), cutoff), F.lit(float(horizon)))
    regression = GeneralizedLinearRegression(family="poisson", link="log", regParam=1e-4, maxIter=50)
    model = regression.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(early).select("features", "label"))
    values = _features("orders", "last", cutoff, opening)
    power = sum((float(w) * values[name] for name, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return F.exp(F.least(power, F.lit(50.0)))


def expected_order_value(histories: DataFrame) -> Column:
    """The value to expect of a phone's next order, by the variance of log values within and between phones.

    The values are scaled so that all past orders together come out at what they were worth.
    """
    n, own = F.col("orders"), F.col("log_value") / F.col("orders")
    phones, orders, squares, total, logs, log_squares, between = histories.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(n * n.cast("double")), F.sum("value"), F.sum("log_value"), F.sum("log_squares"), F.sum(n * own * own)
    ).first()
    if not orders:
        return F.lit(0.0)
    mean = logs / orders
    within = max(log_squares - between, 0.0) / max(orders - phones, 1)
    spread = between - orders * mean**2 - (phones - 1) * within
    apart = spread / max(orders - squares / orders, 1e-9) if phones > 1 else 0.0
    if apart <= 0:
        return F.lit(total / orders)
    typical = F.exp(n / (n + within / apart) * (own - mean))
    return typical * (total / histories.agg(F.sum(n * typical)).first()[0])


def lifetime_value(lines: DataFrame, cutoff: Column, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(mobile_number, predicted_value, actual_value) of every phone with an order line before ``cutoff``.

    Lines at or after the cutoff change ``actual_value`` alone, which sums the order total of each line from the cutoff to
    ``horizon`` days later. The prediction is never null or negative.
    """
    histories = purchase_histories(lines, cutoff, horizon).checkpoint()
    predicted = expected_orders(histories, cutoff, horizon) * expected_order_value(histories)
    return histories.select("mobile_number", predicted.alias("predicted_value"), "actual_value")
