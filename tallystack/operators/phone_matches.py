"""Customer phones that an order phone without a customer was probably meant to be.

Two phones match when they are equal after removing a trunk or country prefix, or differ in one digit that was changed, left out
or added. Both sides list, for each phone, the texts that such a slip would leave, so that matches meet in one equi-join: no two
phones are compared unless they already match. A text is shared by a few phones only, whatever the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_prefix(phone: Column) -> Column:
    """A phone of eleven digits without its leading 0, one of twelve without its leading 91, any other as it is."""
    trunk = (F.length(phone) == 11) & phone.startswith("0")
    country = (F.length(phone) == 12) & phone.startswith("91")
    return F.when(trunk, F.substring(phone, 2, 10)).when(country, F.substring(phone, 3, 10)).otherwise(phone)


def _traces(form: str, whole: str, shortened: str) -> Column:
    """The phone itself, with each digit masked, marked ``whole``, and without each digit, marked ``shortened``.

    Leaving out either of two equal neighbours gives the same text, which is listed once.
    """
    places = F.sequence(F.lit(1), F.length(form))
    digit = lambda i: F.substr(form, i, F.lit(1))
    before = lambda i: F.substr(form, F.lit(1), i - 1)
    after = lambda i: F.substr(form, i + 1)
    masked = F.transform(places, lambda i: F.concat(before(i), F.lit("*"), after(i)))
    telling = F.filter(places, lambda i: digit(i) != digit(i + 1))
    shorter = F.transform(telling, lambda i: F.concat(F.lit(shortened), before(i), after(i)))
    return F.concat(F.array(F.concat(F.lit("="), form), F.concat(F.lit(whole), form)), masked, shorter)


def unmatched_phone_matches(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_phone, customer_phone, digit_errors, line_count, amount) for each likely pair of phones.

    ``lines`` are cleaned order lines and ``customers`` cleaned customers. Order phones that a customer holds exactly and
    empty phones are left out. ``digit_errors`` is 0 for phones that differ in their prefix alone, else 1. ``line_count`` and
    ``amount`` describe all lines of the order phone and recur on each of its pairs.
    """
    held = customers.where("mobile_number != ''").select(F.col("mobile_number").alias("customer_phone")).distinct()
    spent = lines.where("mobile_number != ''").groupBy(F.col("mobile_number").alias("order_phone")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").cast("decimal(28,4)").alias("amount")
    )
    # An anti join would be moved below the sums, and then gather all lines of a busy phone in one task.
    lost = spent.join(held, F.col("order_phone") == F.col("customer_phone"), "left").where("customer_phone is null").drop("customer_phone")
    lost = lost.withColumn("order_form", without_prefix(F.col("order_phone")))
    held = held.withColumn("customer_form", without_prefix(F.col("customer_phone")))
    orders = lost.select("*", F.explode(_traces("order_form", "+", "-")).alias("trace"))
    known = held.select("*", F.explode(_traces("customer_form", "-", "+")).alias("trace"))
    # Equal phones share every masked text too; they count once, by the whole one.
    once = F.col("trace").startswith("=") | (F.col("order_form") != F.col("customer_form"))
    errors = F.when(F.col("order_form") == F.col("customer_form"), 0).otherwise(1)
    return orders.join(known, "trace").where(once).select("order_phone", "customer_phone", errors.alias("digit_errors"), "line_count", "amount")
