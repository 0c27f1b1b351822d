"""Next week's orders per tenant, platform and weekday.

The whole history before the reference date gives one count for each calendar
day since the group's first order, zero on days without orders. The forecast for
a weekday is the weighted mean of its counts, where a week weighs ``decay`` times
the week after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.views import DAY_NAMES


def weekly_order_forecast(orders: DataFrame, as_of: str, decay: float = 0.7) -> DataFrame:
    end = F.lit(dt.date.fromisoformat(as_of[:10]))
    back = F.datediff(end, F.col("day")) - 1  # days before the last one of the history
    daily = orders.filter(F.col("order_date") < end.cast("timestamp")).groupBy(
        "user_id", "platform", F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per = daily.groupBy("user_id", "platform", F.pmod(back, F.lit(7)).alias("_back")).agg(
        F.sum(F.col("n") * F.pow(F.lit(decay), F.floor(back / 7))).alias("_orders"),
        F.count(F.lit(1)).alias("days_with_orders"), F.max(back).alias("_first"),
        (F.dayofweek(F.max("day")) - 1).alias("day_of_week"))
    # At most seven rows for each group know its first day.
    first = F.max("_first").over(Window.partitionBy("user_id", "platform"))
    weeks = (F.floor((first - F.col("_back")) / 7) + 1).cast("int")
    per = per.withColumn("weeks_of_history", weeks)
    weight = (1 - F.pow(F.lit(decay), F.col("weeks_of_history"))) / (1 - decay)
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return per.select(
        "user_id", "platform", "day_of_week", F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        F.round(F.col("_orders") / weight, 3).alias("forecast_orders"),
        F.col("days_with_orders").cast("bigint"), "weeks_of_history")
