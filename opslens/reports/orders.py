"""Order and spend reports. Orders are pre-aggregated per user to avoid skewed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    timestamp_millis,
    zeroifnull,
)

from opslens.formats.orders import price_amount, window_end_ms
from opslens.functions.clock import to_local
from opslens.operators.profiles import with_profile

AGE_BAND_YEARS = 10


def lookup_misses(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find users without a profile and count their orders and windows dropped by enrichment."""
    per_user = orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        count_distinct(window_end_ms(col("order_time"))).alias("window_count"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
    known_users = profiles.select(col("userid").alias("user_id")).distinct()
    return per_user.join(known_users, "user_id", "left_anti")


def spend_by_profile(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and exact spend per local day, sex and age band."""
    day = to_local(timestamp_millis("order_time")).cast("date").alias("order_day")
    priced_orders = orders.withColumn("amount", price_amount(col("price")))
    user_days = priced_orders.groupBy("user_id", day).agg(
        count("*").alias("orders"),
        F.sum("amount").alias("amount"),
        count_if(isnull("amount")).alias("unpriced"),
    )
    age_band = (col("age") - pmod("age", lit(AGE_BAND_YEARS))).alias("age_band")
    return (
        with_profile(user_days, profiles)
        .groupBy("order_day", "sex", age_band)
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("buyer_count"),
            zeroifnull(F.sum("amount")).cast("decimal(38,2)").alias("spend"),
            F.sum("unpriced").alias("unpriced_count"),
        )
    )
