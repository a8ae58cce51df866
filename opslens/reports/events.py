"""Schema drift and user activity reports on product events.

``events`` are decoded envelopes and ``visits`` are the login and logout events; see
:mod:`opslens.formats.envelopes`. A user is identified by tenant (``tid``) and ``uid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    min_by,
    sequence,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    when,
    xxhash64,
)

from opslens.formats import envelopes
from opslens.functions.clock import SECOND, elapsed, to_instant
from opslens.operators.running import running
from opslens.storage import materialize

SKETCH_BITS = 14
"""User sketches are exact up to 2**14 users, and beyond that have a standard error of 0.8%."""


def schema_drift(events: DataFrame) -> DataFrame:
    """Report frequency, time range and value count mismatches per output topic and key layout.

    ``is_main`` marks each topic's most frequent layout; ties go to the one that sorts first.
    """
    size_diff = size("values") - size("keys")
    grouped = events.filter(envelopes.has_keys_and_values()).groupBy(
        envelopes.out_topic().alias("out_topic"), "key_list"
    )
    layouts = grouped.agg(
        count("*").alias("record_count"),
        count_if(size_diff < 0).alias("short_count"),
        count_if(size_diff > 0).alias("surplus_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    layouts = materialize(layouts, "layouts")
    sort_key = struct((-col("record_count")).alias("rarity"), "key_list")
    main_layouts = layouts.groupBy("out_topic").agg(
        min_by("key_list", sort_key).alias("main")
    )
    is_main = (col("key_list") == col("main")).alias("is_main")
    return layouts.join(main_layouts, "out_topic").select(*layouts.columns, is_main)


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Return exact counts of active users, new users, logins and logouts per day and tenant."""
    user_days = visits.groupBy("tid", "uid", _visit_day()).agg(
        count_if(_is_login()).alias("logins"), count_if(~_is_login()).alias("logouts")
    )
    # Each window partition has one row per day, so high-volume users cannot skew it.
    first_day = F.min("visit_day").over(Window.partitionBy("tid", "uid"))
    return (
        user_days.withColumn("is_new", col("visit_day") == first_day)
        .groupBy("visit_day", "tid")
        .agg(
            count("*").alias("active_users"),
            count_if("is_new").alias("new_users"),
            F.sum("logins").alias("login_count"),
            F.sum("logouts").alias("logout_count"),
        )
    )


def estimated_active_users(visits: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily visits and estimate distinct users per day and over a trailing window.

    Each day is sketched once, and only the sketches are merged across ``window_days`` days. Merged
    theta sketches depend only on the set of users, not on visit order or duplicates.
    """
    per_day = visits.groupBy(_visit_day()).agg(
        count("*").alias("visits"),
        theta_sketch_agg(xxhash64("tid", "uid"), SKETCH_BITS).alias("users"),
    )
    exploded = per_day.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_current_day = col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))

    windows = exploded.groupBy(
        date_add("visit_day", col("age")).alias("visit_day")
    ).agg(
        F.sum(when(is_current_day, col("visits"))).alias("visit_count"),
        estimate_distinct(when(is_current_day, col("users"))).alias("daily_users"),
        estimate_distinct(col("users")).alias("weekly_users"),
    )
    return windows.filter("visit_count IS NOT NULL")


def login_sessions(visits: DataFrame) -> DataFrame:
    """Return each login, with a logout time and duration if the user's next visit is a logout.

    Visits are deduplicated, and logins sort before logouts within the same second.
    """
    deduped = visits.select(
        "tid", "uid", "visit_time", (~_is_login()).alias("is_logout")
    ).distinct()
    sort_key = 2 * unix_seconds(to_instant(col("visit_time"))) + col("is_logout").cast(
        "int"
    )
    reverse_keyed = materialize(deduped, "visits").withColumns(
        {"countdown": -sort_key, "next": struct("visit_time", "is_logout")}
    )
    # In descending time order, the running minimum of the preceding rows is the user's next visit.
    paired = running(
        reverse_keyed,
        ["tid", "uid"],
        ["countdown"],
        folds={"next": F.min},
        strictly_before=True,
    )
    logout_time = when(col("next.is_logout"), col("next.visit_time"))
    return paired.filter(~col("is_logout")).select(
        "tid",
        "uid",
        col("visit_time").alias("login_time"),
        logout_time.alias("logout_time"),
        elapsed(col("visit_time"), logout_time, SECOND).alias("duration_s"),
    )


def _visit_day() -> Column:
    return col("visit_time").cast("date").alias("visit_day")


def _is_login() -> Column:
    return col("visit_url") == envelopes.LOGIN_URL
