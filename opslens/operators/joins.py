"""Joins that tolerate key skew on the large side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from opslens.operators.running import running
from opslens.storage import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 64


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    *,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner or left join without shuffling all facts for one key to a single task.

    The size of the lookup table is estimated first. A small table is broadcast, so the facts are
    not shuffled. Otherwise it is replicated per salt, and the facts are salted by ``spread_by``.
    """
    return prepare_lookup_join(lookup, join_key, broadcast_bytes)(facts, how, spread_by)


def prepare_lookup_join(
    lookup: DataFrame, join_key: str, broadcast_bytes: int = BROADCAST_BYTES
) -> Callable[[DataFrame, str, str], DataFrame]:
    """Size ``lookup`` once and return a :func:`lookup_join` taking ``facts, how, spread_by``."""
    lookup_bytes = (
        lookup.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )

    def join(facts: DataFrame, how: str, spread_by: str) -> DataFrame:
        if lookup_bytes <= broadcast_bytes:
            return facts.join(broadcast(lookup), join_key, how)
        salted = facts.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
        replicas = lookup.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
        return salted.join(replicas, [join_key, "_salt"], how).drop("_salt")

    return join


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on all columns of ``keys``, using null-safe equality.

    If Spark estimates that ``keys`` is small, it is broadcast and ``df`` is not shuffled.
    """
    distinct_keys = keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(distinct_keys, join_conditions, "left_semi")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's timestamp.

    Both sides must have the ``join_key``, ``time_col`` and ``tiebreak_col`` columns. A version with
    a null timestamp is valid from the start. Facts with no matching version are dropped.

    Both sides are unioned into one timeline and the latest version is forward-filled, which
    avoids pairing each fact with every version of its key.
    """
    attributes = [
        name
        for name in versions.columns
        if name not in (join_key, time_col, tiebreak_col)
    ]
    version = struct(time_col, tiebreak_col, *attributes).alias("_version")
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        versions.select(
            join_key, time_col, tiebreak_col, lit(False).alias("_is_fact"), version
        ),
        allowMissingColumns=True,
    )
    forward_filled = running(
        materialize(timeline, "timeline"),
        [join_key],
        [time_col, "_is_fact", tiebreak_col],
        {"_version": F.max},
    )
    matched = forward_filled.filter(col("_is_fact") & col("_version").isNotNull())
    return matched.select(*facts.columns, *(f"_version.{name}" for name in attributes))
