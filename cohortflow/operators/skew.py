"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task, so a key holding a third
of the readings makes one task do a third of the work. Here the hot keys are
found first, in one frequent-items pass over the key column that keeps at
most ``1 / share`` candidates, so the list taken to the Spark driver is
bounded. Rows of hot keys on the large side are spread
over ``salts`` buckets by a hash of the row; the matching rows of the small
side are repeated once per bucket. Every large-side row still meets each of
its partners exactly once, so the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.001) -> list:
    """Keys that may hold more than ``share`` of the rows of ``df``.

    Spark's frequent-items pass finds, in one scan of the key column, every
    key above the share plus possibly a few others; it keeps at most
    ``1 / share`` candidates. An extra key only gets salted needlessly, which
    costs a little duplication of its few register rows.
    """
    found = df.select(key).stat.freqItems([key], share).first()
    return [k for k in (found[0] if found else []) if k is not None]


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    *,
    share: float = 0.001,
    salts: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` split over salts.

    ``how`` is one where each ``large`` row keeps its own matches: inner,
    left, left_semi or left_anti. Without hot keys this is the plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(large, key, share) if hot is None else hot
    if not hot:
        return large.join(small, key, how)
    salts = salts or large.sparkSession.sparkContext.defaultParallelism
    # bounded by 1 / share keys, so it can be broadcast
    hot_df = F.broadcast(
        large.sparkSession.createDataFrame([(k,) for k in hot], large.select(key).schema)
        .withColumn("_hot", F.lit(True))
    )
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    large_s = large.join(hot_df, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    small_s = small.join(hot_df, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return large_s.join(small_s, [key, "_salt"], how).drop("_salt")
