"""Per-patient reading profiles: volume, recency, lateness and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.means import round_half_away, rounded_mean
from cohortflow.functions.time import micros
from cohortflow.plans.cohorts import duck_mean
from cohortflow.sources.tables import MEASURE_FIELDS, read_table


def readings_per_patient(vitals: DataFrame) -> DataFrame:
    """Readings, distinct ids, first and last recording and active days per key.

    The distinct counts are planned as a partial aggregation on (key, id) and
    (key, day) before the shuffle, so a hot patient sends one row per distinct
    id and day per map task rather than all its readings.
    """
    return vitals.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        F.count_distinct(F.to_date("recorded_at")).alias("active_days"),
    )


def top_patients_by_readings(vitals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patient keys with most readings, ties by key in code-point order.

    Counting is a partial aggregation; the top-k is a distributed
    take-ordered (each task keeps its best ``k``), so only ``k`` rows per task
    reach the final merge. The rank window then runs over at most ``k`` rows.
    """
    counts = vitals.groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), F.asc("patient_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("patient_id")))
    return top.select(rank.cast("int").alias("rank"), "patient_id", "readings")


def latest_vitals_per_patient(vitals: DataFrame) -> DataFrame:
    """Each patient key's reading with the greatest ``recorded_at``, then ``id``.

    ``max_by`` over a struct ordered by (recorded_at, id) is an ordinary
    aggregate with a map-side partial step, so the choice costs no window
    and no hot partition. Exact repeated rows are identical, so whichever copy
    wins gives the same row.
    """
    cols = [
        "id",
        "recorded_at",
        "temperature",
        "pulse_rate",
        "blood_pressure_systolic",
        "blood_pressure_diastolic",
        "oxygen_saturation",
    ]
    order = F.struct("recorded_at", "id")
    latest = vitals.groupBy("patient_id").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return latest.select("patient_id", *[F.col("r")[c].alias(c) for c in cols])


def late_readings(vitals: DataFrame, threshold_hours: float = 24) -> DataFrame:
    """Readings that arrived more than ``threshold_hours`` after being recorded."""
    lag_us = micros(F.col("created_at")) - micros(F.col("recorded_at"))
    late = vitals.where(
        F.col("created_at").isNotNull() & (lag_us > F.lit(int(threshold_hours * 3_600_000_000)))
    )
    return late.select(
        "id",
        "patient_id",
        "recorded_at",
        "created_at",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    ).dropDuplicates()


def readings_per_patient_job(spark: SparkSession, source: str) -> DataFrame:
    return readings_per_patient(read_table(spark, source, "vitals"))


def top_patients_by_readings_job(spark: SparkSession, source: str) -> DataFrame:
    return top_patients_by_readings(read_table(spark, source, "vitals"))


def latest_vitals_per_patient_job(spark: SparkSession, source: str) -> DataFrame:
    return latest_vitals_per_patient(read_table(spark, source, "vitals"))


def late_readings_job(spark: SparkSession, source: str) -> DataFrame:
    return late_readings(read_table(spark, source, "vitals"))


# DuckDB statements stating what the profiles return, over view ``vitals``.
READINGS_PER_PATIENT_SQL = """
SELECT patient_id, count(*)::BIGINT AS readings, count(DISTINCT id)::BIGINT AS distinct_ids,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
       count(DISTINCT recorded_at::DATE)::BIGINT AS active_days
FROM vitals GROUP BY patient_id
"""

TOP_PATIENTS_BY_READINGS_SQL = """
SELECT (row_number() OVER (ORDER BY readings DESC, patient_id))::INT AS rank, patient_id, readings
FROM (SELECT patient_id, count(*)::BIGINT AS readings FROM vitals GROUP BY patient_id)
ORDER BY rank LIMIT 100
"""

LATEST_VITALS_PER_PATIENT_SQL = """
SELECT DISTINCT ON (patient_id) patient_id, id, recorded_at, temperature, pulse_rate,
       blood_pressure_systolic, blood_pressure_diastolic, oxygen_saturation
FROM vitals ORDER BY patient_id, recorded_at DESC, id DESC
"""

LATE_READINGS_SQL = """
SELECT DISTINCT id, patient_id, recorded_at, created_at,
       floor(epoch_us(created_at - recorded_at) / 1000000)::BIGINT AS lag_seconds
FROM vitals
WHERE created_at IS NOT NULL AND epoch_us(created_at - recorded_at) > 86400000000::BIGINT
"""


def pulse_trend_per_patient(vitals: DataFrame) -> DataFrame:
    """Mean pulse per patient key and month, with its change from the previous month.

    Readings are first reduced to one row per (patient, month), so a patient
    with many readings is one row per month; the lag then runs per patient
    over at most one row per month. Means and changes are exact tenths
    (rounded half away from zero); a month without a pulse, or the first
    month, has no change.
    """
    month = F.date_format("recorded_at", "yyyy-MM")
    per_month = vitals.groupBy("patient_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("pulse_rate").alias("_n"),
        F.sum("pulse_rate").alias("_s"),
    )
    tenths = F.when(F.col("_n") > 0, round_half_away(F.col("_s") * 10, F.col("_n")))
    per_month = per_month.withColumn("_t", tenths)
    previous = F.lag("_t").over(Window.partitionBy("patient_id").orderBy("month"))
    return per_month.select(
        "patient_id",
        "month",
        "readings",
        (F.col("_t").cast("double") / 10).alias("avg_pulse_rate"),
        ((F.col("_t") - previous).cast("double") / 10).alias("pulse_change"),
    )


def pulse_trend_per_patient_job(spark: SparkSession, source: str) -> DataFrame:
    return pulse_trend_per_patient(read_table(spark, source, "vitals"))


# DuckDB statement of the monthly pulse trend, over view ``vitals``.
PULSE_TREND_PER_PATIENT_SQL = """
WITH m AS (
  SELECT patient_id, strftime(recorded_at, '%Y-%m') AS month, count(*)::BIGINT AS readings,
         count(pulse_rate) AS n, sum(pulse_rate)::HUGEINT AS s
  FROM vitals GROUP BY ALL
), t AS (
  SELECT *, CASE WHEN n = 0 THEN NULL
                 WHEN s >= 0 THEN (20 * s + n) // (2 * n)
                 ELSE -((20 * (-s) + n) // (2 * n)) END AS tenths
  FROM m
)
SELECT patient_id, month, readings, tenths::DOUBLE / 10 AS avg_pulse_rate,
       (tenths - lag(tenths) OVER (PARTITION BY patient_id ORDER BY month))::DOUBLE / 10 AS pulse_change
FROM t
"""


# The lowest and the highest monthly mean that raises no alert.
ALERT_THRESHOLDS = {
    "temperature": (36.0, 38.5),
    "pulse_rate": (60.0, 100.0),
    "respiratory_rate": (12.0, 20.0),
    "blood_pressure_systolic": (100.0, 140.0),
    "blood_pressure_diastolic": (60.0, 90.0),
    "oxygen_saturation": (95.0, 100.0),
    "height": (150.0, 190.0),
    "weight": (50.0, 100.0),
    "bmi": (18.5, 35.0),
    "pain_scale": (0.0, 10.0),
}
_SCALES = {name: getattr(kind, "scale", 0) for name, kind in MEASURE_FIELDS}


def vitals_trend_alerts(
    vitals: DataFrame, thresholds: dict[str, tuple[float, float]] = ALERT_THRESHOLDS
) -> DataFrame:
    """Monthly means per patient key and measure that have just moved past a threshold.

    Each mean is held against the one of the patient's latest earlier month with
    values; a first month, or a further one past the same threshold, raises no
    alert. Readings are reduced to one row per patient and month first.
    """
    per_month = vitals.groupBy("patient_id", F.date_format("recorded_at", "yyyy-MM").alias("month")).agg(
        *[F.sum(m).alias(f"_s_{m}") for m in thresholds], *[F.count(m).alias(f"_n_{m}") for m in thresholds]
    )
    means = [
        F.struct(
            F.lit(m).alias("measure"),
            F.lit(low).alias("low"),
            F.lit(high).alias("high"),
            rounded_mean(F.col(f"_s_{m}"), F.col(f"_n_{m}"), _SCALES[m]).alias("mean"),
        )
        for m, (low, high) in thresholds.items()
    ]
    rows = per_month.select("patient_id", "month", F.inline(F.array(*means))).where("mean IS NOT NULL")
    earlier = Window.partitionBy("patient_id", "measure").orderBy("month")
    rows = rows.withColumns(
        {"previous_month": F.lag("month").over(earlier), "previous_mean": F.lag("mean").over(earlier)}
    )
    direction = F.when(F.expr("mean > high AND previous_mean <= high"), "above").when(
        F.expr("mean < low AND previous_mean >= low"), "below"
    )
    return rows.withColumn("direction", direction).where("direction IS NOT NULL").select(
        "patient_id", "month", "measure", "direction", "mean", "previous_month", "previous_mean"
    )


def vitals_trend_alerts_job(spark: SparkSession, source: str) -> DataFrame:
    return vitals_trend_alerts(read_table(spark, source, "vitals"))


# DuckDB statement of the alerts, over view ``vitals``.
_MONTHLY_MEANS_SQL = " UNION ALL ".join(
    f"SELECT patient_id, strftime(recorded_at, '%Y-%m') AS month, '{m}' AS measure, {low} AS low, {high} AS high, "
    f"{duck_mean(m, _SCALES[m])} AS mean FROM vitals GROUP BY 1, 2 HAVING count({m}) > 0"
    for m, (low, high) in ALERT_THRESHOLDS.items()
)
VITALS_TREND_ALERTS_SQL = f"""
WITH t AS (
  SELECT *, lag(month) OVER w AS previous_month, lag(mean) OVER w AS previous_mean
  FROM ({_MONTHLY_MEANS_SQL}) WINDOW w AS (PARTITION BY patient_id, measure ORDER BY month)
)
SELECT patient_id, month, measure, CASE WHEN mean > high THEN 'above' ELSE 'below' END AS direction,
       mean, previous_month, previous_mean
FROM t WHERE (mean > high AND previous_mean <= high) OR (mean < low AND previous_mean >= low)
"""
