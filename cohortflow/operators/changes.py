"""Change feeds: merging inserts, updates and deletes into stored tables.

A change row carries ``op`` (``I``, ``U`` or ``D``), the commit time
``changed_at`` and an arrival sequence ``change_seq``; per key the change with
the greatest ``(changed_at, change_seq)`` decides, whatever the arrival order.
That choice is a ``max_by`` aggregate, which Spark combines map-side before
the shuffle, so a key with many changes never becomes a hot partition and no
window has to hold a key's history. A merge unions the stored rows with the
changes and groups them on the key once: the winning change, if any, and the
stored row come out of the same aggregation, with no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.time import ntz
from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.partitioned import PartitionedTable
from cohortflow.sources.tables import MEASURES, PATIENT_COLUMNS, SCHEMAS, VITAL_COLUMNS, read_table

CHANGE_ORDER = ("changed_at", "change_seq")
READING_VALUES = ("patient_id", "recorded_at", *MEASURES)


def latest_per_key(
    changes: DataFrame,
    columns: Sequence[str],
    key: str = "id",
    order: Sequence[str] = CHANGE_ORDER,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The winning change per key: ``key`` (plus ``keys``) and the chosen columns.

    The returned columns are ``op``, the ``order`` columns and ``columns``.
    """
    picked = [c for c in dict.fromkeys(["op", *order, *columns]) if c != key and c not in keys]
    win = F.max_by(F.struct(*picked), F.struct(*order)).alias("_w")
    grouped = changes.groupBy(key, *keys).agg(win)
    return grouped.select(key, *keys, *[F.col("_w")[c].alias(c) for c in picked])


def stored_rows(table: DataFrame, key: str = "id") -> DataFrame:
    """One row per key of a stored table whose rows equal in the key are copies."""
    return table.dropDuplicates([key])


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    key: str = "id",
    order: Sequence[str] = CHANGE_ORDER,
    *,
    from_change: Sequence[str] | None = None,
    overrides: dict[str, Column] | None = None,
    deletes: bool = True,
) -> DataFrame:
    """Merge changes into stored rows; returns ``columns`` per key.

    Stored rows and changes are unioned and grouped by the key once: the
    change with the greatest ``order`` wins (a stored row never beats a
    change), so the merge costs one shuffle of both inputs and no join.
    ``from_change`` lists the columns an ``I``/``U`` change sets (default: all
    but the key); the others keep their stored value. ``overrides`` are
    expressions over the struct columns ``s`` (the stored row) and ``c`` (the
    winning change). A ``D`` removes the key when ``deletes``. Stored rows
    equal in the key must be copies. Where ``columns`` hold the ``order``
    columns, a stored row knows its last change, and an older one has no effect.
    """
    from_change = list(from_change if from_change is not None else [c for c in columns if c != key])
    overrides = overrides or {}
    payload = [c for c in columns if c != key]
    picked = list(dict.fromkeys(["op", *order, *from_change]))
    s_type = stored.select(F.struct(*payload).alias("s")).schema["s"].dataType
    c_type = changes.select(F.struct(*picked).alias("c")).schema["c"].dataType
    order_types = {o: changes.schema[o].dataType for o in order}
    s_rows = stored.select(
        F.col(key),
        *[F.lit(None).cast(order_types[o]).alias(f"_o_{o}") for o in order],
        F.struct(*payload).alias("_s"),
        F.lit(None).cast(c_type).alias("_c"),
    )
    c_rows = changes.select(
        F.col(key),
        *[F.col(o).alias(f"_o_{o}") for o in order],
        F.lit(None).cast(s_type).alias("_s"),
        F.struct(*picked).alias("_c"),
    )
    merged = s_rows.unionByName(c_rows).groupBy(key).agg(
        F.max_by("_c", F.struct(*[f"_o_{o}" for o in order])).alias("c"),
        F.max("_s").alias("s"),
    )
    has_change = F.col("c").isNotNull()
    if set(order) <= set(columns):
        last, new = (F.struct(*[F.col(f"{side}.{o}") for o in order]) for side in "sc")
        has_change &= F.col(f"s.{order[0]}").isNull() | (new > last)
    out = []
    for col in columns:
        if col == key:
            expr = F.col(key)
        elif col in overrides:
            expr = F.when(has_change, overrides[col]).otherwise(F.col(f"s.{col}"))
        elif col in from_change:
            expr = F.when(has_change, F.col(f"c.{col}")).otherwise(F.col(f"s.{col}"))
        else:
            expr = F.col(f"s.{col}")
        out.append(expr.alias(col))
    keep = ~has_change | (F.col("c.op") != F.lit("D")) if deletes else F.lit(True)
    return merged.where(keep).select(*out)


# Register -----------------------------------------------------------------------


def merge_patient_changes(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """The register after applying every change; the latest change per id wins."""
    return apply_changes(patients, changes, PATIENT_COLUMNS)


def patients_as_of(patients: DataFrame, changes: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The register as it stood at ``at``: changes committed later are ignored."""
    return merge_patient_changes(patients, changes.where(F.col("changed_at") <= ntz(at)))


def incremental_patient_rows(changes: DataFrame, mark: dt.datetime | str) -> DataFrame:
    """Changed register rows a cursor on ``modified_at`` picks up from ``mark``.

    NULL cursors are always included (they cannot be placed before the mark);
    deletes leave no row behind, so a cursor never sees them.
    """
    return changes.where(
        F.col("op").isin("I", "U")
        & (F.col("modified_at").isNull() | (F.col("modified_at") >= ntz(mark)))
    )


def incremental_patient_load(
    patients: DataFrame, changes: DataFrame, mark: dt.datetime | str
) -> tuple[DataFrame, DataFrame]:
    """The merged copy and the incoming rows (whose max cursor is the next mark)."""
    incoming = incremental_patient_rows(changes, mark)
    merged = apply_changes(patients, incoming, PATIENT_COLUMNS, deletes=False)
    return merged, incoming


def update_patients_with_audit(
    patients: DataFrame, changes: DataFrame, run_time: dt.datetime | str
) -> DataFrame:
    """Apply the latest update per existing id and stamp ``modified_at``.

    Every updated row gets ``modified_at = run_time``, whether or not any
    value changed and whatever ``modified_at`` the update carried; ``id`` and
    ``created_at`` keep their stored values. Updates of unknown ids are ignored.
    """
    known = patients.select("id").distinct()
    updates = changes.where(F.col("op") == "U").join(known, "id", "left_semi")
    values = [c for c in PATIENT_COLUMNS if c not in ("id", "created_at", "modified_at")]
    return apply_changes(
        patients,
        updates,
        PATIENT_COLUMNS,
        from_change=values,
        overrides={"modified_at": ntz(run_time)},
        deletes=False,
    )


def update_register(register: PartitionedTable, changes: DataFrame, run_time: dt.datetime | str) -> None:
    """``update_patients_with_audit`` on a stored register; parts without an updated id stay untouched."""
    updates = changes.where(F.col("op") == "U")
    register.merge(updates, lambda stored, new: update_patients_with_audit(stored, new, run_time))


def patient_versions(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every registration with its validity interval.

    Version 1 is the stored row (valid from the beginning, NULL); each insert
    or update adds a version valid from its ``changed_at``; a version ends at
    the next change of its id, a delete included. The window runs per id, so
    its size is the number of changes of one registration.
    """
    stored = stored_rows(patients).select(
        F.lit("S").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_seq"),
        *PATIENT_COLUMNS,
    )
    events = stored.unionByName(changes.select("op", "changed_at", "change_seq", *PATIENT_COLUMNS))
    order = [F.col("changed_at").asc_nulls_first(), F.col("change_seq").asc_nulls_first()]
    per_id = Window.partitionBy("id").orderBy(*order)
    events = events.withColumn("valid_to", F.lead("changed_at").over(per_id))
    versions = events.where(F.col("op").isin("S", "I", "U"))
    versions = versions.withColumn("version", F.row_number().over(per_id).cast("int"))
    return versions.select(
        "id",
        "version",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[c for c in PATIENT_COLUMNS if c != "id"],
    )


def change_feed_conflicts(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that contradict the state of their id just before them."""
    known = patients.select("id").distinct().withColumn("_stored", F.lit(True))
    per_id = Window.partitionBy("id").orderBy(*CHANGE_ORDER)
    prior = changes.select("change_seq", "id", "op", "changed_at").withColumn(
        "_prev", F.lag("op").over(per_id)
    )
    prior = prior.join(known, "id", "left")
    exists = F.when(F.col("_prev").isNull(), F.coalesce(F.col("_stored"), F.lit(False))).otherwise(
        F.col("_prev").isin("I", "U")
    )
    conflict = (
        F.when((F.col("op") == "I") & exists, F.lit("insert_existing"))
        .when((F.col("op") == "U") & ~exists, F.lit("update_missing"))
        .when((F.col("op") == "D") & ~exists, F.lit("delete_missing"))
    )
    return prior.select("change_seq", "id", "op", conflict.alias("conflict")).where(
        F.col("conflict").isNotNull()
    )


# Readings -----------------------------------------------------------------------


def merge_vital_changes(vitals: DataFrame, changes: DataFrame, *, deletes: bool = True) -> DataFrame:
    """Readings after corrections: the latest change per reading id wins.

    An insert or update sets the patient key, the time and the ten measures
    (NULLs included), keeps the stored ``created_at`` (NULL for a new id) and
    sets ``modified_at`` to its ``changed_at``; a delete removes the reading.
    """
    return apply_changes(
        vitals,
        changes,
        VITAL_COLUMNS,
        from_change=READING_VALUES,
        overrides={"modified_at": F.col("c.changed_at")},
        deletes=deletes,
    )


def incremental_vital_rows(changes: DataFrame, mark: dt.datetime | str) -> DataFrame:
    return changes.where(F.col("op").isin("I", "U") & (F.col("changed_at") >= ntz(mark)))


# Stored tables ------------------------------------------------------------------

LAST_CHANGE_FIELDS = (
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("change_seq", T.LongType()),
)
LAST_CHANGE = tuple(f.name for f in LAST_CHANGE_FIELDS)


class ChangedTable:
    """A dataset table that change feeds are merged into, load after load.

    Every stored row keeps the operation and the order of its last change, and a
    deleted row stays as a mark. So changes may come late, repeatedly or in any
    order: the newest one per id decides, and applying a batch again changes nothing.
    """

    def __init__(self, dataset: Dataset, name: str):
        """``name`` is ``patients`` or ``vitals``."""
        self.name = name
        self.columns = PATIENT_COLUMNS if name == "patients" else VITAL_COLUMNS
        self.stored = PartitionedTable(dataset, f"{name}_with_changes", T.StructType([*SCHEMAS[name], *LAST_CHANGE_FIELDS]))

    def exists(self) -> bool:
        return self.stored.exists()

    def start(self, rows: DataFrame, changes: DataFrame | None = None) -> None:
        """Store a first copy, with ``changes`` applied."""
        first = stored_rows(rows).select(
            *self.columns,
            F.lit("I").alias("op"),
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("long").alias("change_seq"),
        )
        self.stored.start(first if changes is None else self._merged(first, changes))

    def apply(self, changes: DataFrame) -> None:
        """Merge ``changes`` into the stored rows; only the parts that hold changed ids are rewritten."""
        self.stored.merge(changes, self._merged)

    def read(self) -> DataFrame:
        return self.stored.read().where("op <> 'D'").select(*self.columns)

    def _merged(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        columns = (*self.columns, *LAST_CHANGE)
        if self.name == "patients":
            return apply_changes(stored, changes, columns, deletes=False)
        return apply_changes(
            stored,
            changes,
            columns,
            from_change=(*READING_VALUES, *LAST_CHANGE),
            overrides={"modified_at": F.col("c.changed_at")},
            deletes=False,
        )


# Batch replay ---------------------------------------------------------------------

#: Batches that are applied and saved together.
BATCHES_AT_ONCE = 50


def groups_of_batches(due: DataFrame) -> list[tuple[int, int]]:
    """First and last ``batch_id`` of each group of batches to apply together, in ascending order."""
    ids = [r[0] for r in due.select("batch_id").distinct().orderBy("batch_id").collect()]  # one for each day
    return [(ids[i], ids[min(i + BATCHES_AT_ONCE, len(ids)) - 1]) for i in range(0, len(ids), BATCHES_AT_ONCE)]


def replay_change_batches(dataset: Dataset, patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Catch the register up batch by batch, resuming after a stop.

    The dataset keeps the starting register (``register_base``) and a log of
    applied batches (``register_batches``, the winning change per id within
    each batch, with its ``batch_id``). The state after batch ``b`` is the base
    overridden by the log up to ``b``, later batches winning whatever their
    commit times. A run takes up the batches missing from the log in ascending
    order and saves them in groups of ``BATCHES_AT_ONCE``, so a run after a stop
    continues behind the last group saved.
    """
    if not dataset.exists("register_base"):
        dataset.write("register_base", stored_rows(patients))
    due = changes.select("batch_id").distinct()
    if dataset.exists("register_batches"):
        due = due.join(dataset.read("register_batches").select("batch_id").distinct(), "batch_id", "left_anti")
    for first, last in groups_of_batches(due):
        group = changes.where(F.col("batch_id").between(first, last)).join(due, "batch_id", "left_semi")
        dataset.append("register_batches", latest_per_key(group, PATIENT_COLUMNS, keys=["batch_id"]))
    if not dataset.exists("register_batches"):
        dataset.write("register", dataset.read("register_base"))
        return dataset.read("register")
    log = dataset.read("register_batches")
    state = apply_changes(
        dataset.read("register_base"), log, PATIENT_COLUMNS, order=("batch_id", *CHANGE_ORDER)
    )
    dataset.write("register", state)
    return dataset.read("register")


# Jobs -------------------------------------------------------------------------------

DEFAULT_MARK = dt.datetime(2024, 9, 1)
DEFAULT_RUN_TIME = dt.datetime(2025, 3, 1)

MARK_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("mark", T.TimestampNTZType())]
)


def _patients(spark, source):
    return read_table(spark, source, "patients"), read_table(spark, source, "patient_changes")


def _vitals(spark, source):
    return read_table(spark, source, "vitals"), read_table(spark, source, "vital_changes")


def merge_patient_changes_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "merge_patient_changes"))
    dataset.write("patients", merge_patient_changes(*_patients(spark, source)))
    return dataset.read("patients")


def merge_vital_changes_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "merge_vital_changes"))
    dataset.write("vitals", merge_vital_changes(*_vitals(spark, source)))
    return dataset.read("vitals")


def patients_as_of_job(spark: SparkSession, source: str) -> DataFrame:
    return patients_as_of(*_patients(spark, source), DEFAULT_MARK)


def patient_versions_job(spark: SparkSession, source: str) -> DataFrame:
    return patient_versions(*_patients(spark, source))


def change_feed_conflicts_job(spark: SparkSession, source: str) -> DataFrame:
    return change_feed_conflicts(*_patients(spark, source))


def replay_change_batches_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "replay_change_batches"))
    return replay_change_batches(dataset, *_patients(spark, source))


def update_patients_with_audit_job(spark: SparkSession, source: str) -> DataFrame:
    patients, changes = _patients(spark, source)
    dataset = Dataset(spark, new_run_root(spark, "update_patients_with_audit"))
    register = PartitionedTable(dataset, "register", SCHEMAS["patients"])
    register.start(stored_rows(patients))
    update_register(register, changes, DEFAULT_RUN_TIME)
    return register.read()


def load_mark(dataset: Dataset, table: str) -> dt.datetime:
    """Where the next incremental load of ``table`` starts."""
    if dataset.exists("load_marks"):
        marks = dataset.read("load_marks", MARK_SCHEMA).where(F.col("table_name") == table)
        # as text: a Python datetime would pass through the machine's time zone
        last = marks.agg(F.max("mark").cast("string")).first()[0]
        if last is not None:
            return dt.datetime.fromisoformat(last)
    return DEFAULT_MARK


def load_since_mark(dataset: Dataset, table: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge what changed since the stored mark into the copy of ``table`` and move the mark.

    ``rows`` are the first copy, used while the dataset has none. After that, a
    load rewrites only the parts of the copy that hold changed ids. Copy and mark
    become visible together, so a run that fails starts from the same mark again.
    """
    mark = load_mark(dataset, table)
    copy = PartitionedTable(dataset, f"{table}_copy", SCHEMAS[table])
    if table == "patients":
        incoming, cursor = incremental_patient_rows(changes, mark), F.max("modified_at")
        merged = partial(apply_changes, columns=PATIENT_COLUMNS, deletes=False)
    else:
        incoming, cursor = incremental_vital_rows(changes, mark), F.max("changed_at")
        merged = partial(merge_vital_changes, deletes=False)
    with dataset.together():
        if copy.exists():
            copy.merge(incoming, merged)
        else:
            copy.start(merged(rows, incoming))
        next_mark = incoming.agg(F.coalesce(cursor, ntz(mark)).alias("mark"))
        dataset.append("load_marks", next_mark.select(F.lit(table).alias("table_name"), "mark"))
    return copy.read()


def incremental_patient_load_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "incremental_patient_load"))
    return load_since_mark(dataset, "patients", *_patients(spark, source))


def incremental_vitals_load_job(spark: SparkSession, source: str) -> DataFrame:
    dataset = Dataset(spark, new_run_root(spark, "incremental_vitals_load"))
    return load_since_mark(dataset, "vitals", *_vitals(spark, source))


# DuckDB statements stating what the register operators return, over views
# ``patients`` and ``patient_changes``; tests compare the Spark plans with them.
_COLS = ", ".join(PATIENT_COLUMNS)
_CHANGE_COLS = ", ".join(f"c.{c}" for c in PATIENT_COLUMNS)

_MERGE_AT_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) {_COLS} FROM patients ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM patient_changes WHERE changed_at <= {{at}}
           ORDER BY id, changed_at DESC, change_seq DESC)
SELECT {_COLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_CHANGE_COLS} FROM latest c WHERE c.op <> 'D'
"""
MERGE_PATIENT_CHANGES_SQL = _MERGE_AT_SQL.format(at="TIMESTAMP '9999-01-01 00:00:00'")
PATIENTS_AS_OF_SQL = _MERGE_AT_SQL.format(at="TIMESTAMP '2024-09-01 00:00:00'")

PATIENT_VERSIONS_SQL = f"""
WITH ev AS (
  SELECT 'S' AS op, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_seq, {_COLS}
  FROM (SELECT DISTINCT ON (id) * FROM patients ORDER BY id)
  UNION ALL SELECT op, changed_at, change_seq, {_COLS} FROM patient_changes
), w AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_seq NULLS FIRST) AS valid_to
  FROM ev
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_seq NULLS FIRST))::INT AS version,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       {", ".join(c for c in PATIENT_COLUMNS if c != "id")}
FROM w WHERE op IN ('S', 'I', 'U')
"""

CHANGE_FEED_CONFLICTS_SQL = """
WITH c AS (
  SELECT change_seq, id, op, lag(op) OVER (PARTITION BY id ORDER BY changed_at, change_seq) AS prev
  FROM patient_changes
), e AS (
  SELECT *, CASE WHEN prev IS NULL THEN id IN (SELECT id FROM patients) ELSE prev IN ('I', 'U') END AS ex FROM c
)
SELECT change_seq, id, op,
       CASE WHEN op = 'I' AND ex THEN 'insert_existing' WHEN op = 'U' AND NOT ex THEN 'update_missing'
            WHEN op = 'D' AND NOT ex THEN 'delete_missing' END AS conflict
FROM e WHERE (op = 'I' AND ex) OR (op <> 'I' AND NOT ex)
"""

_VCOLS = ", ".join(VITAL_COLUMNS)

MERGE_VITAL_CHANGES_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) * FROM vitals ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM vital_changes ORDER BY id, changed_at DESC, change_seq DESC)
SELECT {_VCOLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT c.id, c.patient_id, c.recorded_at, {", ".join(f"c.{m}" for m in MEASURES)},
       s.created_at, c.changed_at AS modified_at
FROM latest c LEFT JOIN stored s ON s.id = c.id WHERE c.op <> 'D'
"""

INCREMENTAL_VITALS_LOAD_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) * FROM vitals ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM vital_changes
           WHERE op IN ('I', 'U') AND changed_at >= TIMESTAMP '2024-09-01 00:00:00'
           ORDER BY id, changed_at DESC, change_seq DESC)
SELECT {_VCOLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT c.id, c.patient_id, c.recorded_at, {", ".join(f"c.{m}" for m in MEASURES)},
       s.created_at, c.changed_at AS modified_at
FROM latest c LEFT JOIN stored s ON s.id = c.id
"""

INCREMENTAL_PATIENT_LOAD_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) {_COLS} FROM patients ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM patient_changes
           WHERE op IN ('I', 'U') AND (modified_at IS NULL OR modified_at >= TIMESTAMP '2024-09-01 00:00:00')
           ORDER BY id, changed_at DESC, change_seq DESC)
SELECT {_COLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_CHANGE_COLS} FROM latest c
"""

UPDATE_PATIENTS_WITH_AUDIT_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) {_COLS} FROM patients ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM patient_changes
           WHERE op = 'U' AND id IN (SELECT id FROM stored)
           ORDER BY id, changed_at DESC, change_seq DESC)
SELECT {_COLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT c.id, {", ".join(f"c.{x}" for x in PATIENT_COLUMNS if x not in ("id", "created_at", "modified_at"))},
       s.created_at, TIMESTAMP '2025-03-01 00:00:00' AS modified_at
FROM latest c JOIN stored s ON s.id = c.id
"""

REPLAY_CHANGE_BATCHES_SQL = f"""
WITH stored AS (SELECT DISTINCT ON (id) {_COLS} FROM patients ORDER BY id),
latest AS (SELECT DISTINCT ON (id) * FROM patient_changes ORDER BY id, batch_id DESC, changed_at DESC, change_seq DESC)
SELECT {_COLS} FROM stored WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_CHANGE_COLS} FROM latest c WHERE c.op <> 'D'
"""
