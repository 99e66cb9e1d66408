"""Fields of landed readings that no column is declared for yet.

They are kept in one VARIANT column beside each reading, whatever their names. A
column that is declared later can then be filled for past readings without
reading the landed files again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.dataset import Dataset, new_run_root
from cohortflow.sources.landed import _PARSED_LINES_SQL, counted_lines, raw_fields, typed_fields
from cohortflow.sources.tables import read_table

EXTRA = "landed_extra_fields"


def declared_columns(specs: DataFrame, table: str = "vitals") -> list[str]:
    """The column names that the rules declare for a table; a few dozen at most."""
    return [r.column_name for r in specs.where(F.col("table_name") == table).select("column_name").distinct().collect()]


def extra_fields(drops: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Accepted readings with undeclared fields: file_name, line_no, id, extra (VARIANT).

    Fields without a value are left out. Of a field that a line repeats, the first
    value counts.
    """
    undeclared = F.filter("_every", lambda x: x["value"].isNotNull() & ~x["field"].isin(list(declared)))
    # checking all values of a line costs far more than looking for such fields, so that comes second
    found = raw_fields(counted_lines(drops)).withColumn("found", undeclared).where("size(found) > 0")
    found = typed_fields(found).where("outcome = 'accepted'").select("file_name", "line_no", "id", "found")
    names = F.transform("found", lambda x: x["field"])
    once = F.filter("found", lambda x, i: F.array_position(names, x["field"]) == i + 1)
    return found.select("file_name", "line_no", "id", F.to_variant_object(F.map_from_entries(once)).alias("extra"))


def read_extra_fields(stored: DataFrame) -> DataFrame:
    """One row per stored field: file_name, line_no, id, field, value."""
    fields = F.explode(F.variant_get("extra", "$", "map<string,string>")).alias("field", "value")
    return stored.select("file_name", "line_no", "id", fields)


def fill_column(readings: DataFrame, stored: DataFrame, column: str, data_type: str) -> DataFrame:
    """Readings with a newly declared column, filled from the stored fields of that name.

    Values that the type can't hold stay NULL. A value that the column already has
    is kept. If several landed lines brought a reading, the last one counts.
    """
    path = f"$['{column}']" if '"' in column else f'$["{column}"]'  # paths have no escapes
    values = stored.select("id", F.struct("file_name", "line_no").alias("line"), F.try_variant_get("extra", path, data_type).alias("_value"))
    values = values.where("_value IS NOT NULL").groupBy("id").agg(F.max_by("_value", "line").alias("_value"))
    old = F.col(column) if column in readings.columns else F.lit(None).cast(data_type)
    return readings.join(values, "id", "left").withColumn(column, F.coalesce(old, "_value")).drop("_value")


def recover_undeclared_fields_job(spark: SparkSession, source: str) -> DataFrame:
    """Store the undeclared fields of all landed readings and list them."""
    dataset = Dataset(spark, new_run_root(spark, "recover_undeclared_fields"))
    declared = declared_columns(read_table(spark, source, "column_specs"))
    dataset.write(EXTRA, extra_fields(read_table(spark, source, "vitals_drops"), declared))
    return read_extra_fields(dataset.read(EXTRA))


# DuckDB statement of the undeclared fields, over views ``vitals_drops`` and ``column_specs``.
RECOVER_UNDECLARED_FIELDS_SQL = f"""
WITH accepted AS (SELECT * FROM ({_PARSED_LINES_SQL}) WHERE accepted), every AS (
  SELECT file_name, line_no, id, unnest(names) AS field, nullif(unnest(fields), '') AS value FROM accepted WHERE kind = 'csv'
  UNION ALL
  SELECT file_name, line_no, id, field, json_extract_string(text, '$."' || field || '"') AS value
  FROM (SELECT *, unnest(json_keys(text)) AS field FROM accepted WHERE kind = 'jsonl')
)
SELECT * FROM every
WHERE value IS NOT NULL AND field NOT IN (SELECT column_name FROM column_specs WHERE table_name = 'vitals')
"""
