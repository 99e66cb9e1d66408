"""cohortflow: clinical ELT and cohort analytics on Spark DataFrames.

The library replicates a patient register and its vital-sign readings into an
analytics dataset, checks keys, types and references, applies change feeds,
parses landed reading files, and keeps refreshable summary views such as the
readings and mean pulse per age group. Every job is a DataFrame plan; only
bounded summaries (counts, per-group rows, capped key lists) reach the Spark
driver.

Subpackages:

* ``functions`` - column expressions (age, age groups, exact rounded means,
  seeded draws, name normalization).
* ``sources`` - declared table schemas, file and database connectors, landed
  file parsing.
* ``operators`` - table-level operators: integrity checks, change-feed merges,
  surrogate ids, de-duplication, identity clustering, key and time lookups.
* ``plans`` - end-to-end jobs: cohort summaries, loads, views and the ELT run.
* ``streaming`` - Structured Streaming versions of the replication, view and
  change-feed jobs.
"""

__version__ = "0.1.0"
