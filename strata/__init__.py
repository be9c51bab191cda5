"""strata — spec-driven ingestion, data quality, reconciliation and drift checks on Apache Spark.

Rows of a spec table describe every entity of a source group: where its raw rows land
(bronze), how they are turned into the served table (silver), which quality rules hold,
which business key identifies a record and which columns are compared when the two layers
are reconciled.  The library turns those rows into Spark DataFrame plans; all data work runs
on the cluster, and only spec rows and one-row gate results ever reach the driver.
"""

ENGINE_VERSION = "1.3.0"
GENERATOR = "strata"

__all__ = ["ENGINE_VERSION", "GENERATOR"]
