"""Who answers to whom: the chain of managers above each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources import storage
from lendspark.sources.tables import Library

# Each step adds the manager of the last person reached, or the reason to stop before them.
CLIMB = """
WITH RECURSIVE climb (emp_id, last, chain, end_reason) MAX RECURSION LEVEL {levels} AS (
  SELECT emp_id, emp_id, CAST(array() AS array<string>), CAST(NULL AS string) FROM {{bosses}}
  UNION ALL
  SELECT emp_id, manager_id, IF(reason IS NULL, array_append(chain, manager_id), chain), reason
  FROM (
    SELECT c.emp_id, c.chain, b.manager_id, CASE
        WHEN b.manager_id IS NULL THEN 'no_manager'
        WHEN b.manager_id = c.last THEN 'self_managed'
        WHEN b.manager_id = c.emp_id OR array_contains(c.chain, b.manager_id) THEN 'cycle'
        WHEN NOT b.employed THEN 'unknown_manager' END AS reason
    FROM climb c JOIN {{bosses}} b ON b.emp_id = c.last WHERE c.end_reason IS NULL
  )
)
SELECT emp_id, chain, end_reason FROM climb WHERE end_reason IS NOT NULL
"""


def management_chain(employees: DataFrame, branch: DataFrame) -> DataFrame:
    """Per employee, the managers above them, nearest first, and why the chain ends.

    A person's manager is the one of their branch.  The chain ends with
    ``no_manager``; with ``self_managed`` at someone who is their own manager;
    before someone already in it (``cycle``); or before a manager who is not on
    the staff list (``unknown_manager``).  Employee and branch ids are unique.
    """
    managers = branch.select("branch_id", "manager_id")
    staff = employees.select(F.col("emp_id").alias("manager_id"), F.lit(True).alias("employed"))
    bosses = employees.select("emp_id", "branch_id").join(managers, "branch_id", "left").join(staff, "manager_id", "left")
    bosses = storage.stage(bosses.select("emp_id", "manager_id", F.coalesce("employed", F.lit(False)).alias("employed")), "bosses")
    # A chain holds each manager once, so it has no more steps than there are managers.
    levels = bosses.agg(F.count_distinct("manager_id")).first()[0] + 3
    chains = employees.sparkSession.sql(CLIMB.format(levels=levels), bosses=bosses)
    return employees.select("emp_id", "emp_name").join(chains, "emp_id").select("emp_id", "emp_name", "chain", F.size("chain").alias("levels"), "end_reason")


def management_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's chain of managers up to the top."""
    lib = Library(spark, data_dir)
    return management_chain(lib.employees, lib.branch)
