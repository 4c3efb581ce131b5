"""Joins with an equi part and a residual OR condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_users_departments(users: DataFrame, departments: DataFrame) -> DataFrame:
    """Users to departments on department and date equality plus company-or-factory.

    Both sides are typed at the scan. The equalities become the shuffle keys
    and the OR stays a residual filter inside the join, so Catalyst plans a
    hash-partitioned join rather than a nested loop; null keys never match.
    """
    u = users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("department_id").cast("bigint").alias("u_dept"),
        F.col("company_id").cast("bigint").alias("u_company"),
        F.col("birth_date").cast("date").alias("birth_date"),
    ).where(F.col("u_dept").isNotNull() & F.col("birth_date").isNotNull())
    d = departments.select(
        F.col("dept_post_id").cast("bigint").alias("dept_post_id"),
        F.col("department_id").cast("bigint").alias("d_dept"),
        F.col("assigned_date").cast("date").alias("assigned_date"),
        F.col("company_id").cast("bigint").alias("d_company"),
        F.col("factory_id").cast("bigint").alias("d_factory"),
    ).where(F.col("d_dept").isNotNull() & F.col("assigned_date").isNotNull())
    cond = (
        (u["u_dept"] == d["d_dept"])
        & (u["birth_date"] == d["assigned_date"])
        & ((u["u_company"] == d["d_company"]) | (u["u_company"] == d["d_factory"]))
    )
    return u.join(d, cond).select("user_id", "dept_post_id")
