"""Flattened views of department extracts, where each row has a nested array of employees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from shoptrail.functions.records import quoted
from shoptrail.operators.nested import explode_and_flatten
from shoptrail.operators.sql_aggregator import SqlAggregator
from shoptrail.plans.averages import SQL_MEAN

EMPLOYEE_COLUMNS = ("first_name", "last_name", "email", "salary")


def extract_employees(
    first_df: DataFrame,
    second_df: DataFrame,
    column_names: Sequence[str] = EMPLOYEE_COLUMNS,
) -> DataFrame:
    """Union both extracts and explode to one row per employee, keeping duplicates and naming columns by position."""
    return explode_and_flatten(first_df.union(second_df), "employees", column_names)


def build_mailing_lists(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return each department in either extract with its employees' email addresses, preserving array order."""
    return first_df.union(second_df).select(
        col("department.name").alias("department_name"),
        col("employees.email").alias("emails"),
    )


def summarise_payroll(
    departments: DataFrame,
    function: str = "pay_mean",
    view: str = "posts",
    aggregator: SqlAggregator = SQL_MEAN,
) -> DataFrame:
    """Aggregate positions and salaries per department, per city and overall, using SQL with a user-defined mean.

    Departments and cities with fewer than two non-null salaries are suppressed to avoid disclosing an individual's
    pay; they still count towards the higher-level totals. ``function`` and ``view`` stay registered.
    """
    spark = departments.sparkSession
    employees = departments.select(
        "department", explode("employees").alias("employee")
    ).filter("employee IS NOT NULL")
    positions = employees.select(
        "department.site.city",
        col("department.id").alias("department_id"),
        "employee.salary",
    )
    positions.createOrReplaceTempView(view)
    build_mean_sql = aggregator.register(spark, function)
    aggregates_sql = f"""
        count(*) AS post_count, count(salary) AS salary_count, sum(salary) AS salary_sum,
        {build_mean_sql("salary")} AS average_salary
    """
    # The grand total needs a separate SELECT, because a grouping set returns no rows for an empty table.
    return spark.sql(f"""
        SELECT if(grouping(department_id) = 1, 'city', 'department') AS scope, city, department_id, {aggregates_sql}
        FROM {quoted(view)}
        GROUP BY GROUPING SETS ((city, department_id), (city))
        HAVING salary_count >= 2
        UNION ALL
        SELECT 'total', NULL, NULL, {aggregates_sql} FROM {quoted(view)}
    """)
