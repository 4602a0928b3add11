"""Queries on the nested and keyed tables: departments, stores and airline rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators.nested import flatten_structs
from shoptrail.plans import averages, departments, stores
from shoptrail.sources.tables import read_table


def _read_department_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    departments_df = read_table(spark, data_dir, "departments")
    is_roster_a = col("roster").eqNullSafe("a")
    return departments_df.filter(is_roster_a), departments_df.filter(~is_roster_a)


def department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the employee arrays of both department extracts into one flat table."""
    return departments.extract_employees(*_read_department_extracts(spark, data_dir))


DEPARTMENT_EMPLOYEES_SQL = (
    "SELECT employee.* FROM (SELECT unnest(employees) AS employee FROM departments)"
)


def department_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee email addresses for each department in both extracts."""
    return departments.build_mailing_lists(*_read_department_extracts(spark, data_dir))


DEPARTMENT_EMAILS_SQL = """
    SELECT department.name AS department_name, [employee.email FOR employee IN employees] AS emails FROM departments
"""


def department_payroll_sql(
    spark: SparkSession, data_dir: str, function: str = "pay_mean", view: str = "posts"
) -> DataFrame:
    """Roll up payroll by department, city and overall in SQL, using a registered mean UDAF and built-in aggregates."""
    return departments.summarise_payroll(
        read_table(spark, data_dir, "departments"), function, view
    )


DEPARTMENT_PAYROLL_SQL_SQL = """
    WITH posts AS (
        SELECT department.site.city AS city, department.id AS department_id, employee.salary AS salary
        FROM (SELECT department, unnest(employees) AS employee FROM departments) WHERE employee IS NOT NULL
    )
    SELECT ['department', 'city', 'total'][1 + grouping(city) + grouping(department_id)] AS scope, city, department_id,
        count(*) AS post_count, count(salary) AS salary_count, sum(salary)::BIGINT AS salary_sum,
        avg(salary) AS average_salary
    FROM posts GROUP BY ROLLUP (city, department_id) HAVING count(salary) >= 2 OR grouping(city) = 1
"""


def flatten_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the struct fields of the ``departments`` table into top-level columns."""
    return flatten_structs(read_table(spark, data_dir, "departments"), separator="_")


FLATTEN_DEPARTMENTS_SQL = """
    SELECT roster, department.id AS department_id, department.name AS department_name,
        department.site.city AS department_site_city, department.site.building AS department_site_building, employees
    FROM departments
"""


def store_rating_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inner, left and right joins of store addresses with ratings."""
    addresses_df, ratings_df = (
        read_table(spark, data_dir, name)
        for name in ("store_addresses", "store_ratings")
    )
    return stores.compare_rating_joins(addresses_df, ratings_df)


STORE_RATING_JOINS_SQL = " UNION ALL ".join(f"""
    SELECT '{join_type}' AS join_kind, coalesce(a.store.name, r.store.name) AS store_name, address, rating,
        coalesce(a.store.name = r.store.name, false) AS is_matched
    FROM store_addresses a {join_type} JOIN store_ratings r ON a.store.name = r.store.name
    """ for join_type in ("inner", "left", "right"))


def store_address_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each store's addresses into one sorted array."""
    return stores.collect_address_lists(read_table(spark, data_dir, "store_addresses"))


STORE_ADDRESS_LISTS_SQL = """
    SELECT store.name AS store_name,
        coalesce(list(address ORDER BY address) FILTER (address IS NOT NULL), []) AS addresses, count(*) AS row_count
    FROM store_addresses GROUP BY 1
"""


def store_address_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate each store's sorted addresses, supporting chains with too many addresses for one array."""
    return stores.collect_address_pages(
        read_table(spark, data_dir, "store_addresses"), page_size
    )


STORE_ADDRESS_PAGES_SQL = """
    SELECT store_name, page_no, list(address ORDER BY address) AS addresses
    FROM (
        SELECT store.name AS store_name, address,
            (row_number() OVER (PARTITION BY store.name ORDER BY address) + 49) // 50 AS page_no
        FROM store_addresses WHERE address IS NOT NULL
    )
    GROUP BY 1, 2
"""


def airline_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and count of rates per airline."""
    return averages.rate_totals(read_table(spark, data_dir, "airline_rates"))


AIRLINE_RATE_TOTALS_SQL = """
    SELECT airline, sum(rate)::BIGINT AS rate_sum, count(rate) AS rate_count FROM airline_rates GROUP BY airline
"""


def airline_rate_totals_by_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and count of rates per airline with a user-defined combiner (create, add, merge)."""
    return averages.rate_totals_by_combiner(
        read_table(spark, data_dir, "airline_rates")
    )


AIRLINE_RATE_TOTALS_BY_COMBINER_SQL = AIRLINE_RATE_TOTALS_SQL
