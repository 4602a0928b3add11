"""Queries on the people and employee feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.queries import inputs
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.people import parse_people_feeds
from shoptrail.sources.tables import read_repartitioned_table

_PERSONS = """
    delimited AS (
        SELECT line_id, feed, string_split(line, if(feed = 'people_txt', ',', ';')) AS f,
            [trim(field, ' ' || chr(9)) FOR field IN f] AS trimmed
        FROM person_lines WHERE feed IN ('people_txt', 'people_csv')
    ),
    objects AS (
        SELECT line_id, feed, if(json_valid(line), line, NULL) AS j,
            json_extract(j, if(feed = 'people_json', '$.age', '$.salary'))::VARCHAR AS number
        FROM person_lines WHERE feed IN ('people_json', 'employees_json')
    ),
    persons AS (
        SELECT line_id, feed, f[1] AS name, try_cast(trimmed[2] AS BIGINT) AS number,
            if(feed = 'people_csv', nullif(trimmed[3], ''), NULL) AS job
        FROM delimited WHERE regexp_full_match(trimmed[2], '[+-]?[0-9]{1,9}')
        UNION ALL
        SELECT line_id, feed, j->>'name', try_cast(number AS BIGINT), NULL
        FROM objects
        WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
            AND regexp_full_match(coalesce(number, 'null'), 'null|-?[0-9]{1,9}')
    )"""


def _get_feed_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    return inputs.text_files(spark, data_dir, "person_lines", feed)


def adult_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people aged 18 or over in the comma-separated feed."""
    return jobs.count_adults(spark, _get_feed_path(spark, data_dir, "people_txt"))


ADULT_COUNT_SQL = f"""
    WITH {_PERSONS} SELECT count(*) AS adult_count FROM persons WHERE feed = 'people_txt' AND number >= 18
"""


def people_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by age in the JSON feed, using schema inference and Spark SQL."""
    return jobs.profile_ages(
        spark, _get_feed_path(spark, data_dir, "people_json"), view="people_json"
    )


PEOPLE_AGE_PROFILE_SQL = f"""
    WITH {_PERSONS}
    SELECT number AS age, number + 1 AS next_age, count(*) AS person_count, avg(number) AS mean_age
    FROM persons WHERE feed = 'people_json' GROUP BY number
"""


def teenager_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a label and a field map for each teenager in the comma-separated feed."""
    return jobs.label_teenagers(
        spark, _get_feed_path(spark, data_dir, "people_txt"), view="people_txt"
    )


TEENAGER_LABELS_SQL = f"""
    WITH {_PERSONS}
    SELECT name, number AS age, 'Name: ' || name AS label, map(['name', 'age'], [name, number::VARCHAR]) AS field_map
    FROM persons WHERE feed = 'people_txt' AND number BETWEEN 13 AND 19
"""


def people_runtime_schema(
    spark: SparkSession, data_dir: str, columns: str = "name age"
) -> DataFrame:
    """Parse every line of the comma-separated feed into string columns named at runtime, and add a label."""
    return jobs.label_delimited_rows(
        spark,
        _get_feed_path(spark, data_dir, "people_txt"),
        columns,
        view="people_fields",
    )


PEOPLE_RUNTIME_SCHEMA_SQL = """
    SELECT string_split(line, ',')[1] AS name, trim(string_split(line, ',')[2], ' ' || chr(9)) AS age,
        'Name: ' || name AS label
    FROM person_lines WHERE feed = 'people_txt'
"""


def ingest_people_feeds(
    spark: SparkSession, data_dir: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse the comma-separated, semicolon-separated and JSON people feeds into one typed table."""
    return parse_people_feeds(
        read_repartitioned_table(spark, data_dir, "person_lines"), bad_lines
    )


INGEST_PEOPLE_FEEDS_SQL = f"""
    WITH {_PERSONS} SELECT line_id, feed, name, number AS age, job FROM persons WHERE feed <> 'employees_json'
"""


def average_salary_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary with a mergeable user-defined aggregate."""
    return jobs.average_salary(spark, _get_feed_path(spark, data_dir, "employees_json"))


AVERAGE_SALARY_CUSTOM_SQL = f"""
    WITH {_PERSONS} SELECT avg(number) AS average_salary FROM persons WHERE feed = 'employees_json'
"""


def average_salary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary with a user-defined aggregate called from Spark SQL."""
    return jobs.average_salary_by_sql(
        spark, _get_feed_path(spark, data_dir, "employees_json")
    )


AVERAGE_SALARY_SQL_SQL = AVERAGE_SALARY_CUSTOM_SQL
