"""Queries on the people dataset. SQL-based queries leave their temporary view registered for reuse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shoptrail.functions.records import format_labelled_field, field_map, quoted

ADULT_AGE = 18


def adult_count(people: DataFrame, min_age: int = ADULT_AGE) -> DataFrame:
    """Return a single row with the number of people aged ``min_age`` or over."""
    return people.filter(col("age") >= min_age).agg(count("*").alias("adult_count"))


def age_distribution(people: DataFrame, view: str = "people") -> DataFrame:
    """Count people by age and include their age next year. Null ages form a separate group."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(f"""
        SELECT age, age + 1 AS next_age, count(*) AS person_count, avg(age) AS mean_age
        FROM {quoted(view)}
        GROUP BY age
    """)


def label_age_group(
    people: DataFrame,
    min_age: int = 13,
    max_age: int = 19,
    label_field: int | str = "name",
    view: str = "people",
) -> DataFrame:
    """Filter people to an inclusive age range (teenagers by default) and add ``label`` and ``field_map`` columns.

    The label shows ``label_field``, given by name or by position in ``name, age``.
    """
    people.select("name", "age").createOrReplaceTempView(view)
    age_group = people.sparkSession.sql(
        f"SELECT * FROM {quoted(view)} WHERE age BETWEEN :youngest AND :oldest",
        args={"youngest": min_age, "oldest": max_age},
    )
    return age_group.withColumns(
        {
            "label": format_labelled_field(age_group, label_field, "Name"),
            "field_map": field_map(age_group.columns),
        }
    )


def label_rows(
    df: DataFrame, label_field: int | str = 0, view: str = "people"
) -> DataFrame:
    """Query a DataFrame of any schema through a temporary view and add a ``label`` built from ``label_field``."""
    df.createOrReplaceTempView(view)
    selected = df.sparkSession.sql(f"SELECT * FROM {quoted(view)}")
    return selected.withColumn(
        "label", format_labelled_field(selected, label_field, "Name")
    )
