"""Read Parquet tables from a data folder, where each is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.order_model import ARCHIVE_SCHEMA

LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "order_events": ARCHIVE_SCHEMA,
    "order_json": LINES_SCHEMA,
    "order_log": LINES_SCHEMA,
    "app_log": "line_id bigint, log_file string, line string",
    "visit_log": LINES_SCHEMA,
    "purchase_log": LINES_SCHEMA,
    "libsvm_lines": LINES_SCHEMA,
    "person_lines": "line_id bigint, feed string, line string",
    "departments": """
        roster string,
        department struct<id: string, name: string, site: struct<city: string, building: int>>,
        employees array<struct<first_name: string, last_name: string, email: string, salary: int>>
    """,
    "store_addresses": "store struct<name: string>, address string",
    "store_ratings": "store struct<name: string>, rating double",
    "airline_rates": "airline string, rate int",
    "documents": "doc_id bigint, text string",
}

INPUT_PARTITIONS_SETTING = "spark.shoptrail.input.partitions"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema stored in the Parquet files."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def repartition_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` into ``spark.shoptrail.input.partitions`` partitions, or return it as is if that is unset.

    Use this setting for tables with fewer row groups than there are cores, since Spark can't split a row group.
    """
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and apply :func:`repartition_input`. Intended for rows that are expensive to parse or format."""
    return repartition_input(read_table(spark, data_dir, table_name))
