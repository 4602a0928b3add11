"""Write a DataFrame as a Parquet table."""

from pyspark.sql import DataFrame

from shoptrail.storage import Location


def write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new or empty folder and return the reloaded DataFrame."""
    spark, folder = df.sparkSession, str(folder)
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
