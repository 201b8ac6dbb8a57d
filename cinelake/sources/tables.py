"""Reading the catalog's Parquet tables by name from a folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Production titles and alternate titles from one folder."""
    return read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_akas")
