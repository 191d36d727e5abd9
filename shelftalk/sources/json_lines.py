"""Read and write JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default Spark writes timestamps in the session time zone and truncates them to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema; fail on malformed records to avoid losing data."""
    return spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST").json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines directory in a format that round-trips every value."""
    df.write.mode("overwrite").options(**TIMESTAMP_OPTIONS).json(path)
