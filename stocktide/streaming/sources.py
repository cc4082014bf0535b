"""Streaming sources for visits and changes, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.sources.folders import Location


def open_stream(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Open a stream from `kafka://<servers>/<topic>` or from a folder."""
    if not location.startswith("kafka://"):
        return read_file_stream(spark, location, schema)
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    return read_kafka_stream(spark, servers, topic, schema)


def read_file_stream(
    spark: SparkSession, path: Location, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files that land in a folder. Use `maxFilesPerTrigger` to limit the batch size."""
    return spark.readStream.schema(schema).options(**options).parquet(str(path))


def read_tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per micro-batch, to trigger jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream JSON messages from a Kafka topic. Spark's Kafka connector must be on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return decode_messages(
        spark.readStream.format("kafka").options(**kafka_options).load(), schema
    )


def decode_messages(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON in the `value` column. A malformed message fails the job instead of producing nulls."""
    decoded = F.from_json(
        F.col("value").cast("string"), schema, {"mode": "FAILFAST", "timeZone": "UTC"}
    )
    return messages_df.select(decoded.alias("message")).select("message.*")
