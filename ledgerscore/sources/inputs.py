"""Readers for a data folder's input tables, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerscore.sources.filesystem import Location

# Process a large backlog in micro-batches of this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 256 * 2**30

_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(_require_table_location(spark, data_dir, table_name).path)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table of JSON text, repartitioning it if the scan is too small to use all cores.

    JSON text compresses so well that even a single row group can be slow to parse.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        _require_table_location(spark, data_dir, table_name).size()
        >= num_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, using its current schema."""
    location = _require_table_location(spark, data_dir, table_name)
    reader = build_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(location.path).schema
    )
    # The file stream source requires a folder or a glob, so match a single file with a glob.
    glob_pattern = f"{data_dir}/{{{table_name}}}.parquet"
    return reader.parquet(location.path if location.is_folder() else glob_pattern)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = 0
) -> DataStreamReader:
    """Build a reader that limits each batch to `files_per_batch` files, or to `MAX_BATCH_BYTES` if 0."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _require_table_location(
    spark: SparkSession, data_dir: str, table_name: str
) -> Location:
    return Location(spark, f"{data_dir}/{table_name}.parquet").require()
