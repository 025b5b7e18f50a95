"""Helpers for reading sources as streams and running streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pharmaloom.catalogue.inputs import DataLocation, is_text_source, get_source_path
from pharmaloom.sources.lines import read_lines
from pharmaloom.storage.files import is_directory


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval, such as ``"5 minutes"``.

    Without an ``interval``, the query stops after processing the files available when it started.
    If set, ``max_files`` limits each micro-batch instead of ``max_bytes``.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stream(
    spark: SparkSession, data: DataLocation, source: str, trigger_config: Pace
) -> DataFrame:
    """Stream a table's rows or, for a raw text source, file paths for :func:`read_batch_lines`."""
    source_path = get_source_path(data, source)
    if trigger_config.max_files:
        reader = spark.readStream.option("maxFilesPerTrigger", trigger_config.max_files)
    else:
        reader = spark.readStream.option("maxBytesPerTrigger", trigger_config.max_bytes)
    # Spark's file source requires a directory or a glob, so express a single file as a glob.
    parent, _, name = source_path.rpartition("/")
    stream_path = (
        source_path
        if is_directory(spark, source_path)
        else f"{parent or '.'}/{{{name}}}"
    )
    if is_text_source(data, source):
        binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return binary_reader.load(stream_path, recursiveFileLookup=True).select(
            "_metadata.file_path"
        )
    return reader.schema(spark.read.parquet(source_path).schema).parquet(stream_path)


def read_batch_lines(batch_df: DataFrame, data: DataLocation, source: str) -> DataFrame:
    """Return a micro-batch's lines. Raw text files are read byte for byte, as in the batch jobs."""
    if not is_text_source(data, source):
        return batch_df
    file_uris = [uri for (uri,) in batch_df.collect()]
    return read_lines(batch_df.sparkSession, get_source_path(data, source), file_uris)


def run_stream(writer: DataStreamWriter, output_dir: str, trigger_config: Pace) -> None:
    """Run a streaming query until it catches up or is stopped, checkpointing in ``output_dir``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
