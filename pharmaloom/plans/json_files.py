"""Jobs that read the JSON Lines sources: reject logs from earlier loads and the class map."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    row_number,
    substring_index,
)

from pharmaloom.catalogue.inputs import DataLocation, load
from pharmaloom.catalogue.training import parse_pack_labels
from pharmaloom.sources.jsonlines import parse_json_objects, profile_json_fields


def _load_log_entries(spark: SparkSession, data: DataLocation) -> DataFrame:
    lines = load(spark, data, "reject_lines").withColumnRenamed("file_name", "log_path")
    return parse_json_objects(lines, ["reason", "record"])


def scan_reject_log(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read reasons and raw records from the reject logs of all runs, skipping malformed lines."""
    return _load_log_entries(spark, data).select("log_path", "reason", "record")


def limit_rows(
    spark: SparkSession, data: DataLocation, n_entries: int = 100
) -> DataFrame:
    """Preview the first ``n_entries`` entries of each reject log.

    Spark applies the per-log limit within each input partition before the shuffle.
    """
    entry_no = row_number().over(Window.partitionBy("log_path").orderBy("line_id"))
    entries = _load_log_entries(spark, data).withColumn("entry_no", entry_no)
    return entries.filter(col("entry_no") <= n_entries).select(
        "log_path", "entry_no", "reason", "record"
    )


def reject_reasons(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the reject logs by failure type (the reason text before the first colon)."""
    reason_kind = substring_index("reason", ":", 1).alias("reason_kind")
    return (
        _load_log_entries(spark, data)
        .groupBy(reason_kind)
        .agg(
            count("*").alias("n_entries"),
            count_distinct("record").alias("n_records"),
            count_distinct("log_path").alias("n_logs"),
        )
    )


def scan_json(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Load the class map as pack codes and class ids, keeping the lines that have both."""
    return parse_pack_labels(load(spark, data, "class_lines"))


def infer_json_schema(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer the class map's JSON fields and their types from a full scan."""
    return profile_json_fields(load(spark, data, "class_lines").select("line_text"))
