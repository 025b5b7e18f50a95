"""Path resolution and readers for the catalogue's data sources.

Jobs take a ``data`` argument: either a directory with a ``<source>.parquet`` for each required
source, or a mapping from source name to path. Text sources support two storage formats:

* a path ending in ``.parquet`` is read as a table with one row per line or document;
* any other path is read as raw files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pharmaloom.sources.lines import read_lines
from pharmaloom.sources.rdfxml import read_documents
from pharmaloom.storage.scratch import new_scratch_path

DataLocation = str | Mapping[str, str]

TABLE_SOURCES = (
    "triples",
    "presentations",
    "compositions",
    "products",
    "labelled_packs",
)
TEXT_SOURCES = {
    "nt_lines": read_lines,
    "price_lines": read_lines,
    "reject_lines": read_lines,
    "class_lines": read_lines,
    "svm_lines": read_lines,
    "rdfxml_docs": read_documents,
}
SOURCES = (*TABLE_SOURCES, *TEXT_SOURCES)


def resolve_source_paths(data: DataLocation, **overrides: str) -> dict[str, str]:
    """Return the path of each source in ``data``, with ``overrides`` taking precedence."""
    if unknown := set(overrides) - set(SOURCES):
        raise ValueError(
            f"Unknown sources {sorted(unknown)}; there are {list(SOURCES)}"
        )
    if isinstance(data, Mapping):
        return {**data, **overrides}
    return {
        name: f"{str(data).rstrip('/')}/{name}.parquet" for name in SOURCES
    } | overrides


def get_source_path(data: DataLocation, source: str) -> str:
    paths = resolve_source_paths(data)
    if source not in paths:
        raise ValueError(f"No location was given for the source {source}")
    return paths[source].rstrip("/")


def is_text_source(data: DataLocation, source: str) -> bool:
    """Return whether a source is stored as raw text files rather than Parquet."""
    return source in TEXT_SOURCES and not get_source_path(data, source).endswith(
        ".parquet"
    )


def load(spark: SparkSession, data: DataLocation, source: str) -> DataFrame:
    path = get_source_path(data, source)
    if is_text_source(data, source):
        return TEXT_SOURCES[source](spark, path)
    df = spark.read.parquet(path)
    # Column names in the products export are unreliable, so assign them by position.
    return df.toDF("cis", "product") if source == "products" else df


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch directory, for a job's tables, logs and models."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "job")
