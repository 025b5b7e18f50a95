"""Read and write text files as DataFrames of lines, preserving their bytes.

A file that is too large for one task is stored as a ``file=<name>.parts`` directory, whose part
files hold its lines in path order. The reader treats this directory as a single multipart file.
"""

import codecs
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    left,
    length,
    lit,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pharmaloom.functions.columns import record
from pharmaloom.functions.text import decode_text
from pharmaloom.operators.frames import union_all
from pharmaloom.operators.joins import lookup
from pharmaloom.operators.ranking import add_row_numbers
from pharmaloom.storage.files import is_directory, resolve_hadoop_path
from pharmaloom.storage.scratch import materialize

_MAX_OPEN_FILES = 16


def read_lines(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from a file or directory tree, optionally limited to the URIs in ``files``.

    ``line_bytes`` is the raw line and ``line_text`` is the line decoded as UTF-8. ``file_name`` is
    relative to ``path``, ``received_at`` is the file's modification time, and sorting by
    ``line_id`` gives the original line order within a file.

    Spark's reader strips a file's first three bytes if they match a UTF-8 byte order mark (BOM),
    so each file's leading bytes are checked first and any stripped BOM is restored.
    """
    paths = path if files is None else _to_exact_paths(spark, files)
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    leading_bytes = _read_leading_bytes(spark, text_df.inputFiles())
    bom_uris = {
        uri
        for uri, prefix in leading_bytes.items()
        if prefix.startswith(codecs.BOM_UTF8)
    }
    if bom_uris:
        bom_only_uris = {
            uri for uri in bom_uris if leading_bytes[uri] == codecs.BOM_UTF8
        }
        readers = (
            (_read_plain_lines, leading_bytes.keys() - bom_uris),
            (_read_lines_with_bom, bom_uris - bom_only_uris),
            (_read_whole_files, bom_only_uris),
        )
        lines = union_all(
            read(spark, _to_exact_paths(spark, sorted(uris)))
            for read, uris in readers
            if uris
        )
    else:
        lines = _select_with_file_metadata(text_df, col("value"))
    return lines.select(
        "line_id",
        _file_name(spark, path).alias("file_name"),
        "received_at",
        col("value").cast("binary").alias("line_bytes"),
        make_valid_utf8("value").alias("line_text"),
    )


def _read_leading_bytes(spark: SparkSession, uris: Sequence[str]) -> dict[str, bytes]:
    """Read only the first four decompressed bytes of each file, which Spark's readers can't do."""
    hadoop = spark._jvm.org.apache.hadoop
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_prefix(uri: str) -> bytes:
        fs_path = hadoop_path(java_uri(uri))
        stream = fs_path.getFileSystem(hadoop_conf).open(fs_path)
        try:
            if (codec := codec_factory.getCodec(fs_path)) is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(len(codecs.BOM_UTF8) + 1))
        finally:
            stream.close()

    with ThreadPoolExecutor(min(_MAX_OPEN_FILES, len(uris) // 32 + 1)) as pool:
        return dict(zip(uris, pool.map(read_prefix, uris)))


def _to_exact_paths(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Convert URIs to paths, escaping glob characters so that Spark reads only these files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", hadoop_path(java_uri(uri)).toString())
        for uri in uris
    ]


def _select_with_file_metadata(files: DataFrame, value: Column) -> DataFrame:
    file_path = col("_metadata.file_path")
    # Sort by length before name so that part 100000 follows part 99999.
    split_key = record(
        folder=left(file_path, length(file_path) - length(col("_metadata.file_name"))),
        length=length(file_path),
        address=file_path,
        start=col("_metadata.file_block_start"),
    )
    return files.select(
        record(split=split_key, row=monotonically_increasing_id()).alias("line_id"),
        file_path.alias("address"),
        col("_metadata.file_modification_time").alias("received_at"),
        value.alias("value"),
    )


def _read_plain_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return _select_with_file_metadata(spark.read.text(paths), col("value"))


def _read_lines_with_bom(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines = _read_plain_lines(spark, paths)
    first_line_ids = lines.groupBy("address").agg(F.min("line_id").alias("first_id"))
    bom = when(col("line_id") == col("first_id"), "\ufeff").otherwise("")
    joined_df = lines.join(broadcast(first_line_ids), "address")
    return joined_df.withColumn("value", concat(bom, "value")).drop("first_id")


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return _select_with_file_metadata(
        spark.read.format("binaryFile").load(paths), col("content").cast("string")
    )


def _file_name(spark: SparkSession, path: str) -> Column:
    _, root = resolve_hadoop_path(spark, path)
    base_dir = root if is_directory(spark, path) else root.getParent()
    file_path = col("address")
    relative_path = regexp_replace(
        file_path, rf"\A.*?\Q{base_dir.toUri().getRawPath()}\E/", ""
    )
    decoded_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    # Multipart file names are encoded three times: by write_lines, as a partition value and as a URI.
    encoded_name = regexp_extract(
        file_path, r"/file=([^/]*)\.parts/(?:from=[0-9]+/)?[^/]*\z", 1
    )
    multipart_name = url_decode(url_decode(url_decode(encoded_name)))
    is_multipart = file_path.contains("/file=") & file_path.contains(".parts/")
    return when(is_multipart, multipart_name).otherwise(decoded_name)


def write_lines(
    lines: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    runs: Column | None = None,
) -> None:
    """Write ``line_text`` to a multipart file per ``file_name``, partitioned by ``partition_cols``.

    Line order is preserved if the input is range-partitioned by file and ``line_id``. Otherwise,
    pass ``runs``, the first line number of each contiguous range of lines within a task. Each
    range is then written to its own ``from=<number>`` subdirectory of the multipart file.
    """
    file_partitions = {"file": concat(url_encode("file_name"), lit(".parts"))}
    if runs is not None:
        file_partitions["from"] = lpad(runs.cast("string"), 19, "0")
    sorted_df = lines.withColumns(file_partitions).sortWithinPartitions(
        *partition_cols, *file_partitions, "line_id"
    )
    sorted_df.select(*partition_cols, *file_partitions, "line_text").write.partitionBy(
        *partition_cols, *file_partitions
    ).text(path)


def transcode(lines: DataFrame, encoding: str, path: str) -> DataFrame:
    """Rewrite the files as UTF-8 and return ``file_name``, ``line_no`` and ``line_text``.

    Lines from :func:`read_lines` are not repartitioned: only the line count of each input split
    is shuffled. Other input may be in any order, so it is sorted first.
    """
    raw_df = lines.select("file_name", "line_id", "line_bytes")
    text = decode_text("line_bytes", encoding)
    if isinstance(lines.schema["line_id"].dataType, StructType):
        decoded_df = _with_split_offsets(raw_df).withColumn("line_text", text)
        write_lines(decoded_df, path, runs=col("first_no"))
    else:
        numbered_df, _ = add_row_numbers(raw_df, ["file_name", "line_id"], "line_id")
        decoded_df = numbered_df.withColumn("line_text", text)
        write_lines(decoded_df, path)
        first_line_ids = decoded_df.groupBy("file_name").agg(
            F.min("line_id").alias("first_id")
        )
        decoded_df = lookup(decoded_df, first_line_ids, "file_name").withColumn(
            "first_no", lit(1)
        )
    line_no = col("line_id") - col("first_id") + col("first_no")
    return decoded_df.select("file_name", line_no.alias("line_no"), "line_text")


def _with_split_offsets(lines: DataFrame) -> DataFrame:
    """Make ``line_id`` numeric and add the first line ID and line number of each input split."""
    lines = lines.withColumns(
        {"split": col("line_id.split"), "line_id": col("line_id.row")}
    )
    n_preceding_lines = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("n")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.min("line_id").alias("first_id"), count("*").alias("n"))
        .select(
            xxhash64("split").alias("split"),
            "first_id",
            (n_preceding_lines + 1).alias("first_no"),
        )
    )
    # Safe to broadcast: three numbers per split is less than Spark's own split metadata.
    hashed_df = lines.withColumn("split", xxhash64("split"))
    return hashed_df.join(broadcast(materialize(split_offsets)), "split")
