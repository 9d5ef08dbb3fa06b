"""Readers that recursively load JSON export files from a directory. A missing path is an error.

`file_name` is the file's path relative to that directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerscore.functions.columns import explode_rows
from ledgerscore.sources.filesystem import Location, list_scan_files
from ledgerscore.sources.inputs import build_file_stream_reader
from ledgerscore.sources.scratch import materialize

# Files over WHOLE_FILE_BYTES are read in byte-range splits, as fragments of about FRAGMENT_BYTES.
WHOLE_FILE_BYTES = 2**21
FRAGMENT_BYTES = 2**17


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or a single file as (file_id, file_name, content, fragment) rows.

    A small file is one row with a null `fragment`. A large file, of any size, is split into rows whose
    contents concatenate to its text in `fragment` order; all but the last end with a comma between two
    objects. `file_id` is a hash of the file name, so it is stable across runs.
    """
    root = Location(spark, path).require()
    scan = spark.read.load(root.path, "binaryFile", recursiveFileLookup=True)
    listed_files = list_scan_files(scan).select(_relative_file_name(root, "url"))
    if listed_files.isEmpty():
        raise FileNotFoundError(f"input folder holds no files: {root.path}")
    is_small = col("length") <= WHOLE_FILE_BYTES
    small_files = scan.filter(is_small).select(
        _relative_file_name(root), col("content").cast("string")
    )
    # Spark lists empty files but returns no rows for them. Add them back so they are reported as invalid.
    empty_files = listed_files.join(
        scan.select(_relative_file_name(root)), "file_name", "left_anti"
    )
    files = small_files.union(empty_files.withColumn("content", lit(""))).withColumn(
        "fragment", lit(None).cast("long")
    )
    if not scan.filter(~is_small).isEmpty():
        files = files.unionByName(_read_large_file_fragments(spark, root))
    return files.select(xxhash64("file_name").alias("file_id"), "*")


def _read_large_file_fragments(spark: SparkSession, root: Location) -> DataFrame:
    """Read large files as fragments, using the closing brace as line separator so that Spark can split them."""
    lines = spark.read.text(root.path, lineSep="}", recursiveFileLookup=True)
    segments = lines.filter(col("_metadata.file_size") > WHOLE_FILE_BYTES).select(
        _relative_file_name(root),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("range"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    split_window = Window.partitionBy("file_name", "range").orderBy("place")
    is_file_start = (col("range") == 0) & (row_number().over(split_window) == 1)
    with_braces = segments.withColumn(
        "value", concat(when(is_file_start, "").otherwise("}"), "value")
    )
    offset = F.sum(octet_length("value")).over(split_window) - octet_length("value")
    chunks = materialize(
        with_braces.withColumn(
            "fragment", col("range") + offset - offset % FRAGMENT_BYTES
        )
        .groupBy("file_name", "file_size", "range", "fragment")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "value")))["value"], ""
            ).alias("text")
        )
    )
    return materialize(_realign_to_object_boundaries(chunks))


def _realign_to_object_boundaries(chunks: DataFrame) -> DataFrame:
    """Move the text before each chunk's first object boundary to the nearest preceding chunk that has one."""
    text = col("text")
    file_window = Window.partitionBy("file_name")
    chunks = chunks.withColumn(
        "head", length(regexp_extract(text, r"(?s)^.*?\}\s*+,(?=\s*+\{)", 0))
    )
    has_boundary = col("head") > 0
    ordered_window = file_window.orderBy("fragment")
    # A closing brace at the end of a file has no segment after it, so detect it from the file size.
    is_brace_missing = lead("fragment").over(ordered_window).isNull() & (
        F.sum("bytes").over(file_window) + 1 == col("file_size")
    )
    target_fragment = F.max(when(has_boundary, col("fragment"))).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # These windows buffer only a few numeric columns per chunk, not the text.
    routes = chunks.withColumn("bytes", octet_length(text)).select(
        "file_name",
        "fragment",
        coalesce(target_fragment, lit(-1)).alias("receiver"),
        is_brace_missing.alias("lost_brace"),
    )
    full_text = when(col("lost_brace"), concat(text, lit("}"))).otherwise(text)
    chunk_parts = explode_rows(
        [
            {
                "target": col("receiver"),
                "half": when(has_boundary, left(full_text, "head")).otherwise(
                    full_text
                ),
            },
            {
                "target": col("fragment"),
                "half": when(has_boundary, substr(full_text, col("head") + 1)),
            },
        ]
    )
    routed = (
        chunks.join(routes, ["file_name", "fragment"])
        .select("file_name", "fragment", chunk_parts)
        .dropna()
    )
    content = array_join(
        sort_array(collect_list(struct("fragment", "half")))["half"], ""
    )
    return (
        routed.groupBy("file_name", "target")
        .agg(content)
        .toDF("file_name", "fragment", "content")
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines files in a directory as one (file_name, file_size, line) row per line."""
    root = Location(spark, path).require()
    return _select_line_columns(
        spark.read.text(root.path, recursiveFileLookup=True), root
    )


def stream_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream files as they arrive in a directory, with the same schema as `read_export_lines`."""
    root = Location(spark, path).require()
    return _select_line_columns(
        build_file_stream_reader(spark).text(root.path, recursiveFileLookup=True), root
    )


def read_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, file_size) for the non-empty files in a directory, without reading their contents."""
    root = Location(spark, path).require()
    scan = spark.read.load(root.path, "binaryFile", recursiveFileLookup=True)
    return scan.select(_relative_file_name(root), col("length").alias("file_size"))


def _select_line_columns(text: DataFrame, root: Location) -> DataFrame:
    return text.select(
        _relative_file_name(root), "_metadata.file_size", col("value").alias("line")
    )


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    lines: bool = False,
) -> DataFrame:
    """Read nested records from JSON array or JSON Lines files that share one schema.

    The schema is inferred unless provided, and any malformed file fails the read.
    """
    reader = spark.read.options(
        multiLine=not lines, mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.json(Location(spark, path).require().path, schema)


def _relative_file_name(root: Location, url_col: str = "_metadata.file_path") -> Column:
    base_depth = root.depth() if root.is_folder() else root.depth() - 1
    relative_path = regexp_replace(
        url_col, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")
