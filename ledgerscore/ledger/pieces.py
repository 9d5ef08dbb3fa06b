"""Split large JSON array files into chunks so that multiple tasks can parse one file.

A file is first split into fragments at candidate object boundaries, without parsing, either by the task
that holds it or upstream by the tasks that read its byte ranges from a directory. Quotes and braces are
then counted per fragment in parallel. The counts identify splits that fell inside a string or a record,
and the fragments on either side of those splits are merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from ledgerscore.operators.skew import get_shuffle_partitions
from ledgerscore.sources.scratch import materialize

LARGE_FILE_BYTES = 2**21
PIECE_CHARACTERS = 2**17

_ESCAPE = r"\\."
_STRING_WITHOUT_ESCAPES = r'"[^"]*+"?'


def is_large(files: DataFrame) -> Column:
    """Return whether a row is a file too large to parse in one task, or a `fragment` of such a file."""
    if "fragment" in files.columns:
        return col("fragment").isNotNull()
    return coalesce(octet_length("content"), lit(0)) > LARGE_FILE_BYTES


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Return one (file_id, file_name, piece, content) row per chunk, each a standalone JSON array.

    A file is a well-formed array of objects if and only if all of its chunks are. Concatenating the
    chunks' records in order gives the file's records.
    """
    fragments = materialize(_with_delimiter_counts(_fragments(files)))
    chunks = (
        fragments.join(_assign_chunks(fragments), ["file_id", "fragment"])
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "piece")
        .groupBy("file_id", "file_name", "piece", "last_piece")
        .agg(sort_array(collect_list(struct("fragment", "text"))).alias("fragments"))
        .withColumn("text", array_join("fragments.text", ""))
    )
    text = col("text")
    with_closing_bracket = concat(left(text, length(text) - 1), lit("]"))
    content = concat(
        when(col("piece") > 0, "[").otherwise(""),
        when(col("piece") < col("last_piece"), with_closing_bracket).otherwise(text),
    )
    return materialize(
        chunks.select("file_id", "file_name", "piece", content.alias("content"))
    )


def _fragments(files: DataFrame) -> DataFrame:
    if "fragment" in files.columns:
        return files.select(
            "file_id", "file_name", "fragment", col("content").alias("text")
        )
    fragment_pattern = rf"(?s).{{{PIECE_CHARACTERS}}}+.*?\}}\s*+,(?=\s*+\{{)|.++"
    texts = regexp_extract_all("content", lit(fragment_pattern), 0)
    fragments = files.select(
        "file_id", "file_name", posexplode(texts).alias("fragment", "text")
    )
    return fragments.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", "fragment"
    )


def _with_delimiter_counts(fragments: DataFrame) -> DataFrame:
    """Add the unescaped quote count and the change in brace depth, both overall and outside apparent strings."""

    def count_char(col_name: str, character: str) -> Column:
        return octet_length(col_name) - octet_length(replace(col_name, lit(character)))

    def count_net_braces(col_name: str) -> Column:
        return count_char(col_name, "{") - count_char(col_name, "}")

    return (
        fragments.withColumn("plain", regexp_replace("text", _ESCAPE, ""))
        .withColumn("bare", regexp_replace("plain", _STRING_WITHOUT_ESCAPES, ""))
        .select(
            *fragments.columns,
            count_char("plain", '"').alias("quotes"),
            count_net_braces("plain").alias("opened_in_all"),
            count_net_braces("bare").alias("opened_outside"),
        )
    )


def _assign_chunks(fragments: DataFrame) -> DataFrame:
    # These windows buffer only a few counts per fragment, not the text.
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("fragment")

    def sum_preceding(value: Column) -> Column:
        return F.sum(value).over(running_window) - value

    # If a fragment starts inside a string, its quoted and unquoted regions are swapped, so use the complement.
    unquoted_delta = col("opened_outside")
    depth_delta = when(
        col("in_string"), col("opened_in_all") - unquoted_delta
    ).otherwise(unquoted_delta)
    return (
        fragments.withColumn("in_string", sum_preceding(col("quotes")) % 2 == 1)
        .withColumn(
            "begins_piece", ~col("in_string") & (sum_preceding(depth_delta) == 0)
        )
        .withColumn("piece", count_if("begins_piece").over(running_window) - 1)
        .select(
            "file_id",
            "fragment",
            "piece",
            F.max("piece").over(file_window).alias("last_piece"),
        )
    )
