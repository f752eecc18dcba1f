"""Line-by-line parsing and validation of export files from other runs.

Spark's CSV reader reports neither line numbers nor why a line is malformed, and it silently
repairs some errors. The files are therefore read as text, which also keeps large files splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)

from cropsky.functions.facts import any_label_too_long
from cropsky.schemas import FACT_COLUMNS, FACT_LABELS
from cropsky.sources.landing import ANY_AGE, delivery_columns
from cropsky.workspace import materialize

# Matches one field and its trailing pipe delimiter, anchored at the end of the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^|]*+)\|'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_FILE_COLUMNS = ["file_id", "file_name"]
_BLOCK_KEY = ["file_path", "file_block_start"]
_METADATA_COLUMNS = [*_BLOCK_KEY, "file_size", "file_modification_time"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a landing folder as lines, with file and block metadata columns."""
    return _with_file_metadata(spark.read.text(folder, **_TEXT_OPTIONS))


def stream_lines(spark: SparkSession, folder: str, max_batch_bytes: int) -> DataFrame:
    """Stream the rows of ``read_lines`` in batches of whole files, up to ``max_batch_bytes``."""
    reader = spark.readStream.options(maxBytesPerTrigger=max_batch_bytes, **ANY_AGE)
    return _with_file_metadata(reader.text(folder, **_TEXT_OPTIONS))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *(f"_metadata.{name}" for name in _METADATA_COLUMNS), col("value").alias("line")
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add file columns and ``line_no`` to ``read_lines`` output, and strip the CR of each CRLF.

    Lines are numbered within their block as they are read, then offset by the line count of the
    preceding blocks, so no task needs a whole file and no line is shuffled. The input is
    materialized because a second scan may split the files into different blocks.
    """
    lines_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    # With one LF counted per line, the total exceeds the file size only if the last LF is missing.
    missing_final_lf = F.sum("bytes").over(file_window) > col("file_size")
    block_offsets_df = (
        lines_df.groupBy(*_METADATA_COLUMNS)
        .agg(
            count("*").alias("lines"),
            F.max("position").alias("last_position"),
            F.sum(octet_length("line") + 1).alias("bytes"),
        )
        .select(
            *_BLOCK_KEY,
            *delivery_columns(col("file_path"), col("file_modification_time")),
            (F.sum("lines").over(file_window) - col("last_position")).alias("shift"),
            when(missing_final_lf, col("last_position")).alias("unended"),
        )
    )
    has_crlf = col("line").endswith("\r") & ~equal_null("position", "unended")
    return lines_df.join(materialize(block_offsets_df), _BLOCK_KEY).select(
        *_FILE_COLUMNS,
        (col("position") + col("shift")).alias("line_no"),
        substring("line", 1, length("line") - has_crlf.cast("int")).alias("line"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line of ``read_lines`` into a fact, setting ``reason`` if it is invalid."""
    line = col("line")
    fields = regexp_extract_all(concat(line, lit("|")), lit(_FIELD_PATTERN))
    raw_fields_df = (
        add_line_numbers(lines_df)
        .filter((col("line_no") > 1) & (line != ""))
        .withColumn("fields", fields)
        .withColumns(
            {
                name: _unquote(get("fields", index))
                for index, name in enumerate(FACT_COLUMNS)
            }
        )
    )
    typed_df = raw_fields_df.withColumns(
        {
            "ts": _cast_if_matches(col("ts"), _TIMESTAMP_PATTERN, "timestamp_ntz"),
            "date": _cast_if_matches(col("date"), _DATE_PATTERN, "date"),
            "value": _cast_if_matches(col("value"), _DECIMAL_PATTERN, "double"),
            "has_value": col("value") != "",
        }
    )
    is_finite = coalesce(F.abs("value") < float("inf"), lit(False))
    reason = (
        when(array_join("fields", "|") != line, "bad_quoting")
        .when(size("fields") != len(FACT_COLUMNS), "wrong_field_count")
        .when(isnull("ts"), "bad_ts")
        .when(isnull("date"), "bad_date")
        .when(any_label_too_long(FACT_LABELS), "overlong_text")
        .when(col("has_value") & ~is_finite, "bad_value")
    )
    rejected_line = when(isnotnull("reason"), line).alias("line")
    validated_df = typed_df.withColumn("reason", reason)
    return validated_df.select(
        *_FILE_COLUMNS, "line_no", *FACT_COLUMNS, "reason", rejected_line
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
