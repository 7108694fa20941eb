"""Reader for the registry CSV files.

Spark's CSV reader assumes the same column order for all files and silently repairs malformed quoting.
Registry files have varying columns and malformed lines must be reported, so lines are parsed with
Spark expressions and mapped to their own file's header.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope import schemas
from domuscope.operators.conversion import parse_text
from domuscope.operators.reshaping import create_local_df
from domuscope.sources.tables import REJECTED_COLUMN
from domuscope.sources.text import (
    strip_bom_and_cr,
    file_name,
    read_first_lines,
    literal_path,
    read_lines,
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


class RegistryFileSet:
    """The registry files listed in the ``file_path`` column of ``files_df``, with their parsed headers."""

    def __init__(self, files_df: DataFrame):
        spark = files_df.sparkSession
        uris = [row.file_path for row in files_df.select("file_path").collect()]
        first_lines = pa.array(read_first_lines(spark, uris), pa.binary())
        self._headers = _headers(
            create_local_df(
                spark, file_path=pa.array(uris, pa.string()), first_line=first_lines
            )
        )
        self._lines = read_lines(spark, *map(literal_path, uris))

    def checked_lines(self) -> DataFrame:
        """Validate all data lines in one scan. Each row has its file name and typed columns or ``REJECTED_COLUMN``."""
        return _validate_lines(self._lines, self._headers)

    def log(self, validated_df: DataFrame) -> DataFrame:
        """Return one row per file with its header validity and counts of loaded lines, rejected lines and sales."""
        counts_df = validated_df.groupBy("file_name").agg(
            F.count_if(F.col(REJECTED_COLUMN).isNull()).alias("n_loaded"),
            F.count(REJECTED_COLUMN).alias("n_rejected"),
            F.count_distinct(C.SALE).alias("n_sales"),
        )
        return (
            self._headers.select("file_name", "header_ok")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the file name, raw text and rejection reason of each rejected line."""
    return validated_df.filter(F.col(f"{REJECTED_COLUMN}.reason").isNotNull()).select(
        "file_name", f"{REJECTED_COLUMN}.*"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields without unquoting them. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.rlike(_VALID_LINE_PATTERN), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _headers(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file's header, recording its field count and the required columns' positions."""
    header_names = F.col("names")
    required_names = F.lit(schemas.LINES.names)
    is_valid_header = F.forall(
        required_names,
        lambda name: F.array_size(header_names)
        - F.array_size(F.array_remove(header_names, name))
        == 1,
    )
    return (
        files_df.withColumn(
            "header", strip_bom_and_cr(F.col("first_line").cast("string"))
        )
        .withColumn("names", F.transform(_split_fields(F.col("header")), _unquote))
        .select(
            "file_path",
            file_name().alias("file_name"),
            "header",
            F.array_size(header_names).alias("n_fields"),
            F.transform(
                required_names,
                lambda name: F.array_position(header_names, name).cast("int"),
            ).alias("at"),
            F.coalesce(is_valid_header, F.lit(False)).alias("header_ok"),
        )
    )


def _validate_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return typed values for valid data lines, and the raw text and rejection reason for invalid ones."""
    line = F.col("line")
    fields = F.col("fields")
    reason = F.col("reason")
    rejection_reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(fields.isNull(), "broken_quoting")
        .when(F.array_size(fields) != F.col("n_fields"), "wrong_field_count")
    )
    selected_fields = F.transform(
        "at", lambda position: _unquote(F.element_at(fields, position))
    )
    typed_columns = [
        parse_text(F.get("picked", index), field.dataType).alias(field.name)
        for index, field in enumerate(schemas.LINES)
    ]
    return (
        lines_df.withColumn("line", strip_bom_and_cr(F.col("raw_line")))
        .join(headers_df, "file_path", "left")
        .filter(~line.isin("", F.col("header")))
        .withColumn("fields", _split_fields(line))
        .withColumn("reason", rejection_reason)
        .withColumn("picked", F.when(reason.isNull(), selected_fields))
        .select(
            "file_name",
            *typed_columns,
            F.when(reason.isNotNull(), F.struct("raw_line", reason)).alias(
                REJECTED_COLUMN
            ),
        )
    )
