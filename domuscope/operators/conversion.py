"""Conversion of raw strings to typed columns, with reporting of parse failures."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from domuscope import columns as C
from domuscope import schemas
from domuscope.functions import parsing
from domuscope.functions.tidying import calendar_parts
from domuscope.operators.reshaping import unpivot_series, create_local_df
from domuscope.runtime import materialize

UNREADABLE_COL = "unreadable_columns"

# Registry fields that are ingested as strings and parsed to numbers or dates, sorted by name.
_CONVERTED_FIELDS = sorted(
    (
        field
        for field in schemas.LINES
        if field.dataType != schemas.RAW_LINES[field.name].dataType
    ),
    key=lambda field: field.name,
)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse ``text`` as ``target_type``, returning null for missing or unparseable values."""
    if isinstance(target_type, DoubleType):
        return parsing.parse_number(text)
    if isinstance(target_type, IntegralType):
        return parsing.parse_whole_number(text).cast(target_type)
    if isinstance(target_type, DateType):
        return parsing.parse_date(text)
    return text


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = F.col(source_field.name)
    source_type = source_field.dataType
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, DoubleType):
        return parsing.finite(value.cast(target_type))
    if (
        source_type == target_type
        or isinstance(source_type, NullType)
        or isinstance(target_type, StringType)
    ):
        return value.cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    raise schemas.SchemaError(
        f"column {source_field.name} is {source_type.simpleString()}, not {target_type.simpleString()} or text"
    )


def _cast_columns(
    df: DataFrame, schema: StructType, dataset_name: str
) -> dict[str, Column]:
    schemas.require_columns(df, schema.names, dataset_name)
    return {
        field.name: _cast_column(df.schema[field.name], field.dataType)
        for field in schema
    }


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, from strings or other numeric types.

    Values that cannot be converted become null. Columns outside the schema are unchanged.

    Raises:
        SchemaError: A column is missing or has a type that cannot be converted.
    """
    return df.withColumns(_cast_columns(df, schema, dataset_name))


def cast_lines(raw_lines: DataFrame) -> DataFrame:
    """Select the registry columns used by the jobs, parsing numbers and dates."""
    return conform_to_schema(raw_lines, schemas.LINES, "registry lines").select(
        schemas.LINES.names
    )


def _parse_failure_flags(raw_lines: DataFrame) -> dict[str, Column]:
    cast_exprs = _cast_columns(raw_lines, schemas.LINES, "registry lines")
    return {
        field.name: ~parsing.is_missing(F.col(field.name))
        & cast_exprs[field.name].isNull()
        for field in _CONVERTED_FIELDS
    }


def _concat_failed_column_names(failure_flags: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",",
        *[
            F.when(is_unparseable, name)
            for name, is_unparseable in failure_flags.items()
        ],
    )


def find_unparseable_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that have a parse failure, with the names of the failed columns."""
    invalid_df = materialize(
        raw_lines.filter(
            functools.reduce(operator.or_, _parse_failure_flags(raw_lines).values())
        )
    )
    return invalid_df.withColumn(
        UNREADABLE_COL, _concat_failed_column_names(_parse_failure_flags(invalid_df))
    )


def convert_lines(raw_lines: DataFrame) -> DataFrame:
    """Return typed lines with calendar columns and the names of unparseable columns (null if none)."""
    missing_flags = F.struct(
        *[
            parsing.is_missing(F.col(field.name)).alias(field.name)
            for field in _CONVERTED_FIELDS
        ]
    )
    typed_df = conform_to_schema(
        raw_lines.withColumn("_missing", missing_flags), schemas.LINES, "registry lines"
    )
    failed_columns = _concat_failed_column_names(
        {
            field.name: F.col(field.name).isNull() & ~F.col("_missing")[field.name]
            for field in _CONVERTED_FIELDS
        }
    )
    calendar_exprs = calendar_parts(F.col(C.DATE))
    flagged_df = typed_df.withColumns(
        {**calendar_exprs, UNREADABLE_COL: failed_columns}
    )
    return flagged_df.select(
        *schemas.LINES.names,
        *calendar_exprs,
        F.nullif(UNREADABLE_COL, F.lit("")).alias(UNREADABLE_COL),
    )


def summarize_parse_results(raw_lines: DataFrame) -> DataFrame:
    """Count the parsed, missing and unparseable values in each converted column.

    ``top_unreadable`` is the most frequent unparseable value, which usually points to the cause.
    """
    parse_results = {
        name: F.struct(
            parsing.is_missing(F.col(name)).alias("missing"),
            F.when(is_unparseable, F.col(name).cast("string")).alias("bad_text"),
        )
        for name, is_unparseable in _parse_failure_flags(raw_lines).items()
    }
    counts_df = (
        unpivot_series(raw_lines, parse_results, "column_name")
        .groupBy("column_name", "value.missing", "value.bad_text")
        .count()
    )
    expected_columns_df = create_local_df(
        raw_lines.sparkSession,
        column_name=[field.name for field in _CONVERTED_FIELDS],
        target_type=[field.dataType.simpleString() for field in _CONVERTED_FIELDS],
    )
    count = F.col("count")
    is_missing = F.col("missing")
    is_unparseable = F.col("bad_text").isNotNull()
    most_frequent_failure = F.min(F.when(is_unparseable, F.struct(-count, "bad_text")))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(~is_missing & ~is_unparseable, count)).alias("n_readable"),
        F.sum(F.when(is_missing, count)).alias("n_missing"),
        F.sum(F.when(is_unparseable, count)).alias("n_unreadable"),
        most_frequent_failure["bad_text"].alias("top_unreadable"),
    )
    return expected_columns_df.join(totals_df, "column_name", "left").fillna(0)
