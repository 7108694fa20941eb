"""Reader for the semicolon-delimited commune indicator file.

Header labels change with every release, so fields are mapped to the declared schema by position.
Fields are not quoted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope import schemas
from domuscope.functions.parsing import parse_whole_number
from domuscope.operators.communes import normalize_indicators
from domuscope.sources.text import strip_bom_and_cr, line_position, read_lines


def read_indicator_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` of the file, with a ``line_no`` sort key that preserves file order."""
    line_no = F.struct("file_path", line_position().alias("position"))
    return read_lines(spark, path).select(line_no.alias("line_no"), "raw_line")


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    fields = F.col("fields")
    rejection_reason = F.when(
        F.size(fields) != len(schemas.INDICATORS), "wrong_field_count"
    ).when(parse_whole_number(fields[0]).isNull(), "bad_commune_code")
    return (
        lines_df.withColumn("line", strip_bom_and_cr(F.col("raw_line")))
        .withColumn("fields", F.split("line", ";"))
        .withColumn("reason", rejection_reason)
    )


def parse_indicators(lines_df: DataFrame) -> DataFrame:
    """Parse the last valid line for each commune. Missing or unparseable indicators default to 0."""
    indicator_columns = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(schemas.INDICATORS.names)
    ]
    deduplicated_df = (
        _validate_lines(lines_df)
        .filter(F.col("reason").isNull())
        .groupBy(parse_whole_number(F.col("fields")[0]).alias(C.COMMUNE))
        .agg(F.max_by("fields", "line_no").alias("fields"))
    )
    return normalize_indicators(deduplicated_df.select(indicator_columns))


def get_rejected_indicator_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection reason, excluding the header and empty lines."""
    header = lines_df.agg(F.min_by("raw_line", "line_no")).scalar()
    is_data = (F.col("line") != "") & (F.col("raw_line") != header)
    return (
        _validate_lines(lines_df)
        .filter(F.col("reason").isNotNull() & is_data)
        .select("raw_line", "reason")
    )
