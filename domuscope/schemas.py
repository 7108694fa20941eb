"""Input schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from domuscope import columns as C

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINES = _build_schema(
    {
        C.SALE: _TEXT,
        C.DATE: DateType(),
        C.NATURE: _TEXT,
        C.PRICE: _DOUBLE,
        C.COMMUNE: _LONG,
        C.STREET: _TEXT,
        C.LONGITUDE: _DOUBLE,
        C.LATITUDE: _DOUBLE,
        C.TYPE: _INT,
        C.ROOMS: _INT,
        C.LAND_USE: _TEXT,
        C.LAND_USE_LABEL: _TEXT,
        C.BUILT_AREA: _DOUBLE,
        C.LAND_AREA: _DOUBLE,
    }
)

RAW_LINES = _build_schema(
    {name: _LONG if name == C.COMMUNE else _TEXT for name in LINES.names}
)

RAW_REVISIONS = StructType([*RAW_LINES, StructField(C.PUBLISHED_AT, TimestampType())])

INDICATORS = _build_schema(
    {
        C.COMMUNE: _LONG,
        C.COMMUNE_NAME: _TEXT,
        C.INCOME: _INT,
        C.ACTIVITY: _DOUBLE,
        C.PUBLIC_TRANSPORT: _DOUBLE,
        C.POPULATION: _INT,
        C.GRADUATES: _DOUBLE,
        C.SCHOOLS: _INT,
        C.DOCTORS: _INT,
    }
)

REQUESTS = _build_schema(
    {
        C.REQUEST: _LONG,
        C.TYPE: _INT,
        C.COMMUNE: _LONG,
        C.BUILT_AREA: _DOUBLE,
        C.ROOMS: _INT,
        C.LONGITUDE: _DOUBLE,
        C.LATITUDE: _DOUBLE,
        C.DATE: _TEXT,
        C.LAND_AREA: _DOUBLE,
        **dict.fromkeys(C.LAND_SUMS, _DOUBLE),
    }
)

TIMED_REQUESTS = StructType([*REQUESTS, StructField(C.RECEIVED_AT, TimestampType())])


def require_columns(
    df: DataFrame, required_columns: Iterable[str], input_name: str
) -> None:
    """Raise :class:`SchemaError` listing any required columns that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{input_name} lack the columns {', '.join(missing_columns)}")
