"""Stateful streaming aggregation that tracks the latest release of each sale."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from domuscope import columns as C
from domuscope.functions.registry import is_residential
from domuscope.runtime import ship_package

_TOTALS_SCHEMA = "n_lines long, n_dwelling_lines long, price double"
_STATE_SCHEMA = f"moments array<long>, {_TOTALS_SCHEMA}"
_OUTPUT_SCHEMA = f"{C.SALE} string, moment long, n_releases long, {_TOTALS_SCHEMA}"
_NULL_TIMESTAMP_SENTINEL = -(1 << 62)


def track_latest_releases(lines: DataFrame) -> DataFrame:
    """Emit the running release count and latest release totals for each sale in a micro-batch of typed revision ``lines``.

    The state of each sale holds its release timestamps and those totals. Lines are pre-aggregated before the shuffle.
    """
    ship_package(lines.sparkSession)
    line_metrics = lines.select(
        C.SALE,
        F.coalesce(
            F.unix_micros(F.col(C.PUBLISHED_AT).cast("timestamp")),
            F.lit(_NULL_TIMESTAMP_SENTINEL),
        ).alias("moment"),
        F.lit(1).cast("long").alias("n_lines"),
        is_residential().eqNullSafe(True).cast("long").alias("n_dwelling_lines"),
        F.col(C.PRICE).alias("price"),
    )
    latest_releases = (
        line_metrics.mapInArrow(_aggregate_releases, line_metrics.schema)
        .groupBy(C.SALE)
        .applyInPandasWithState(
            _update_sale_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    published_at = F.timestamp_micros(
        F.nullif("moment", F.lit(_NULL_TIMESTAMP_SENTINEL))
    ).cast(lines.schema[C.PUBLISHED_AT].dataType)
    return latest_releases.withColumn("moment", published_at).withColumnsRenamed(
        {"moment": C.PUBLISHED_AT, "price": C.PRICE}
    )


def _aggregate_releases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aggregations = [("n_lines", "sum"), ("n_dwelling_lines", "sum"), ("price", "max")]
    for batch in batches:
        releases = pa.Table.from_batches([batch]).group_by(
            [C.SALE, "moment"], use_threads=False
        )
        yield from releases.aggregate(aggregations).rename_columns(
            batch.column_names
        ).to_batches()


def _update_sale_state(
    key: tuple, pieces: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_timestamps, n_lines, n_dwelling_lines, price = state.getOption or (
        [],
        0,
        0,
        None,
    )
    timestamps = set(stored_timestamps)
    for pdf in pieces:
        for row in pdf.itertuples():
            latest_timestamp = max(timestamps, default=row.moment)
            timestamps.add(row.moment)
            if row.moment > latest_timestamp:
                n_lines, n_dwelling_lines, price = 0, 0, None
            if row.moment >= latest_timestamp:
                n_lines = n_lines + row.n_lines
                n_dwelling_lines = n_dwelling_lines + row.n_dwelling_lines
                price = max(filter(pd.notna, (price, row.price)), default=None)
    state.update((sorted(timestamps), n_lines, n_dwelling_lines, price))
    totals = {"n_lines": n_lines, "n_dwelling_lines": n_dwelling_lines, "price": price}
    yield pd.DataFrame(
        [
            {
                C.SALE: key[0],
                "moment": max(timestamps),
                "n_releases": len(timestamps),
                **totals,
            }
        ],
        dtype=object,
    )
