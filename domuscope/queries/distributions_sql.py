"""The distribution queries in DuckDB SQL, computed from individual values without pre-aggregation."""

from domuscope.queries.preparation_sql import IN_PRICE_RANGE, RESIDENTIAL_LINES

SUMMARY_AGGREGATES = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""


def unpivot_series_sql(source: str, series: dict[str, str]) -> str:
    """Return SQL that unpivots the named expressions into ``series`` and ``value``, dropping nulls."""
    select_list = ", ".join(
        f'({expr})::DOUBLE AS "{name}"' for name, expr in series.items()
    )
    return f"(UNPIVOT (SELECT {select_list} FROM {source}) ON COLUMNS(*) INTO NAME series VALUE value)"


def price_and_land_sql(source: str) -> str:
    """Return SQL for the five price and land area series of ``source``."""
    land_filter = f"{IN_PRICE_RANGE} AND surface_terrain IS NOT NULL"
    return unpivot_series_sql(
        source,
        {
            "price_raw": "valeur_fonciere",
            "price_trimmed": f"CASE WHEN {IN_PRICE_RANGE} THEN valeur_fonciere END",
            "land_raw": f"CASE WHEN {land_filter} THEN surface_terrain END",
            "land_capped": f"CASE WHEN {land_filter} THEN least(surface_terrain, 6000) END",
            "land_log": f"""CASE WHEN {land_filter} AND surface_terrain > -1
                THEN ln(1 + least(surface_terrain, 6000)) END""",
        },
    )


def summary_sql(source: str, series_names: list[str]) -> str:
    """Return SQL for the descriptive statistics of each named series in ``source``."""
    return f"""
    SELECT series, {SUMMARY_AGGREGATES},
        CASE WHEN n >= 3 THEN if(min_value = max_value, 0, skewness(centred)) END AS skewness,
        CASE WHEN n >= 4 THEN if(min_value = max_value, 0, kurtosis(centred)) END AS kurtosis
    FROM (SELECT unnest({series_names}) AS series)
    LEFT JOIN (SELECT *, value - avg(value) OVER (PARTITION BY series) AS centred FROM {source})
        USING (series)
    GROUP BY series"""


_NUMERIC_COLUMNS = [
    "valeur_fonciere",
    "longitude",
    "latitude",
    "nombre_pieces_principales",
    "surface_reelle_bati",
    "surface_terrain",
]
_BUILT_AREAS = unpivot_series_sql(
    f"(SELECT * FROM {RESIDENTIAL_LINES} WHERE {IN_PRICE_RANGE})",
    {
        "raw": "surface_reelle_bati",
        "log": "CASE WHEN surface_reelle_bati > -1 THEN ln(1 + surface_reelle_bati) END",
    },
)

COLUMN_SUMMARY = f"""
    SELECT * RENAME (series AS column_name)
    FROM ({summary_sql(unpivot_series_sql(RESIDENTIAL_LINES, dict(zip(_NUMERIC_COLUMNS, _NUMERIC_COLUMNS))), _NUMERIC_COLUMNS)})"""

PRICE_AND_LAND_HISTOGRAMS = f"""
    WITH members AS {price_and_land_sql(RESIDENTIAL_LINES)},
    ranges AS (
        SELECT series, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin AS high
        FROM members GROUP BY series),
    binned AS (
        SELECT series, least(floor(100 * (value - low) / (high - low)), 99) AS bin_no, value
        FROM members JOIN ranges USING (series))
    SELECT series, bin_no::INTEGER AS bin_no, low + (high - low) * bin_no / 100 AS bin_low,
        low + (high - low) * (bin_no + 1) / 100 AS bin_high, count(value) AS n
    FROM (SELECT *, unnest(range(100)) AS bin_no FROM ranges)
    LEFT JOIN binned USING (series, bin_no) GROUP BY ALL"""


def _densities_sql(source: str) -> str:
    return f"""
    WITH members AS {source},
    curves AS (
        SELECT series, count(*) AS n, min(value) AS low, max(value) - min(value) AS extent,
            stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM members GROUP BY series HAVING extent > 0),
    points AS (
        SELECT *, low + extent * point_no / 199 AS x
        FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves))
    SELECT series, point_no, x, bandwidth,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density,
        density * n * extent / 100 AS scaled_count
    FROM points JOIN members USING (series) GROUP BY series, point_no, x, bandwidth, n, extent"""


PRICE_AND_LAND_DENSITIES = _densities_sql(price_and_land_sql(RESIDENTIAL_LINES))

BUILT_AREA_DENSITIES = (
    f"SELECT * EXCLUDE (scaled_count) FROM ({_densities_sql(_BUILT_AREAS)})"
)

BUILT_AREA_NORMAL_FIT = f"""
    WITH members AS {_BUILT_AREAS},
    fits AS (
        SELECT series, count(*) AS n, min(value) AS low, max(value) - min(value) AS extent,
            avg(value) AS mu, stddev_pop(value) AS sigma,
            quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS middle_half,
            least(50, if(middle_half = 0, floor(sqrt(n)), ceil(extent / (2 * middle_half / cbrt(n)))))
                ::INTEGER AS bins
        FROM members GROUP BY series HAVING extent > 0),
    counts AS (
        SELECT series, least(floor(bins * (value - low) / extent), bins - 1) AS bin_no,
            count(*) AS found
        FROM members JOIN fits USING (series) GROUP BY ALL)
    SELECT series, bin_no::INTEGER AS bin_no, low + extent * (bin_no + 0.5) / bins AS midpoint,
        coalesce(found, 0) AS n_values, n_values / (n * extent / bins) AS density, mu, sigma,
        exp(-pow((midpoint - mu) / sigma, 2) / 2) / sigma / sqrt(2 * pi()) AS normal_density
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM fits) LEFT JOIN counts USING (series, bin_no)"""
