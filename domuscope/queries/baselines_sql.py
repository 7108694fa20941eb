"""The baseline queries in DuckDB SQL."""

from domuscope.queries.preparation_sql import (
    IN_PRICE_RANGE,
    IS_TEST_SALE,
    RESIDENTIAL_LINES,
)

_SPLIT_LINES = f"""(
    SELECT *, valeur_fonciere AS price, {IS_TEST_SALE} AS is_test,
        CASE WHEN NOT is_test THEN valeur_fonciere END AS known_price
    FROM {RESIDENTIAL_LINES} WHERE {IN_PRICE_RANGE})"""

BASELINE_RANKING = f"""
    WITH guesses AS (
        SELECT price, avg(known_price) OVER () AS overall_mean,
            coalesce(
                CASE WHEN code_commune IS NOT NULL
                    THEN avg(known_price) OVER (PARTITION BY code_commune) END,
                overall_mean) AS commune_mean,
            coalesce(
                CASE WHEN nombre_pieces_principales IS NOT NULL
                    THEN avg(known_price) OVER (PARTITION BY nombre_pieces_principales) END,
                overall_mean) AS rooms_mean
        FROM {_SPLIT_LINES} QUALIFY is_test)
    SELECT model, count(*) AS n_test, avg(pow(price - guess, 2)) AS mse,
        1 - mse / nullif(var_pop(price), 0) AS r2,
        row_number() OVER (ORDER BY mse, model)::INTEGER AS model_rank
    FROM (UNPIVOT guesses ON COLUMNS(* EXCLUDE (price)) INTO NAME model VALUE guess) GROUP BY model"""

_BUILT_AREA_PREDICTIONS = f"""(
    WITH sized AS (SELECT *, surface_reelle_bati AS area FROM {_SPLIT_LINES} WHERE area IS NOT NULL),
    line AS (
        SELECT if(min(area) = max(area), 0, regr_slope(price, area)) AS slope,
            avg(price) - slope * avg(area) AS intercept
        FROM sized WHERE NOT is_test)
    SELECT * FROM (
        SELECT price, (SELECT intercept FROM line) + (SELECT slope FROM line) * area AS guess
        FROM sized WHERE is_test)
    WHERE guess IS NOT NULL)"""

PRICE_BANDS = f"""
    SELECT floor(price / 50000)::BIGINT AS actual_band, floor(guess / 50000)::BIGINT AS predicted_band,
        count(*) AS n, avg(price) AS mean_actual, avg(guess) AS mean_predicted
    FROM {_BUILT_AREA_PREDICTIONS} GROUP BY ALL"""

RESIDUAL_HISTOGRAM = f"""
    WITH errors AS MATERIALIZED (SELECT price - guess AS residual FROM {_BUILT_AREA_PREDICTIONS}),
    shape AS (
        SELECT min(residual) AS low, max(residual) - min(residual) AS extent,
            stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
        FROM errors HAVING extent > 0),
    bins AS (
        SELECT *, low + extent * (bin_no + 0.5) / 50 AS midpoint
        FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM shape))
    SELECT bin_no, midpoint,
        (SELECT count(*) FROM errors WHERE least(floor(50 * (residual - low) / extent), 49) = bin_no)
            AS n,
        (SELECT avg(exp(-pow((midpoint - residual) / bandwidth, 2) / 2)) FROM errors)
            / bandwidth / sqrt(2 * pi()) AS density
    FROM bins"""
