"""The market queries in DuckDB SQL."""

from domuscope.queries.distributions_sql import (
    SUMMARY_AGGREGATES,
    price_and_land_sql,
    summary_sql,
)
from domuscope.queries.preparation_sql import (
    ELIGIBLE_LINES,
    IN_KNOWN_COMMUNE,
    IN_PRICE_RANGE,
    IS_DWELLING,
    STUDY_COLUMNS,
    CLAMPED_ROOMS,
)

_DWELLINGS = f"""(
    SELECT DISTINCT {STUDY_COLUMNS}, year(date_mutation) AS annee_mutation,
        month(date_mutation)::INTEGER AS mois_mutation,
        date_trunc('month', date_mutation)::DATE AS annee_mois_mutation
    FROM {ELIGIBLE_LINES} WHERE {IS_DWELLING} AND {IN_KNOWN_COMMUNE})"""
_DWELLINGS_IN_PRICE_RANGE = f"(SELECT * FROM {_DWELLINGS} WHERE {IN_PRICE_RANGE})"
_VOLUME_AND_PRICE = (
    "count(id_mutation) AS n_dwellings, avg(valeur_fonciere) AS mean_price"
)

PRICE_AND_LAND_SUMMARY = summary_sql(
    price_and_land_sql(_DWELLINGS),
    ["price_raw", "price_trimmed", "land_raw", "land_capped"],
)

MISSING_VALUES = f"""
    SELECT column_name, total, total / everything AS fraction,
        row_number() OVER (ORDER BY total DESC, column_name)::INTEGER AS missing_rank
    FROM (
        UNPIVOT (
            SELECT count(*) AS everything,
                count(*) - count(COLUMNS(* EXCLUDE (adresse_code_voie, date_mutation)))
            FROM {_DWELLINGS})
        ON COLUMNS(* EXCLUDE (everything)) INTO NAME column_name VALUE total)
    WHERE total > 0"""

MONTHLY_TREND = f"""
    SELECT annee_mois_mutation, {_VOLUME_AND_PRICE} FROM {_DWELLINGS_IN_PRICE_RANGE}
    WHERE date_mutation IS NOT NULL GROUP BY ALL"""

SEASONALITY = f"""
    SELECT mois_mutation, month_label, {_VOLUME_AND_PRICE}
    FROM (
        SELECT unnest(range(1, 13))::INTEGER AS mois_mutation,
            unnest(['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin',
                'Juillet', 'Août', 'Sept', 'Oct', 'Nov', 'Déc']) AS month_label)
    LEFT JOIN {_DWELLINGS_IN_PRICE_RANGE} USING (mois_mutation) GROUP BY ALL"""

PRICES_BY_ROOMS = f"""
    WITH sold AS (SELECT * FROM {_DWELLINGS_IN_PRICE_RANGE} WHERE nombre_pieces_principales IS NOT NULL)
    SELECT 'raw' AS stage, nombre_pieces_principales, {_VOLUME_AND_PRICE} FROM sold GROUP BY ALL
    UNION ALL SELECT 'capped', {CLAMPED_ROOMS}, {_VOLUME_AND_PRICE} FROM sold GROUP BY ALL"""

TOP_COMMUNES = f"""
    SELECT code_commune, libelle, count(*) AS n_dwellings,
        row_number() OVER (ORDER BY count(*) DESC, code_commune)::INTEGER AS commune_rank
    FROM {_DWELLINGS_IN_PRICE_RANGE} JOIN commune_indicators USING (code_commune)
    GROUP BY code_commune, libelle QUALIFY commune_rank <= 15"""

TOP_COMMUNE_TRENDS = f"""
    SELECT code_commune, annee_mois_mutation, {_VOLUME_AND_PRICE}, market_mean_price
    FROM {_DWELLINGS_IN_PRICE_RANGE}
    SEMI JOIN ({TOP_COMMUNES}) USING (code_commune)
    JOIN (SELECT annee_mois_mutation, mean_price AS market_mean_price FROM ({MONTHLY_TREND}))
        USING (annee_mois_mutation)
    GROUP BY ALL"""

PRICES_BY_COMMUNE = f"""
    SELECT code_commune, code_type_local, {SUMMARY_AGGREGATES}
    FROM (SELECT *, valeur_fonciere AS value FROM {_DWELLINGS_IN_PRICE_RANGE}) GROUP BY ALL"""

PRICE_GRID = f"""
    SELECT floor(64 * x)::BIGINT AS cell_x, floor(64 * y)::BIGINT AS cell_y, count(*) AS n_dwellings,
        count(*) FILTER (longitude IS NULL OR latitude IS NULL) AS n_filled,
        avg(valeur_fonciere) AS mean_price
    FROM (
        SELECT *, coalesce(longitude, avg(longitude) OVER ()) AS x,
            coalesce(latitude, avg(latitude) OVER ()) AS y
        FROM {_DWELLINGS} WHERE valeur_fonciere IS NOT NULL)
    WHERE {IN_PRICE_RANGE} AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""
