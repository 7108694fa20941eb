"""DuckDB SQL queries for price request features and feature drift."""

from domuscope.profiles import PRICE_FEATURES
from domuscope.queries.location_sql import nearest_zone_sql
from domuscope.queries.preparation_sql import (
    FILLED_INDICATORS,
    LAND_CLASSES,
    TRANSFORMED_SIZES,
    TRAINING_TABLE,
    date,
)

_FINITE_AREAS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} ELSE {0 if name in LAND_CLASSES else 'NULL'} END AS {name}"
    for name in ("surface_reelle_bati", "surface_terrain", *LAND_CLASSES)
)

REQUEST_FEATURES = f"""
    SELECT request_id, code_type_local, code_commune, {TRANSFORMED_SIZES},
        surface_jardins, surface_terres, surface_terrain_agrement, surface_terrain_autre,
        year({date("date_mutation")})::INTEGER AS annee_mutation,
        month({date("date_mutation")})::INTEGER AS mois_mutation,
        diplome, niveau_vie, taux_activite, medecin, ecole, transport_commun,
        {nearest_zone_sql("asked")} AS cluster
    FROM (SELECT DISTINCT * REPLACE ({_FINITE_AREAS}) FROM price_requests) AS asked
    LEFT JOIN {FILLED_INDICATORS} USING (code_commune)"""

_DRIFT_FEATURES = [name for name in PRICE_FEATURES if name != "cluster"]
_DRIFT_VALUES = ", ".join(
    f"coalesce({name}, 0)::DOUBLE" if name in LAND_CLASSES else f"{name}::DOUBLE"
    for name in _DRIFT_FEATURES
)

REQUEST_DRIFT = f"""
    WITH long_form AS (
        SELECT unnest({_DRIFT_FEATURES}) AS feature, unnest([{_DRIFT_VALUES}]) AS v, true AS sold FROM ({TRAINING_TABLE})
        UNION ALL
        SELECT unnest({_DRIFT_FEATURES}), unnest([{_DRIFT_VALUES}]), false FROM ({REQUEST_FEATURES})
    ), shares AS (
        SELECT *, min(v) FILTER (sold) OVER whole AS lowest, max(v) FILTER (sold) OVER whole AS highest,
            count(v) FILTER (sold) OVER so_far / nullif(count(v) FILTER (sold) OVER whole, 0)
            - count(v) FILTER (NOT sold) OVER so_far / nullif(count(v) FILTER (NOT sold) OVER whole, 0) AS gap
        FROM long_form
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY v)
    )
    SELECT feature, count(v) FILTER (sold) AS n_training, count(*) FILTER (sold AND v IS NULL) AS n_training_null,
        count(v) FILTER (NOT sold) AS n_requests, count(*) FILTER (NOT sold AND v IS NULL) AS n_requests_null,
        avg(v) FILTER (sold) AS training_mean, avg(v) FILTER (NOT sold) AS request_mean,
        count(*) FILTER (v < lowest) AS n_below, count(*) FILTER (v > highest) AS n_above, max(abs(gap)) AS ks_distance
    FROM (SELECT unnest({_DRIFT_FEATURES}) AS feature) LEFT JOIN shares USING (feature)
    GROUP BY feature"""
