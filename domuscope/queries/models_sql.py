"""The feature table and brute-force k-NN regression in DuckDB SQL."""

from domuscope.profiles import STUDY_PROFILE
from domuscope.queries.location_sql import nearest_zone_sql
from domuscope.queries.preparation_sql import IS_TEST_SALE, STUDY_TABLE

_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}::DOUBLE, avg({name}) FILTER (NOT is_test) OVER (), 0) AS {name}"
    for name in STUDY_PROFILE.features
)

MODEL_FEATURES = f"""
    SELECT id_mutation, is_test, valeur_fonciere, {_IMPUTED_FEATURES}
    FROM (
        SELECT *, {IS_TEST_SALE} AS is_test, {nearest_zone_sql("prepared")} AS cluster
        FROM {STUDY_TABLE} AS prepared)"""

_SQUARED_DISTANCE = " + ".join(
    f"pow(asked.{name} - known.{name}, 2)" for name in STUDY_PROFILE.features
)

NEAREST_NEIGHBOUR_PRICES = f"""
    WITH examples AS MATERIALIZED ({MODEL_FEATURES})
    SELECT id_mutation, valeur_fonciere, list_avg([row[2] FOR row IN nearest]) AS prediction,
        sqrt(list_max([row[3] FOR row IN nearest])) AS last_distance
    FROM (
        SELECT id_mutation, valeur_fonciere, (
            SELECT min([round(square, 6), price, square], 5)
            FROM (
                SELECT {_SQUARED_DISTANCE} AS square, known.valeur_fonciere AS price
                FROM examples AS known WHERE NOT known.is_test)) AS nearest
        FROM examples AS asked WHERE is_test)"""
