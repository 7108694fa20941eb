"""The location queries in DuckDB SQL, using brute-force search. For validation on small datasets only."""

from domuscope.queries.preparation_sql import IN_PRICE_RANGE, RESIDENTIAL_LINES


def nearest_zone_sql(alias: str, centres: str = "zone_centres") -> str:
    """Return a correlated subquery for the ID of the zone centre nearest to each row of ``alias``."""
    squared_distance = " + ".join(
        f"pow(({alias}.{axis} - centre.{axis}) / coalesce(nullif({axis}_scale, 0), 1), 2)"
        for axis in ("longitude", "latitude")
    )
    return f"""(
        SELECT arg_min(zone_id, ({squared_distance}, zone_id)) FROM {centres} AS centre
        WHERE isfinite({alias}.longitude) AND isfinite({alias}.latitude))"""


_POINTS = f"(SELECT * FROM {RESIDENTIAL_LINES} WHERE longitude + latitude IS NOT NULL)"


def _axis_scale_sql(axis: str, source: str) -> str:
    return (
        f"(SELECT if(min({axis}) = max({axis}), 1, stddev_pop({axis})) FROM {source})"
    )


STANDARDIZED_COORDINATES = f"""
    WITH points AS {_POINTS}
    SELECT id_mutation, longitude, latitude,
        (longitude + 0 * latitude - (SELECT favg(longitude) FROM points))
            / {_axis_scale_sql("longitude", "points")} AS longitude_z,
        (latitude + 0 * longitude - (SELECT favg(latitude) FROM points))
            / {_axis_scale_sql("latitude", "points")} AS latitude_z
    FROM {RESIDENTIAL_LINES}"""

ZONE_MAP = f"""
    SELECT zone_id, count(longitude) AS n_points,
        avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude,
        min(longitude) AS min_longitude, max(longitude) AS max_longitude,
        min(latitude) AS min_latitude, max(latitude) AS max_latitude,
        avg(valeur_fonciere) FILTER ({IN_PRICE_RANGE}) AS mean_price
    FROM (SELECT zone_id FROM zone_centres)
    LEFT JOIN (SELECT *, {nearest_zone_sql("point")} AS zone_id FROM {_POINTS} AS point) USING (zone_id)
    GROUP BY zone_id"""

_KMEANS_ITERATION_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT zone_id, coalesce(x, longitude) AS longitude, coalesce(y, latitude) AS latitude,
            longitude_scale, latitude_scale, coalesce(members, 0) AS points_before
        FROM step_{step} LEFT JOIN (
            SELECT zone_id, avg(longitude) AS x, avg(latitude) AS y, count(*) AS members
            FROM (SELECT *, {nearest_zone_sql("points", f"step_{step}")} AS zone_id FROM points)
            GROUP BY zone_id) USING (zone_id))""" for step in range(11))

REFINED_CENTRES = f"""
    WITH points AS MATERIALIZED (SELECT longitude, latitude FROM {_POINTS}),
        step_0 AS (FROM zone_centres), {_KMEANS_ITERATION_CTES}
    SELECT zone_id, step_10.longitude, step_10.latitude, step_11.points_before AS n_points
    FROM step_10 JOIN step_11 USING (zone_id)"""

COMPARABLE_SALES = f"""
    WITH sold AS (
        SELECT DISTINCT id_mutation, valeur_fonciere, longitude, latitude FROM {_POINTS}
        WHERE {IN_PRICE_RANGE}),
    points AS MATERIALIZED (
        SELECT *, {_axis_scale_sql("longitude", "sold")} AS width, {_axis_scale_sql("latitude", "sold")} AS height
        FROM sold),
    nearest AS (
        SELECT request_id, (
            SELECT min({{
                distance: sqrt(pow((asked.longitude - points.longitude) / width, 2)
                    + pow((asked.latitude - points.latitude) / height, 2)),
                id_mutation: id_mutation, valeur_fonciere: valeur_fonciere}}, 5)
            FROM points) AS sales
        FROM (SELECT DISTINCT request_id, longitude, latitude FROM price_requests) AS asked
        WHERE isfinite(longitude) AND isfinite(latitude))
    SELECT request_id, neighbour_rank::INTEGER AS neighbour_rank,
        sale.id_mutation, sale.valeur_fonciere, sale.distance
    FROM (
        SELECT request_id, generate_subscripts(sales, 1) AS neighbour_rank, unnest(sales) AS sale
        FROM nearest)"""
