"""DuckDB SQL versions of the preparation queries, run against views named after the input tables.

The queries deliberately use simple subqueries and pairwise joins, so that they are independent
of the Spark implementation they validate.
"""


def number(text: str) -> str:
    """Build a SQL expression that parses ``text`` as a double."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]{{1,15}}([.,][0-9]+)? *')
        THEN TRY_CAST(replace(trim({text}, ' '), ',', '.') AS DOUBLE) END"""


def whole_number(text: str) -> str:
    """Build a SQL expression that parses ``text`` as an integer."""
    return f"""CASE WHEN NOT regexp_matches({text}, '[.,][0-9]*[1-9]')
        THEN TRY_CAST({number(text)} AS INTEGER) END"""


def date(text: str) -> str:
    """Build a SQL expression that parses ``text`` as a date."""
    return f"""CASE WHEN regexp_full_match({text}, '(19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
        THEN TRY_CAST({text} AS DATE) END"""


def typed_lines_sql(source: str, extra_columns: str = "") -> str:
    """Build a query that casts the raw lines in ``source`` to their declared types."""
    return f"""
    SELECT id_mutation, {date("raw.date_mutation")} AS date_mutation, nature_mutation,
        {number("raw.valeur_fonciere")} AS valeur_fonciere, code_commune, adresse_code_voie,
        {number("raw.longitude")} AS longitude, {number("raw.latitude")} AS latitude,
        {whole_number("raw.code_type_local")} AS code_type_local,
        {whole_number("raw.nombre_pieces_principales")} AS nombre_pieces_principales,
        code_nature_culture, nature_culture,
        {number("raw.surface_reelle_bati")} AS surface_reelle_bati,
        {number("raw.surface_terrain")} AS surface_terrain {extra_columns}
    FROM {source} AS raw"""


LINES = f"({typed_lines_sql('mutation_lines')})"
RESIDENTIAL_LINES = f"(SELECT * FROM {LINES} WHERE code_type_local IN (1, 2))"

IS_DWELLING = "code_type_local IN (1, 2) AND code_nature_culture IN ('S', '')"
IS_ORDINARY_SALE = "nature_mutation IN ('Vente', 'Adjudication', 'Echange')"
IN_PRICE_RANGE = "valeur_fonciere > 1000 AND valeur_fonciere < 1300000"
IN_KNOWN_COMMUNE = "code_commune IN (SELECT code_commune FROM commune_indicators)"
IS_TEST_SALE = "('0x' || md5('42:' || id_mutation)[1:8])::BIGINT < 0.2 * 4294967296"
CLAMPED_ROOMS = """CASE WHEN nombre_pieces_principales > 10 THEN 10
    WHEN nombre_pieces_principales = 0 THEN 1 ELSE nombre_pieces_principales END"""
TRANSFORMED_SIZES = f"""{CLAMPED_ROOMS} AS nombre_pieces_principales,
    CASE WHEN surface_reelle_bati > -1 THEN ln(1 + surface_reelle_bati) END AS surface_reelle_bati,
    CASE WHEN surface_terrain > -1 THEN ln(1 + least(surface_terrain, 6000)) END AS surface_terrain"""

DWELLING_COLUMNS = """id_mutation, code_type_local, date_mutation, valeur_fonciere, code_commune,
    longitude, latitude, nombre_pieces_principales, surface_reelle_bati, surface_terrain"""
STUDY_COLUMNS = f"{DWELLING_COLUMNS}, adresse_code_voie"

LAND_CLASSES = {
    "surface_terres": "code_nature_culture = 'T'",
    "surface_jardins": "code_nature_culture = 'J'",
    "surface_terrain_agrement": "code_nature_culture = 'AG'",
    "surface_terrain_autre": "code_nature_culture NOT IN ('T', 'J', 'AG')",
}
INDICATOR_TYPES = {
    "niveau_vie": "INTEGER",
    "taux_activite": "DOUBLE",
    "transport_commun": "DOUBLE",
    "population": "INTEGER",
    "diplome": "DOUBLE",
    "ecole": "INTEGER",
    "medecin": "INTEGER",
}
FILLED_INDICATORS = f"""(
    SELECT code_commune, libelle,
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in INDICATOR_TYPES)}
    FROM commune_indicators)"""

ELIGIBLE_LINES = f"""(
    SELECT * FROM {LINES}
    QUALIFY {IS_ORDINARY_SALE} AND code_type_local BETWEEN 1 AND 3
        AND bool_or(code_type_local = 1) OVER (PARTITION BY id_mutation)
            <> bool_or(code_type_local = 2) OVER (PARTITION BY id_mutation))"""


def land_sums_sql(lines: str, columns: str) -> str:
    """Build a query for the labelled dwelling count and four land area totals of each sale."""
    land_sum_exprs = ", ".join(
        f"""land * nullif((SELECT count(*) FROM source WHERE source.id_mutation = totals.id_mutation
            AND code_type_local = 3 AND {predicate}), 0) AS {name}"""
        for name, predicate in LAND_CLASSES.items()
    )
    return f"""(
    WITH source AS MATERIALIZED {lines},
    totals AS (
        SELECT id_mutation, count(*) AS n_dwellings, fsum(surface_terrain ORDER BY surface_terrain) AS land
        FROM (SELECT DISTINCT {columns}, nature_culture FROM source WHERE {IS_DWELLING})
        GROUP BY ALL)
    SELECT id_mutation, n_dwellings, {land_sum_exprs} FROM totals)"""


def dwellings_sql(lines: str, columns: str = DWELLING_COLUMNS) -> str:
    """Build a query for the distinct dwellings in the typed relation ``lines``, with their land area totals."""
    return f"""(
    SELECT * EXCLUDE (n_dwellings)
    FROM (SELECT DISTINCT {columns} FROM {lines} WHERE {IS_DWELLING})
    JOIN {land_sums_sql(lines, columns)} USING (id_mutation))"""


def modelling_table_sql(
    source: str, indicators: str = FILLED_INDICATORS, study: bool = False
) -> str:
    """Build the modelling table query for the dwellings in ``source``."""
    land_sum_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" if study else name for name in LAND_CLASSES
    )
    extra_columns = ", date_trunc('month', date_mutation)::DATE AS annee_mois_mutation, adresse_code_voie"
    return f"""(
    SELECT id_mutation, code_type_local, valeur_fonciere, code_commune,
        coalesce(longitude, avg(longitude) OVER ()) AS longitude,
        coalesce(latitude, avg(latitude) OVER ()) AS latitude,
        {TRANSFORMED_SIZES}, {land_sum_exprs}, {", ".join(INDICATOR_TYPES)},
        year(date_mutation)::INTEGER AS annee_mutation,
        month(date_mutation)::INTEGER AS mois_mutation {extra_columns if study else ""}
    FROM {source} JOIN {indicators} USING (code_commune)
    WHERE valeur_fonciere IS NOT NULL
    QUALIFY {IN_PRICE_RANGE})"""


DWELLINGS = dwellings_sql(LINES)
ELIGIBLE_DWELLINGS = dwellings_sql(ELIGIBLE_LINES, STUDY_COLUMNS)
TRAINING_TABLE = modelling_table_sql(DWELLINGS)
STUDY_TABLE = modelling_table_sql(ELIGIBLE_DWELLINGS, study=True)

_COLUMN_PARSERS = {
    "code_type_local": ("int", whole_number),
    "date_mutation": ("date", date),
    "latitude": ("double", number),
    "longitude": ("double", number),
    "nombre_pieces_principales": ("int", whole_number),
    "surface_reelle_bati": ("double", number),
    "surface_terrain": ("double", number),
    "valeur_fonciere": ("double", number),
}
_INVALID_COLUMN_NAMES = ", ".join(
    f"CASE WHEN trim(raw.{name}, ' ') <> '' AND {parser(f'raw.{name}')} IS NULL THEN '{name}' END"
    for name, (_, parser) in _COLUMN_PARSERS.items()
)

CONVERTED_LINES = f"""
    SELECT * EXCLUDE (names), year(date_mutation)::INTEGER AS annee_mutation,
        month(date_mutation)::INTEGER AS mois_mutation,
        date_trunc('month', date_mutation)::DATE AS annee_mois_mutation,
        nullif(names, '') AS unreadable_columns
    FROM ({typed_lines_sql("mutation_lines", f", concat_ws(',', {_INVALID_COLUMN_NAMES}) AS names")})"""

PARSE_COUNTS_BY_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{target_type}' AS target_type, count(*) AS n_rows,
        count({parser(name)}) AS n_readable,
        count(*) FILTER (coalesce(trim({name}, ' '), '') = '') AS n_missing,
        n_rows - n_readable - n_missing AS n_unreadable,
        (SELECT {name} FROM mutation_lines WHERE trim({name}, ' ') <> '' AND {parser(name)} IS NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_unreadable
    FROM mutation_lines""" for name, (target_type, parser) in _COLUMN_PARSERS.items())

SALE_ELIGIBILITY = f"""
    SELECT id_mutation, count(*) AS n_lines,
        count(DISTINCT code_type_local) FILTER (code_type_local IN (1, 2))::INTEGER
            AS n_dwelling_types,
        CASE WHEN n_dwelling_types = 1
            THEN count(*) FILTER (code_type_local BETWEEN 1 AND 3 AND {IS_ORDINARY_SALE})
            ELSE 0 END AS n_eligible_lines,
        CASE WHEN n_dwelling_types = 0 THEN 'no_dwelling' WHEN n_dwelling_types = 2 THEN 'mixed_types'
            WHEN n_eligible_lines = 0 THEN 'other_nature' ELSE 'eligible' END AS status
    FROM {LINES} GROUP BY id_mutation"""

SINGLE_DWELLING_SALES = f"""
    SELECT * FROM (
        SELECT DISTINCT {STUDY_COLUMNS} FROM {ELIGIBLE_LINES}
        WHERE code_type_local < 3 AND coalesce(code_nature_culture, '') IN ('S', ''))
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1"""

OUTBUILDING_PAIRS = f"""
    SELECT homes.*, annexes.id_mutation IS NOT NULL AS has_outbuilding,
        annexes.code_nature_culture AS outbuilding_use, annexes.surface_terrain AS outbuilding_land
    FROM (
        SELECT DISTINCT id_mutation, code_type_local, nombre_pieces_principales, surface_reelle_bati,
            surface_terrain
        FROM {LINES} WHERE {IS_DWELLING}) AS homes
    LEFT JOIN (SELECT * FROM {LINES} WHERE code_type_local = 3) AS annexes
        ON homes.id_mutation = annexes.id_mutation"""

_OUTBUILDING_LAND_SUMS = ", ".join(
    f"sum(surface_terrain) FILTER (code_type_local = 3 AND {predicate}) AS {name}"
    for name, predicate in LAND_CLASSES.items()
)

OUTBUILDING_LAND = f"""
    SELECT id_mutation, count(*) FILTER (code_type_local = 3) AS n_outbuilding_lines, {_OUTBUILDING_LAND_SUMS}
    FROM {LINES} GROUP BY id_mutation HAVING bool_or({IS_DWELLING})"""

_LINE_OUTCOMES = (
    "other_use",
    "no_use",
    "unknown_commune",
    "no_price",
    "out_of_range",
    "kept",
)

LOSSES_BY_COMMUNE = f"""
    SELECT code_commune, libelle, count(*) AS n_lines,
        {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _LINE_OUTCOMES)}
    FROM (
        SELECT code_commune, libelle, CASE
            WHEN code_nature_culture NOT IN ('S', '') THEN 'other_use'
            WHEN code_nature_culture IS NULL THEN 'no_use'
            WHEN libelle IS NULL THEN 'unknown_commune'
            WHEN valeur_fonciere IS NULL THEN 'no_price'
            WHEN {IN_PRICE_RANGE} THEN 'kept' ELSE 'out_of_range' END AS fate
        FROM {RESIDENTIAL_LINES} LEFT JOIN commune_indicators USING (code_commune))
    GROUP BY code_commune, libelle"""


def _funnel_sql(profile: str, eligible_lines: str, columns: str) -> str:
    stages = {
        "lines": f"SELECT * FROM {LINES}",
        "eligible": f"SELECT * FROM {eligible_lines}",
        "dwelling_lines": f"SELECT * FROM eligible WHERE {IS_DWELLING}",
        "dwellings": f"SELECT DISTINCT {columns} FROM dwelling_lines",
        "enriched": f"SELECT * FROM dwellings WHERE {IN_KNOWN_COMMUNE}",
        "priced": "SELECT * FROM enriched WHERE valeur_fonciere IS NOT NULL",
        "in_range": f"SELECT * FROM priced WHERE {IN_PRICE_RANGE}",
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{profile}' AS profile, '{stage}' AS stage, {position} AS stage_no,
            count(*) AS n_rows, count(DISTINCT id_mutation) AS n_sales FROM {stage}"""
        for position, stage in enumerate(stages, start=1)
    )
    return f"(WITH {', '.join(f'{stage} AS ({query})' for stage, query in stages.items())} {counts_sql})"


PREPARATION_FUNNEL = f"""
    {_funnel_sql("training", LINES, DWELLING_COLUMNS)}
    UNION ALL {_funnel_sql("study", ELIGIBLE_LINES, STUDY_COLUMNS)}"""

HELD_OUT_SALES = f"""
    SELECT id_mutation, count(*) AS n_lines,
        row_number() OVER (ORDER BY md5('42:' || id_mutation), id_mutation)
            <= ceil(count(*) OVER () / 5) AS is_test
    FROM {RESIDENTIAL_LINES} GROUP BY id_mutation"""
