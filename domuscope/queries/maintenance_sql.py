"""The maintenance queries in DuckDB SQL, implemented as full rebuilds instead of incremental updates."""

from domuscope.queries.preparation_sql import (
    DWELLINGS,
    FILLED_INDICATORS,
    INDICATOR_TYPES,
    dwellings_sql,
    number,
    typed_lines_sql,
    whole_number,
)

CURRENT_LINES = """(
    SELECT * FROM (SELECT * FROM mutation_lines UNION ALL BY NAME SELECT * FROM mutation_revisions)
    QUALIFY rank() OVER (PARTITION BY id_mutation ORDER BY published_at DESC NULLS LAST) = 1)"""

DWELLING_CHANGES = f"""
    WITH before AS {DWELLINGS}, after AS {dwellings_sql(f"({typed_lines_sql(CURRENT_LINES)})")}
    SELECT 'removed' AS change_kind, * FROM (FROM before EXCEPT FROM after)
    UNION ALL SELECT 'added', * FROM (FROM after EXCEPT FROM before)"""

_EDITION_VALUES = ", ".join(
    f"coalesce({(number if sql_type == 'DOUBLE' else whole_number)(f'fields[{position}]')}, 0) AS {name}"
    for position, (name, sql_type) in enumerate(INDICATOR_TYPES.items(), start=3)
)

INDICATOR_EDITION = f"""(
    SELECT ({whole_number("fields[1]")})::BIGINT AS code_commune, nullif(fields[2], '') AS libelle,
        {_EDITION_VALUES}
    FROM (
        SELECT line_no, string_split(rtrim(ltrim(raw_line, chr(65279)), chr(13)), ';')
            AS fields
        FROM indicator_csv)
    WHERE len(fields) = 9 AND code_commune IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY line_no DESC) = 1)"""

MERGED_INDICATORS = f"""
    WITH stored AS {FILLED_INDICATORS}, edition AS {INDICATOR_EDITION}
    SELECT *, 'kept' AS change_kind FROM stored ANTI JOIN edition USING (code_commune)
    UNION ALL SELECT *, 'inserted' FROM edition ANTI JOIN stored USING (code_commune)
    UNION ALL SELECT *, 'unchanged' FROM (FROM edition INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated'
        FROM (FROM edition EXCEPT FROM stored) SEMI JOIN stored USING (code_commune)"""
