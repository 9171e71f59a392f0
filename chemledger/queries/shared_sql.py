"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\pZ]+"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"

IS_TERMINAL_SQL = "status IN ('COMPLETED', 'FAILED', 'ERROR')"


def strip_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def valid_json_sql(expr: str, json_type: str = "OBJECT") -> str:
    """Build SQL that returns ``expr`` if it is valid JSON of the given type, otherwise null."""
    valid_json = f"CASE WHEN json_valid({expr}) THEN {expr} END"
    return f"CASE WHEN json_type({valid_json}) = '{json_type}' THEN {expr} END"


def json_string_sql(path: str) -> str:
    """Build SQL that extracts the JSON string at ``path`` in ``doc``, or null if not a string."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_timestamp_sql(path: str) -> str:
    """Build SQL that converts the timestamp at ``path`` in ``doc`` to UTC, or null if invalid."""
    expr = f"({json_string_sql(path)})"
    local_ts = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    minutes = f"(try_cast({expr}[-5:-4] AS INT) * 60 + try_cast({expr}[-2:] AS INT))"
    offset = (
        f"CASE {expr}[-6] WHEN '+' THEN {minutes} WHEN '-' THEN -{minutes} ELSE 0 END"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN {local_ts} - to_minutes({offset}) END"


def property_entries_sql(documents: str) -> str:
    """Build a subquery that explodes each document's properties into one row per ``entry``."""
    return f"""(
        SELECT d.*, e.key AS property_name, e.value AS entry,
               NOT json_exists(e.value, '$.value') AS is_bare,
               if(is_bare, json_type(e.value), json_type(e.value, '$.value')) AS kind,
               if(is_bare, e.value ->> '$', e.value ->> '$.value') AS written
        FROM (FROM {documents} WHERE json_type(doc, '$.properties') = 'OBJECT') d,
             json_each(d.doc -> '$.properties') e)"""


def property_values_sql(documents: str) -> str:
    """Build a subquery that parses property values and units, skipping unsupported entries."""
    return rf"""(
        SELECT *, if(kind = 'BOOLEAN', (written = 'true')::DOUBLE, try_cast(written AS DOUBLE))
                   AS property_value,
               if(json_type(entry, '$.units') = 'VARCHAR', entry ->> '$.units', NULL) AS units
        FROM {property_entries_sql(documents)}
        WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
           OR NOT is_bare AND (kind = 'NULL' OR kind = 'VARCHAR'
               AND regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))"""


def merged_store_sql(
    documents: str,
    calculations: str = "calculations",
    properties: str = "calc_properties",
) -> str:
    """Build CTEs that upsert ``documents`` into the store in ``version`` order and flatten it."""
    metadata_columns = ("smiles", "inchi", "formula", "calculation_type")
    return f"""
        versions AS (FROM {documents}),
        oldest AS (FROM versions QUALIFY version = min(version) OVER (PARTITION BY id)),
        newest AS (FROM versions QUALIFY version = max(version) OVER (PARTITION BY id)),
        described AS (
            FROM {calculations} UNION ALL
            SELECT id, {", ".join(metadata_columns)}, status, submission_time, completion_time
            FROM oldest ANTI JOIN {calculations} USING (id)),
        merged_values AS (
            FROM {properties} WHERE calculation_id NOT IN (SELECT id FROM newest) UNION ALL
            SELECT id, property_name, property_value, units FROM {property_values_sql("newest")}),
        merged AS (
            SELECT d.* REPLACE (
                if(n.id IS NULL, d.status, n.status) AS status,
                if(n.id IS NULL, d.completion_time, n.completion_time) AS completion_time)
            FROM described d LEFT JOIN newest n ON d.id = n.id),
        flat_store AS (
            SELECT * EXCLUDE (calculation_id)
            FROM merged LEFT JOIN merged_values ON id = calculation_id)"""


def store_summary_sql(calculations: str, properties: str) -> str:
    """Build a query that returns a one-row summary of the store."""
    return f"""
    SELECT count(*) AS total, count(*) FILTER (status = 'COMPLETED') AS completed,
           count(*) FILTER (status IN ('FAILED', 'ERROR')) AS failed,
           count(*) FILTER (NOT {IS_TERMINAL_SQL}) AS pending,
           (SELECT count(*) FROM {properties}) AS property_rows,
           (list(id ORDER BY completion_time DESC NULLS LAST, id)
               FILTER (status = 'COMPLETED'))[:5] AS recent_ids,
           CASE WHEN count(*) FILTER (status = 'COMPLETED') > 0 THEN (
               SELECT coalesce(string_agg(DISTINCT property_name, ', ' ORDER BY property_name), '')
               FROM {properties}) END AS property_names
    FROM {calculations}"""


def standard_aggregate_sql(name: str, units: str = "eV", aggregate: str = "max") -> str:
    """Build SQL that aggregates the finite values of one property in the given units."""
    return (
        f"{aggregate}(property_value) FILTER (property_name = '{name}' AND units = '{units}' "
        f"AND isfinite(property_value)) AS {name}"
    )


STRIPPED_LINE_SQL = strip_sql("line")

DOCUMENT_FIELDS_SQL = f"""
    {json_string_sql("metadata.smiles")} AS smiles,
    {json_string_sql("metadata.inchi")} AS inchi,
    {json_string_sql("metadata.formula")} AS formula,
    {json_string_sql("calculation.type")} AS calculation_type,
    {json_timestamp_sql("submission_time")} AS submission_time,
    {json_timestamp_sql("completion_time")} AS completion_time"""

SCREENED_CTE = rf"""
    screened AS (
        SELECT *, CASE
            WHEN NOT regexp_full_match(smiles, '[A-Za-z0-9()\[\].=#$:/\\@+%*-]*')
                THEN 'illegal_character'
            WHEN len(string_split(smiles, '(')) <> len(string_split(smiles, ')'))
                THEN 'unbalanced_parentheses'
            WHEN len(string_split(smiles, '[')) <> len(string_split(smiles, ']'))
                THEN 'unbalanced_brackets' END AS reject_reason
        FROM (SELECT mol_id, run_id, {STRIPPED_LINE_SQL} AS smiles FROM smiles_lines)
        WHERE smiles <> '')"""

BATCHED_CTE = f"""{SCREENED_CTE},
    batched AS (
        SELECT screened.*, coalesce(calc_type, 'dft') AS calc_type,
               row_number() OVER (PARTITION BY run_id ORDER BY mol_id) AS position,
               ceil(position / if(batch_size >= 1, batch_size, 10))::BIGINT AS batch_no
        FROM screened LEFT JOIN runs USING (run_id))"""

WRITTEN_ATOMS_CTE = rf"""{SCREENED_CTE},
    written_atoms AS (
        SELECT mol_id, upper(letters[1]) || letters[2:] AS symbol, count(*) AS n
        FROM (SELECT mol_id, regexp_extract(token, '^\[?\d*([A-Za-z][a-z]?)', 1) AS letters
              FROM screened,
                   unnest(regexp_extract_all(smiles, '\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops]')) t(token)
              WHERE reject_reason IS NULL)
        WHERE letters NOT IN ('', 'H', 'h') GROUP BY ALL)"""

NAMED_ATOMS_CTE = """
    named_atoms AS (
        SELECT atoms.*, coalesce(symbol, 'X') AS symbol, atomic_mass, covalent_radius
        FROM atoms LEFT JOIN elements USING (atomic_number))"""

STRUCTURES_CTE = f"""{NAMED_ATOMS_CTE},
    geometries AS (
        SELECT mol_id, count(*)::INT AS n_atoms, list(symbol ORDER BY atom_idx) AS symbols,
               list(atomic_number ORDER BY atom_idx) AS atomic_numbers,
               list([x, y, z] ORDER BY atom_idx) AS positions
        FROM named_atoms GROUP BY mol_id),
    formulas AS (
        SELECT mol_id, string_agg(symbol || if(n > 1, n::VARCHAR, ''), ''
                                  ORDER BY symbol <> 'C', symbol <> 'H', symbol) AS formula
        FROM (SELECT mol_id, symbol, count(*) AS n FROM named_atoms GROUP BY ALL) GROUP BY ALL)"""

POLLS_CTE = f"""
    polls AS (
        SELECT *, if(doc IS NULL, 'ERROR', coalesce({json_string_sql("status")}, 'UNKNOWN')) AS status
        FROM (SELECT DISTINCT *, {valid_json_sql("body")} AS doc FROM responses)),
    endings AS (FROM polls WHERE {IS_TERMINAL_SQL} QUALIFY seq = min(seq) OVER (PARTITION BY job_id))"""

QUEUED_RESPONSES_SQL = f"""(
    SELECT job_id AS id, seq AS version, status, doc, {DOCUMENT_FIELDS_SQL}
    FROM endings SEMI JOIN pending_jobs USING (job_id))"""

CHECKED_FILES_CTE = rf"""
    parsed_files AS (
        SELECT *, string_split(path, '/')[-1] AS name, {valid_json_sql("content")} AS doc,
               CASE coalesce(json_type(doc, '$.job_id'), 'NULL') WHEN 'NULL' THEN name[:-6]
                    WHEN 'DOUBLE' THEN NULL ELSE doc ->> '$.job_id' END AS id_text,
               CASE WHEN doc IS NULL THEN 'corrupt'
                    WHEN regexp_full_match(id_text, '[0-9]{{1,18}}') THEN 'ok'
                    ELSE 'bad_id' END AS verdict
        FROM result_files
        WHERE suffix(path, '.json') AND NOT suffix(path, '_submit.json')
          AND string_split(path, '/')[-1] <> 'pending_jobs.json'),
    checked_files AS (
        SELECT *, {json_string_sql("status")} AS status, {DOCUMENT_FIELDS_SQL}
        FROM (SELECT path, verdict, row_number() OVER (ORDER BY modified_at, path) AS version,
                     if(verdict = 'ok', id_text, NULL)::BIGINT AS id,
                     if(verdict = 'ok', doc, NULL) AS doc
              FROM parsed_files)),
    good_files AS (FROM checked_files WHERE verdict = 'ok')"""

MEASUREMENTS_CTE = """
    measurements AS (
        FROM calculations JOIN calc_properties ON id = calculation_id
        WHERE status = 'COMPLETED' AND smiles IS NOT NULL AND isfinite(property_value))"""
