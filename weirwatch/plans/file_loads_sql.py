"""DuckDB SQL equivalents of the ``file_loads`` queries."""

from weirwatch.plans.common_sql import (
    WHITE_SPACE,
    cells_by_name,
    clean_cells_sql,
    csv_file_ctes,
    is_accepted,
    names,
    number,
)
from weirwatch.sources.tables import FLOW_FILE_COLUMNS, FLOW_MEASURES, HEART_COLUMNS

FLOW_RECORDS = f"""{csv_file_ctes("flow_files")},
flow_records AS (
    SELECT file_id, record_no, sensor_id, {clean_cells_sql(cells_by_name(FLOW_MEASURES))} AS x,
        coalesce(trim(cells[list_position(header, 'Label')], ' ') = 'BENIGN', false)::INT AS is_benign
    FROM records WHERE {is_accepted(FLOW_FILE_COLUMNS)})"""

FLOW_FILES_CHECK = f"""
WITH {csv_file_ctes("flow_files")}
SELECT file_id,
    CASE WHEN header IS NULL THEN 'no_header'
        WHEN NOT names_differ THEN 'duplicate_name'
        WHEN NOT {is_accepted(FLOW_FILE_COLUMNS)} THEN 'missing_name'
        ELSE 'ok' END AS status,
    coalesce(len(header), 0)::INT AS n_columns,
    list_filter({names(FLOW_FILE_COLUMNS)}, lambda name: NOT list_contains(coalesce(header, []), name))
        AS missing_names,
    len(lines[2:]) AS n_records,
    len(list_filter(lines, lambda cells: len(cells) < len(header))) AS n_short,
    len(list_filter(lines, lambda cells: len(cells) > len(header))) AS n_long
FROM files"""

FLOW_FILES_INGEST = f"""
WITH {FLOW_RECORDS}
SELECT file_id, record_no, sensor_id, x AS features, is_benign FROM flow_records"""

HEART_FILES_INFER_TYPES = f"""
WITH {csv_file_ctes("heart_files")},
named AS (
    SELECT column_name, count(*) AS n_files
    FROM (SELECT unnest(header) AS column_name FROM files WHERE names_differ) GROUP BY ALL),
kinds AS (
    SELECT column_name, CASE
        WHEN coalesce(cell, '') = '' THEN 'missing'
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN {number("cell")} IS NOT NULL THEN 'fractional'
        ELSE 'unreadable' END AS kind
    FROM (
        SELECT unnest(header) AS column_name, trim(unnest(cells[1:len(header)]), {WHITE_SPACE}) AS cell
        FROM records WHERE names_differ))
SELECT column_name, n_files,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'fractional') AS n_fractional,
    count(*) FILTER (kind = 'unreadable') AS n_unreadable,
    CASE WHEN n_unreadable > 0 OR n_integer + n_fractional = 0 THEN 'string'
        WHEN n_fractional > 0 THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM named LEFT JOIN kinds USING (column_name) GROUP BY column_name, n_files"""

HEART_FILES_TYPED_LOAD = f"""
WITH {csv_file_ctes("heart_files")},
typed AS (
    SELECT *, list_transform(
        {cells_by_name(HEART_COLUMNS)},
        lambda cell: CASE WHEN isfinite({number("cell")}) THEN {number("cell")} END) AS x
    FROM records WHERE {is_accepted(HEART_COLUMNS)})
SELECT file_id, record_no, clinic_id, {", ".join(f"x[{pos}] AS {name}" for pos, name in enumerate(HEART_COLUMNS, 1))},
    list_count(x) = len(x) AND x[-1] IN (0, 1) AS usable
FROM typed"""
