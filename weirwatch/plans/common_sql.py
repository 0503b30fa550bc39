"""Shared DuckDB SQL fragments for the ``*_sql`` modules, mostly common table expressions (CTEs)."""

from __future__ import annotations

from collections.abc import Iterable

from weirwatch.sources.tables import FLOW_MEASURES, HEART_COLUMNS

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def names(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def number(cell: str) -> str:
    return f"try_cast(trim({cell}, {WHITE_SPACE}) AS DOUBLE)"


def clean_cells_sql(cells: str) -> str:
    """Build an expression that converts a list of string cells to finite doubles."""
    return f"""list_transform(
        list_transform({cells}, lambda cell: {number("cell")}),
        lambda v: CASE WHEN v IS NULL OR isnan(v) THEN 0 WHEN isinf(v) THEN sign(v) * 1e10 ELSE v END)"""


def draw(key: str) -> str:
    return f"('0x' || md5('42:' || {key})[1:8])::BIGINT"


def squares(left: str, right: str) -> str:
    return f"list_transform(list_zip({left}, {right}), lambda pair: (pair[1] - pair[2]) ** 2)"


def scoring_ctes(
    name: str, source: str, model_name: str, n_layers: int, code_layer: int = 1
) -> str:
    """Build CTEs that run a stored dense model on the list column ``x`` of ``source``.

    The final CTE, ``name``, adds ``scaled``, ``code`` and ``output``. For an autoencoder, ``squares`` holds the
    squared reconstruction errors and ``error`` their mean.
    """
    layer_ctes = "".join(f"""
{name}_{layer} AS MATERIALIZED (
    SELECT * REPLACE (list_transform(
        list_transform(
            (SELECT units FROM {name}_layers WHERE layer = {layer}),
            lambda unit: {{'z': unit.bias + list_dot_product(unit.kernel, output), 'activation': unit.activation}}),
        lambda unit: CASE unit.activation
            WHEN 'relu' THEN greatest(unit.z, 0) WHEN 'sigmoid' THEN 1 / (1 + exp(-unit.z)) ELSE unit.z END) AS output)
        {", output AS code" if layer == code_layer + 1 else ""}
    FROM {name}_{layer - 1}),""" for layer in range(1, n_layers + 1))
    return f"""
{name}_values AS (
    SELECT layer, kind, dims[-1] AS n_units, unnest(weights)::DOUBLE AS w, generate_subscripts(weights, 1) - 1 AS i
    FROM model_tensors WHERE model_name = '{model_name}'),
{name}_units AS (
    SELECT layer, i % n_units AS unit,
        list(w ORDER BY i) FILTER (kind = 'kernel') AS kernel, max(w) FILTER (kind = 'bias') AS bias
    FROM {name}_values GROUP BY ALL),
{name}_layers AS MATERIALIZED (
    SELECT layer, list({{'kernel': kernel, 'bias': bias, 'activation': activation}} ORDER BY unit) AS units
    FROM {name}_units JOIN model_layers USING (layer) WHERE model_name = '{model_name}' GROUP BY layer),
{name}_input AS MATERIALIZED (
    SELECT *, list_transform(
        (SELECT list([lo, hi] ORDER BY pos) FROM model_inputs WHERE model_name = '{model_name}'),
        lambda b, i: CASE WHEN b[1] = b[2] THEN 0.5 ELSE (x[i] - b[1]) / (b[2] - b[1]) END) AS scaled
    FROM {source}),
{name}_0 AS (SELECT *, scaled AS output FROM {name}_input),{layer_ctes}
{name} AS MATERIALIZED (
    SELECT *, {squares("scaled", "output")} AS squares, list_avg(squares) AS error FROM {name}_{n_layers})"""


def csv_file_ctes(table: str) -> str:
    """Build the CTEs ``files``, with each file's ``header``, and ``records``, with each record's ``cells``."""
    return f"""
parsed AS MATERIALIZED (
    SELECT * EXCLUDE (content), list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(coalesce(content, ''), '^' || chr(65279), ''), '\\r?\\n'),
            lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"')
                THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS lines
    FROM (SELECT DISTINCT * FROM {table})),
files AS (
    SELECT *, list_transform(lines[1], lambda cell: trim(cell, {WHITE_SPACE})) AS header,
        coalesce(list_unique(header) = len(header), false) AS names_differ
    FROM parsed),
records AS (
    SELECT * EXCLUDE (lines), unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1)::INT AS record_no
    FROM files)"""


def cells_by_name(columns: Iterable[str]) -> str:
    return f"list_transform({names(columns)}, lambda name: cells[list_position(header, name)])"


def is_accepted(columns: Iterable[str]) -> str:
    return f"(names_differ AND list_has_all(header, {names(columns)}))"


def unpivot_features(source: str, column: str, id_columns: str = "") -> str:
    """Build a subquery that unpivots a list column to one row per flow measure: ``pos``, ``feature`` and ``v``."""
    return f"""(SELECT unnest({column}) AS v, unnest(range({len(FLOW_MEASURES)}))::INT AS pos,
        unnest({names(FLOW_MEASURES)}) AS feature, {id_columns} FROM {source})"""


FLOW_CELLS = f"[{', '.join(FLOW_MEASURES)}]"

CLEAN_FLOWS = f"""
clean_flows AS MATERIALIZED (
    SELECT flow_id, sensor_id, started_at, received_at, {clean_cells_sql(FLOW_CELLS)} AS x,
        coalesce(trim(label, ' '), '') AS class_name, (class_name = 'BENIGN')::INT AS is_benign
    FROM flows)"""

SCORED_FLOWS = f"{CLEAN_FLOWS}, {scoring_ctes('scored_flows', 'clean_flows', 'flow_ae', n_layers=6, code_layer=3)}"

SCORED_EXAMS = f"""
clean_exams AS (
    SELECT exam_id, clinic_id, {number("target")} AS outcome, {clean_cells_sql(f"[{', '.join(HEART_COLUMNS)}]")} AS x
    FROM heart_exams),
{scoring_ctes("scored_exams", "clean_exams", "heart_ae", n_layers=6)}"""

CHECKED_UPLOADS = """
checked_uploads AS MATERIALIZED (
    SELECT *, CASE
        WHEN coalesce(n_rows, 0) <= 0 THEN 'bad_count'
        WHEN list_transform(tensors, lambda tensor: coalesce(len(tensor), -1)) IS DISTINCT FROM
            (SELECT list(len(weights) ORDER BY tensor_no) FROM model_tensors WHERE model_name = 'flow_tiny')
            THEN 'bad_shape'
        WHEN len(list_filter(flatten(tensors), lambda w: w IS NULL OR NOT isfinite(w))) > 0 THEN 'bad_value'
        END AS fault
    FROM (SELECT DISTINCT ON (upload_id) * FROM weight_uploads)),
counted_uploads AS MATERIALIZED (
    SELECT * EXCLUDE (fault) FROM checked_uploads WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, round_no, sensor_id ORDER BY received_at DESC, upload_id DESC) = 1),
counted_values AS (
    SELECT * EXCLUDE (tensor), unnest(tensor)::DOUBLE AS w, generate_subscripts(tensor, 1) AS i
    FROM (
        SELECT * EXCLUDE (tensors), unnest(tensors) AS tensor, (generate_subscripts(tensors, 1) - 1)::INT AS tensor_no
        FROM counted_uploads))"""
