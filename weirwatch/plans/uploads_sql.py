"""DuckDB SQL equivalents of the ``uploads`` queries."""

from itertools import pairwise

from weirwatch.plans.common_sql import (
    CHECKED_UPLOADS,
    CLEAN_FLOWS,
    scoring_ctes,
    squares,
)

_SHARED = f"{CHECKED_UPLOADS}, {CLEAN_FLOWS}, {scoring_ctes('shared', 'clean_flows', 'flow_tiny', n_layers=4)}"

_STORED = """
stored AS (
    SELECT tensor_no, unnest(weights)::DOUBLE AS stored, generate_subscripts(weights, 1) AS i
    FROM model_tensors WHERE model_name = 'flow_tiny')"""

_LATEST_PER_SENSOR = """
SELECT sensor_id, upload_id, run_id, round_no, received_at, n_rows, tensors FROM checked_uploads WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY received_at DESC, upload_id DESC) = 1"""


def _with_own_error(source_query: str) -> str:
    """Build a query that adds the reconstruction error ``own_error`` from each row's ``scaled`` and ``tensors``."""
    query = f"SELECT *, scaled AS h FROM ({source_query})"
    for layer, (n_inputs, n_units) in enumerate(pairwise((64, 8, 4, 8, 64))):
        kernel = f"list_transform(range({n_inputs}), lambda i: tensors[{2 * layer + 1}][i * {n_units} + j]::DOUBLE)"
        z = f"(bias::DOUBLE + list_dot_product({kernel}, h))"
        activation = f"greatest({z}, 0)" if layer < 3 else f"1 / (1 + exp(-{z}))"
        query = f"""
        SELECT * REPLACE (list_transform(tensors[{2 * layer + 2}], lambda bias, j: {activation}) AS h) FROM ({query})"""
    return f"SELECT *, list_avg({squares('scaled', 'h')}) AS own_error FROM ({query})"


UPLOADS_CHECK = f"""
WITH {CHECKED_UPLOADS}
SELECT upload_id, run_id, round_no, sensor_id, coalesce(fault,
    CASE WHEN upload_id IN (SELECT upload_id FROM counted_uploads) THEN 'counted' ELSE 'superseded' END) AS status
FROM checked_uploads"""

UPLOADS_ROUND_HEALTH = f"""
WITH {CHECKED_UPLOADS},
marked AS (
    SELECT *, upload_id IN (SELECT upload_id FROM counted_uploads) AS counted, EXISTS (
        SELECT 1 FROM weight_uploads AS other
        WHERE other.run_id = own.run_id AND other.round_no > own.round_no AND other.received_at < own.received_at
    ) AS late
    FROM checked_uploads AS own)
SELECT run_id, round_no, min(received_at) AS began_at, count(DISTINCT sensor_id) AS n_sensors,
    count(*) FILTER (counted) AS n_counted, count(*) FILTER (fault IS NULL AND NOT counted) AS n_superseded,
    count(fault) AS n_faulty, count(*) FILTER (counted AND late) AS n_late
FROM marked GROUP BY ALL"""

UPLOADS_AVERAGE = f"""
WITH {CHECKED_UPLOADS},
means AS (
    SELECT run_id, round_no, tensor_no, i, count(*) AS n_sensors, sum(n_rows)::BIGINT AS total_rows,
        avg(w) AS mean, sum(w * n_rows) / sum(n_rows) AS weighted
    FROM counted_values GROUP BY ALL)
SELECT run_id, round_no, tensor_no, n_sensors, total_rows AS n_rows,
    list(mean ORDER BY i) AS mean_weights, list(weighted ORDER BY i) AS weighted_weights
FROM means GROUP BY ALL"""

UPLOADS_DIVERGENCE = f"""
WITH {CHECKED_UPLOADS},
{_STORED},
means AS (SELECT run_id, round_no, tensor_no, i, avg(w) AS mean FROM counted_values GROUP BY ALL),
landmarks AS (
    SELECT *, coalesce(lag(mean) OVER (PARTITION BY run_id, tensor_no, i ORDER BY round_no), stored) AS start
    FROM means JOIN stored USING (tensor_no, i))
SELECT run_id, round_no, sensor_id, upload_id,
    sqrt(sum((w - mean) ** 2)) AS distance_to_average, sqrt(sum((w - start) ** 2)) AS distance_to_start
FROM counted_values JOIN landmarks USING (run_id, round_no, tensor_no, i) GROUP BY ALL"""

UPLOADS_CLIPPED_AVERAGE = f"""
WITH {CHECKED_UPLOADS},
{_STORED},
distances AS (
    SELECT upload_id, sqrt(sum((w - stored) ** 2 ORDER BY tensor_no, i)) AS distance, run_id, round_no
    FROM counted_values JOIN stored USING (tensor_no, i) GROUP BY ALL),
radii AS (SELECT *, quantile_disc(distance, 0.5) OVER (PARTITION BY run_id, round_no) AS radius FROM distances),
means AS (
    SELECT run_id, round_no, tensor_no, i, radius, count(*) AS n_sensors,
        count(*) FILTER (distance > radius) AS n_clipped,
        avg(CASE WHEN distance > radius THEN stored + (w - stored) * radius / distance ELSE w END) AS mean
    FROM counted_values JOIN stored USING (tensor_no, i) JOIN radii USING (upload_id, run_id, round_no) GROUP BY ALL)
SELECT run_id, round_no, tensor_no, n_sensors, n_clipped, radius, list(mean ORDER BY i) AS weights
FROM means GROUP BY ALL"""

UPLOADS_PUBLISH_MODEL = f"""
WITH {_SHARED},
widest AS (
    SELECT run_id, max(round_no) AS round_no FROM counted_uploads
    GROUP BY run_id ORDER BY count(DISTINCT sensor_id) DESC, run_id DESC LIMIT 1),
means AS (SELECT tensor_no, i, avg(w) AS w FROM counted_values JOIN widest USING (run_id, round_no) GROUP BY ALL),
published AS MATERIALIZED (
    SELECT list(tensor ORDER BY tensor_no) AS tensors
    FROM (SELECT tensor_no, list(w ORDER BY i) AS tensor FROM means GROUP BY ALL)),
compared AS MATERIALIZED (
    {_with_own_error("SELECT scaled, error, (SELECT tensors FROM published) AS tensors FROM shared")})
SELECT run_id, round_no, count(*) AS n_sensors, (SELECT count(*) FROM flows) AS n_flows,
    (SELECT avg(error) FROM compared) AS start_mse, (SELECT avg(own_error) FROM compared) AS mse
FROM widest JOIN counted_uploads USING (run_id, round_no) GROUP BY run_id, round_no"""

SENSOR_MODELS_UPSERT = f"WITH {CHECKED_UPLOADS} {_LATEST_PER_SENSOR}"

FLOW_OWN_MODEL_SCORES = f"""
WITH {_SHARED},
own AS ({_LATEST_PER_SENSOR}),
paired AS (SELECT flow_id, sensor_id, upload_id, scaled, error, tensors FROM shared LEFT JOIN own USING (sensor_id))
SELECT flow_id, sensor_id, upload_id,
    CASE WHEN upload_id IS NULL THEN error ELSE own_error END AS own_error, error AS shared_error
FROM ({_with_own_error("SELECT * FROM paired")})"""
