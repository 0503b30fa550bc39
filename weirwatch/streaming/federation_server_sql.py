"""DuckDB SQL equivalent of the final ``federation_server`` output."""

from weirwatch.plans.common_sql import CHECKED_UPLOADS

STREAM_ROUND_AVERAGES = f"""
WITH {CHECKED_UPLOADS},
means AS (
    SELECT run_id, round_no, tensor_no, i, count(*) AS n_sensors, max(received_at) AS last_received_at, avg(w) AS mean
    FROM counted_values GROUP BY ALL)
SELECT run_id, round_no, tensor_no, n_sensors, last_received_at, list(mean ORDER BY i) AS weights
FROM means GROUP BY ALL"""
