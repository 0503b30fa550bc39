"""DuckDB SQL equivalents of the final ``flow_monitoring`` outputs."""

from weirwatch.plans.common_sql import CLEAN_FLOWS, SCORED_FLOWS, unpivot_features

STREAM_FLOW_ALERTS = f"""
WITH {SCORED_FLOWS}
SELECT flow_id, sensor_id, started_at, received_at, error FROM scored_flows WHERE error > 0.02"""

STREAM_ALERT_EPISODES = f"""
WITH {SCORED_FLOWS},
alerts AS (SELECT sensor_id, coalesce(started_at, received_at) AS seen_at, error FROM scored_flows WHERE error > 0.02),
gaps AS (
    SELECT *, epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY sensor_id ORDER BY seen_at) AS gap
    FROM alerts),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY sensor_id ORDER BY seen_at) AS episode FROM gaps)
SELECT sensor_id, min(seen_at) AS first_at, max(seen_at) AS last_at, count(*) AS n_alerts, max(error) AS max_error
FROM numbered GROUP BY sensor_id, episode"""

STREAM_HOURLY_SENSOR_METRICS = f"""
WITH {SCORED_FLOWS}
SELECT sensor_id, to_timestamp(floor(epoch_us(coalesce(started_at, received_at)) / 3600e6) * 3600) AS hour_start,
    count(*) AS n_rows, avg(error) AS mean_error,
    count(*) FILTER (error > 0.02) AS n_flagged, count(*) FILTER ((error > 0.02) = (is_benign = 0)) AS correct
FROM scored_flows GROUP BY ALL"""

STREAM_MINMAX_BOUNDS = f"""
WITH {CLEAN_FLOWS}
SELECT pos, feature, count(*) AS n_rows, min(v) AS lo, max(v) AS hi,
    first(received_at ORDER BY v, received_at) AS lo_since, first(received_at ORDER BY v DESC, received_at) AS hi_since
FROM {unpivot_features("clean_flows", "x", "received_at")} GROUP BY ALL"""
