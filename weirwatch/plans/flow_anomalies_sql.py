"""DuckDB SQL equivalents of the exact (non-approximate) ``flow_anomalies`` queries."""

from weirwatch.plans.common_sql import SCORED_FLOWS, unpivot_features, scoring_ctes

_ERRORS = f"""{SCORED_FLOWS},
errors AS MATERIALIZED (SELECT * REPLACE (round(error, 10) AS error) FROM scored_flows)"""


def _percentile(pct: str) -> str:
    """Build an interpolated percentile expression over the list ``sorted``, using integer arithmetic for the rank."""
    rank = f"{pct} * (len(sorted) - 1)"
    low = f"sorted[{rank} // 100 + 1]"
    high = f"sorted[({rank} + 99) // 100 + 1]"
    return f"{low} + ({rank} % 100) / 100 * ({high} - {low})"


_SORTED = "list(error ORDER BY error) AS sorted"
_THRESHOLD = f"(SELECT {_percentile('95')} FROM (SELECT {_SORTED} FROM errors))"

FLOW_LATENT_CODES = (
    f"WITH {SCORED_FLOWS} SELECT flow_id, sensor_id, code FROM scored_flows"
)

FLOW_ANOMALY_FLAGS = f"""
WITH {_ERRORS}
SELECT *, (error > threshold)::INT AS is_anomaly FROM (SELECT flow_id, error, {_THRESHOLD} AS threshold FROM errors)"""

FLOW_DETECTOR_REPORT = f"""
WITH {_ERRORS},
summary AS (
    SELECT count(*) AS n_rows, count(*) FILTER ((error > cut) = (is_benign = 0)) AS correct,
        correct / n_rows AS accuracy, avg(error) AS mse, max(cut) AS threshold,
        count(*) FILTER (error > cut) AS n_flagged
    FROM (SELECT error, is_benign, {_THRESHOLD} AS cut FROM errors))
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM summary) UNPIVOT (value FOR metric IN (*))"""

FLOW_LABEL_SUSPECTS = f"""
WITH {SCORED_FLOWS}, {scoring_ctes("logistic", "clean_flows", "flow_logit", n_layers=1)}
SELECT flow_id, sensor_id, class_name, is_benign, probability, error
FROM scored_flows JOIN (SELECT flow_id, output[1] AS probability FROM logistic) USING (flow_id)
WHERE (probability > 0.5) = (error <= 0.02) AND (probability > 0.5) <> (is_benign = 1)"""

FLOW_SENSOR_THRESHOLDS = f"""
WITH {_ERRORS},
own AS (SELECT sensor_id, {_percentile("95")} AS threshold FROM (SELECT sensor_id, {_SORTED} FROM errors GROUP BY ALL))
SELECT sensor_id, count(*) AS n_rows, avg(error) AS mean_error, threshold,
    count(*) FILTER (error > threshold) AS n_flagged, count(*) FILTER (error > {_THRESHOLD}) AS n_flagged_global
FROM errors JOIN own USING (sensor_id) GROUP BY sensor_id, threshold"""

FLOW_THRESHOLD_SWEEP = f"""
WITH {_ERRORS},
cuts AS (
    SELECT pct::INT AS pct, {_percentile("pct")} AS threshold, len(sorted) AS n_rows, n_attacks
    FROM (SELECT *, unnest(range(50, 100)) AS pct FROM (SELECT {_SORTED}, sum(1 - is_benign) AS n_attacks FROM errors)))
SELECT pct, threshold, count(error) AS n_flagged, count(*) FILTER (is_benign = 0) AS n_caught,
    n_caught / nullif(n_flagged, 0) AS alert_precision,
    n_caught / nullif(n_attacks, 0) AS attack_recall,
    (n_caught + (n_rows - n_attacks) - (n_flagged - n_caught)) / n_rows AS accuracy
FROM cuts LEFT JOIN errors ON error > threshold GROUP BY pct, threshold, n_rows, n_attacks"""

FLOW_DETECTION_BY_CLASS = f"""
WITH {_ERRORS}
SELECT class_name, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged, n_flagged / n_rows AS flagged_share,
    avg(error) AS mean_error, max(error) AS max_error
FROM (SELECT class_name, error, error > {_THRESHOLD} AS flagged FROM errors) GROUP BY class_name"""

FLOW_DETECTOR_AUC = f"""
WITH {_ERRORS},
{scoring_ctes("tiny", "clean_flows", "flow_tiny", n_layers=4)},
{scoring_ctes("logistic", "clean_flows", "flow_logit", n_layers=1)},
scores AS (
    SELECT 'flow_ae' AS model_name, is_benign, error AS score FROM errors
    UNION ALL SELECT 'flow_tiny', is_benign, round(error, 10) FROM tiny
    UNION ALL SELECT 'flow_logit', is_benign, round(1 - output[1], 10) FROM logistic),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM scores WINDOW w AS (PARTITION BY model_name ORDER BY score))
SELECT model_name, count(*) FILTER (is_benign = 0) AS n_attacks, count(*) FILTER (is_benign = 1) AS n_benign,
    (sum(mid_rank) FILTER (is_benign = 0) - n_attacks * (n_attacks + 1) / 2) / nullif(n_attacks * n_benign, 0) AS auc
FROM ranked GROUP BY model_name"""

FLOW_TOP_ANOMALIES = f"""
WITH {_ERRORS},
worst AS (
    SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY error DESC, flow_id))::INT AS place
    FROM errors QUALIFY place <= 10)
SELECT sensor_id, place, flow_id, error, list(feature ORDER BY v DESC, pos)[1:3] AS top_features,
    list_sum(list(v ORDER BY v DESC)[1:3]) / nullif(sum(v), 0) AS top_share
FROM {unpivot_features("worst", "squares", "sensor_id, place, flow_id, error")} GROUP BY ALL"""

FLOW_FEATURE_ERRORS = f"""
WITH {SCORED_FLOWS}
SELECT pos, feature, avg(v) AS mse,
    avg(v) FILTER (is_benign = 1) AS benign_mse, avg(v) FILTER (is_benign = 0) AS attack_mse
FROM {unpivot_features("scored_flows", "squares", "is_benign")} GROUP BY ALL"""
