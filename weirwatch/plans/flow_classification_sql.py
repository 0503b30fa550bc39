"""DuckDB SQL equivalents of the ``flow_classification`` queries that use the stored logistic model."""

from weirwatch.plans.common_sql import CLEAN_FLOWS, scoring_ctes

_PREDICTIONS = f"""{CLEAN_FLOWS}, {scoring_ctes("logistic", "clean_flows", "flow_logit", n_layers=1)},
predictions AS (
    SELECT flow_id, sensor_id, output[1] AS probability, (probability > 0.5)::INT AS prediction, is_benign
    FROM logistic)"""

FLOW_LOGISTIC_SCORES = f"""
WITH {_PREDICTIONS}
SELECT flow_id, probability, prediction, is_benign, prediction = is_benign AS is_correct FROM predictions"""

FLOW_LOGISTIC_SENSOR_ACCURACY = f"""
WITH {_PREDICTIONS}
SELECT sensor_id, count(*) AS n_rows,
    count(*) FILTER (is_benign = 1 AND prediction = 1) AS benign_passed,
    count(*) FILTER (is_benign = 1 AND prediction = 0) AS benign_blocked,
    count(*) FILTER (is_benign = 0 AND prediction = 1) AS attacks_passed,
    count(*) FILTER (is_benign = 0 AND prediction = 0) AS attacks_blocked,
    (benign_passed + attacks_blocked) / n_rows AS accuracy,
    attacks_blocked / nullif(attacks_passed + attacks_blocked, 0) AS attack_recall
FROM predictions GROUP BY sensor_id"""
