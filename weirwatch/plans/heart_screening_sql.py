"""DuckDB SQL equivalents of the ``heart_screening`` queries."""

from weirwatch.plans.common_sql import SCORED_EXAMS, scoring_ctes

_COUNTS = """count(*) AS n_rows, avg(error) AS mse,
    count(*) FILTER (error > 150) AS n_flagged, count(*) FILTER (outcome = (error > 150)::INT) AS correct"""

HEART_EVALUATE_SAVED_JOB = f"""
WITH {SCORED_EXAMS}
SELECT (SELECT count(*)::INT FROM model_inputs WHERE model_name = 'heart_ae' AND feature <> 'target') AS n_features,
    {_COUNTS}, ((20000 * correct + n_rows) // (2 * nullif(n_rows, 0))) / 100 AS accuracy_percent
FROM scored_exams"""

HEART_ANOMALY_FLAGS = f"""
WITH {SCORED_EXAMS}
SELECT DISTINCT ON (exam_id) exam_id, clinic_id, output AS reconstruction, error, (error > 150)::INT AS is_anomaly
FROM scored_exams"""

HEART_CLINIC_EVALUATION = f"""
WITH {SCORED_EXAMS}
SELECT clinic_id, n_rows, mse, mse / (SELECT nullif(avg(error), 0) FROM scored_exams) AS mse_ratio,
    n_flagged, correct, correct / n_rows AS accuracy
FROM (SELECT clinic_id, {_COUNTS} FROM scored_exams GROUP BY clinic_id)"""

HEART_TARGET_LEAK = f"""
WITH {SCORED_EXAMS},
blanked AS (SELECT outcome, error AS known_error, list_append(x[1:-2], 0) AS x FROM scored_exams),
{scoring_ctes("blind", "blanked", "heart_ae", n_layers=6)}
SELECT count(*) AS n_rows,
    count(*) FILTER (outcome = (known_error > 150)::INT) / n_rows AS accuracy,
    count(*) FILTER (outcome = (error > 150)::INT) / n_rows AS blind_accuracy,
    avg(known_error) AS mse, avg(error) AS blind_mse,
    count(*) FILTER ((known_error > 150) <> (error > 150)) AS n_changed
FROM blind"""

HEART_BEST_THRESHOLD = f"""
WITH {SCORED_EXAMS},
tried AS (
    SELECT threshold, (SELECT count(*) FROM scored_exams) AS n_rows,
        (SELECT count(*) FROM scored_exams WHERE outcome = (error > threshold)::INT) AS correct
    FROM (SELECT ceil(error) AS threshold FROM scored_exams UNION SELECT 0 UNION SELECT 150))
SELECT threshold AS best_threshold, n_rows, correct, correct / nullif(n_rows, 0) AS accuracy,
    (SELECT correct / nullif(n_rows, 0) FROM tried WHERE threshold = 150) AS accuracy_at_150
FROM tried ORDER BY correct DESC, threshold LIMIT 1"""
