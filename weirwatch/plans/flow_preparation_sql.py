"""DuckDB SQL equivalents of the ``flow_preparation`` queries."""

from weirwatch.plans.common_sql import (
    CLEAN_FLOWS,
    FLOW_CELLS,
    WHITE_SPACE,
    unpivot_features,
    draw,
    number,
)
from weirwatch.sources.tables import FLOW_MEASURES

_SCALED_VALUES = f"""{CLEAN_FLOWS},
scaled_values AS (
    SELECT *, coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0.5) AS scaled
    FROM {unpivot_features("clean_flows", "x", "flow_id, sensor_id, is_benign")}
    WINDOW w AS (PARTITION BY pos))"""

FLOW_CLEANED_TABLE = f"""
WITH {CLEAN_FLOWS}
SELECT flow_id, sensor_id, started_at, received_at,
    {", ".join(f"x[{pos}] AS {name}" for pos, name in enumerate(FLOW_MEASURES, 1))}, is_benign::DOUBLE AS label
FROM clean_flows"""

FLOW_CLEANING_AUDIT = f"""
WITH cells AS (
    SELECT pos, feature, coalesce(trim(v, {WHITE_SPACE}), '') = '' AS missing, {number("v")} AS n
    FROM {unpivot_features("flows", FLOW_CELLS)})
SELECT pos, feature,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (n IS NULL AND NOT missing) AS n_unreadable,
    count(*) FILTER (isnan(n)) AS n_nan,
    count(*) FILTER (isinf(n) AND n > 0) AS n_plus_infinite,
    count(*) FILTER (isinf(n) AND n < 0) AS n_minus_infinite,
    count(*) FILTER (isfinite(n)) AS n_finite,
    count(*) FILTER (isfinite(n) AND abs(n) > 1e10) AS n_beyond
FROM cells GROUP BY ALL"""

FLOW_LABEL_AUDIT = """
SELECT class_name, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
    count(*) / (SELECT count(*) FROM flows) AS share,
    (class_name = 'BENIGN')::INT AS is_benign,
    class_name <> 'BENIGN' AND upper(regexp_replace(class_name, '[^A-Za-z]', '', 'g')) = 'BENIGN' AS near_benign
FROM (SELECT sensor_id, coalesce(trim(label, ' '), '') AS class_name FROM flows)
GROUP BY class_name"""

FLOW_MINMAX_BOUNDS = f"""
WITH {CLEAN_FLOWS}
SELECT pos, feature, min(v) AS lo, max(v) AS hi FROM {unpivot_features("clean_flows", "x")} GROUP BY ALL"""

FLOW_MINMAX_SCALED = f"""
WITH {_SCALED_VALUES}
SELECT flow_id, sensor_id, list(scaled ORDER BY pos) AS scaled, is_benign FROM scaled_values GROUP BY ALL"""

FLOW_BOUNDS_DRIFT = f"""
WITH {CLEAN_FLOWS},
compared AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, feature, v, lo, hi,
        CASE WHEN lo = hi THEN 0.5 ELSE (v - lo) / (hi - lo) END AS scaled
    FROM {unpivot_features("clean_flows", "x", "received_at")} JOIN model_inputs USING (feature)
    WHERE model_name = 'flow_ae')
SELECT received_day, feature, count(*) AS n_rows,
    count(*) FILTER (v < lo) AS n_below, count(*) FILTER (v > hi) AS n_above,
    min(scaled) AS min_scaled, max(scaled) AS max_scaled, avg(scaled) AS mean_scaled
FROM compared GROUP BY ALL"""

FLOW_CLIENT_ASSIGNMENT = (
    f"SELECT flow_id, ({draw('flow_id')} * 10 >> 32)::INT AS client_no FROM flows"
)

FLOW_CLIENT_SKEW = f"""
WITH {_SCALED_VALUES},
overall AS (SELECT pos, avg(scaled) AS overall FROM scaled_values GROUP BY ALL),
own AS (
    SELECT sensor_id, pos, count(*) AS n_rows, avg(1 - is_benign) AS attack_share, avg(scaled) AS own
    FROM scaled_values GROUP BY ALL)
SELECT sensor_id, n_rows, n_rows / (SELECT count(*) FROM flows) AS row_share, attack_share,
    sqrt(sum((own - overall) ** 2)) AS mean_shift
FROM own JOIN overall USING (pos) GROUP BY sensor_id, n_rows, attack_share"""
