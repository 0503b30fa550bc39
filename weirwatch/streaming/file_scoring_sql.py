"""DuckDB SQL equivalent of the final ``file_scoring`` output."""

from weirwatch.plans.common_sql import is_accepted, scoring_ctes
from weirwatch.plans.file_loads_sql import FLOW_RECORDS
from weirwatch.sources.tables import FLOW_FILE_COLUMNS

STREAM_FLOW_FILES_SCORING = f"""
WITH {FLOW_RECORDS},
{scoring_ctes("scored_records", "flow_records", "flow_ae", n_layers=6)}
SELECT file_id, files.sensor_id, {is_accepted(FLOW_FILE_COLUMNS)} AS accepted,
    count(error) AS n_records, count(*) FILTER (error > 0.02) AS n_flagged, max(error) AS max_error
FROM files LEFT JOIN scored_records USING (file_id) GROUP BY ALL"""
