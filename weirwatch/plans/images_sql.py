"""DuckDB SQL equivalents of the ``images`` queries that involve no training."""

from weirwatch.plans.common_sql import draw, scoring_ctes

_VALID = """
valid AS (
    SELECT image_id, split, flatten(pixels) AS x FROM digit_images
    WHERE len(pixels) = 28 AND len(list_filter(pixels, lambda line: len(line) = 28)) = 28
        AND len(list_filter(flatten(pixels), lambda grey: grey BETWEEN 0 AND 255)) = 784)"""


def _grid(vector: str) -> str:
    return f"list_transform(range(28), lambda r: {vector}[28 * r + 1:28 * r + 28])"


IMAGE_VECTORS = f"""
WITH {_VALID}
SELECT image_id, split, list_transform(x, lambda grey: grey / 255) AS vector
FROM valid WHERE split IN ('train', 'test')"""

IMAGE_SAMPLE_RECONSTRUCTION = f"""
WITH {_VALID},
picked AS (SELECT * FROM valid WHERE split = 'test' ORDER BY {draw("image_id")}, image_id LIMIT 1),
{scoring_ctes("restored", "picked", "image_ae", n_layers=4, code_layer=2)}
SELECT image_id, {_grid("scaled")} AS original, code, {_grid("output")} AS reconstruction FROM restored"""

IMAGE_OUTLIERS = f"""
WITH {_VALID},
{scoring_ctes("restored", "valid", "image_ae", n_layers=4)},
errors AS (SELECT image_id, split, round(error, 10) AS error FROM restored)
SELECT *, quantile_cont(error, 0.99) OVER () AS threshold, (error > threshold)::INT AS is_anomaly FROM errors"""

IMAGE_ARCHIVE_AND_RESTORE = f"""
WITH {_VALID},
{scoring_ctes("archive", "valid", "image_ae", n_layers=4, code_layer=2)}
SELECT image_id, code, {_grid("output")} AS restored, error FROM archive"""
