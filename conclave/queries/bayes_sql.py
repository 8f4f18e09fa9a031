"""DuckDB SQL reference queries for naive Bayes."""

from conclave.queries.tables_sql import (
    UNNEST_FEATURES_EXPR,
    COUNT_ROWS_SQL,
    MEASUREMENT_ROWS_SQL,
    MEASUREMENTS_SPLIT_CTE,
    build_holdout_ctes,
)

_CELLS_CTE = f"""
    cells AS (SELECT part, label, weight, {UNNEST_FEATURES_EXPR} FROM fitted),
    scored_cells AS (SELECT part, row_id, {UNNEST_FEATURES_EXPR} FROM scored)"""

_POSTERIORS_CTE = """
    likelihoods AS (
        SELECT *, coalesce(exp(score - max(score) OVER (PARTITION BY row_id)), 0) AS likelihood
        FROM (SELECT row_id FROM scored) CROSS JOIN (SELECT DISTINCT label FROM fitted)
             LEFT JOIN log_scores USING (row_id, label)),
    shares AS (SELECT *, likelihood / sum(likelihood) OVER (PARTITION BY row_id) AS share FROM likelihoods),
    posteriors AS (
        SELECT row_id, first(label ORDER BY share DESC, label) AS prediction,
               list(if(share < 1e-12, 0, share) ORDER BY label) AS probabilities
        FROM shares GROUP BY row_id)"""


def gaussian(smoothing: float = 0.0) -> str:
    """Build the Gaussian naive Bayes CTEs ``normals`` and ``posteriors`` from ``fitted`` and ``scored``."""
    return f"""{_CELLS_CTE},
    means AS (
        SELECT part, label, j, sum(weight) AS mass, if(min(x) = max(x), min(x), sum(weight * x) / mass) AS mean
        FROM cells GROUP BY part, label, j),
    widest AS (
        SELECT part, max(variance) AS variance
        FROM (SELECT part, var_pop(x) AS variance FROM cells GROUP BY part, j) GROUP BY part),
    normals AS (
        SELECT part, label, j, mass, mean,
               coalesce(nullif(sqrt(sum(weight * (x - mean) ** 2) / mass + {smoothing} * variance), 0), 1e-6) AS sd
        FROM cells JOIN means USING (part, label, j) JOIN widest USING (part)
        GROUP BY part, label, j, mass, mean, variance),
    log_scores AS (
        SELECT row_id, label, ln(nullif(min(mass), 0)) - fsum(ln(sd) + ((x - mean) / sd) ** 2 / 2) AS score
        FROM scored_cells JOIN normals USING (part, j) GROUP BY row_id, label),
    {_POSTERIORS_CTE}"""


def _build_multinomial_ctes(log_prior: str) -> str:
    return f"""{_CELLS_CTE},
    rates AS (
        SELECT label, j, sum(weight) AS mass, sum(weight * x) + 1 AS counted,
               counted / sum(counted) OVER (PARTITION BY label) AS rate
        FROM cells GROUP BY label, j),
    log_scores AS (
        SELECT row_id, label, {log_prior} + sum(x * ln(rate)) AS score
        FROM scored_cells JOIN rates USING (j) GROUP BY row_id, label),
    {_POSTERIORS_CTE}"""


GAUSSIAN_POSTERIORS_SQL = f"WITH {MEASUREMENTS_SPLIT_CTE}, {gaussian()} FROM posteriors"

WEIGHTED_GAUSSIAN_POSTERIORS_SQL = f"""
    WITH {build_holdout_ctes(MEASUREMENT_ROWS_SQL, "sample_weight")}, {gaussian(1e-9)} FROM posteriors"""

MULTINOMIAL_POSTERIORS_SQL = f"WITH {build_holdout_ctes(COUNT_ROWS_SQL)}, {_build_multinomial_ctes('ln(min(mass))')} FROM posteriors"

WEIGHTED_MULTINOMIAL_POSTERIORS_SQL = f"""
    WITH {build_holdout_ctes(COUNT_ROWS_SQL, "sample_weight")}, {_build_multinomial_ctes("0")} FROM posteriors"""

BERNOULLI_POSTERIORS_SQL = f"""
    WITH {build_holdout_ctes(COUNT_ROWS_SQL, "sample_weight")}, {_CELLS_CTE},
    rates AS (
        SELECT label, j, sum(weight) AS mass, (sum(if(x > 0, weight, 0)) + 1) / (mass + 2) AS rate
        FROM cells GROUP BY label, j),
    log_scores AS (
        SELECT row_id, label, ln(nullif(min(mass), 0)) + sum(ln(if(x > 0, rate, 1 - rate))) AS score
        FROM scored_cells JOIN rates USING (j) GROUP BY row_id, label),
    {_POSTERIORS_CTE}
    FROM posteriors"""

GAUSSIAN_IMPORTANCES_SQL = f"""
    WITH {MEASUREMENTS_SPLIT_CTE}, {gaussian()}
    SELECT (j - 1)::INTEGER AS feature_index, sum(mass / (sd + 1e-6)) / sum(mass) AS raw_score,
           raw_score / sum(raw_score) OVER () AS importance
    FROM normals GROUP BY j"""
