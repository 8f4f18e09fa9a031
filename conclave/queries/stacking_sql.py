"""Base model predictions and meta-features for a stacking ensemble in DuckDB SQL."""

from conclave.queries.bayes_sql import gaussian
from conclave.queries.neighbors_sql import nearest, votes
from conclave.queries.tables_sql import (
    BINARY_SPLIT_CTE,
    MEASUREMENTS_SPLIT_CTE,
    TRAINING_ROWS_SQL,
    build_fold_ctes,
)

_BASE_MODELS_CTE = f"{nearest()}, {votes()}, {gaussian(1e-9)}"
_META_FEATURES_EXPR = """if(
    len(elected.probabilities) = 2,
    [elected.probabilities[2], posteriors.probabilities[2]],
    elected.probabilities || posteriors.probabilities)"""
_ORDERED_FOLD_EXPR = "5 * (row_number() OVER (PARTITION BY label ORDER BY row_id) - 1) // count(*) OVER (PARTITION BY label)"

OUT_OF_FOLD_FEATURES_SQL = f"""
    WITH {build_fold_ctes(TRAINING_ROWS_SQL, _ORDERED_FOLD_EXPR)}, {_BASE_MODELS_CTE}
    SELECT row_id, part AS fold, {_META_FEATURES_EXPR} AS meta_features
    FROM scored JOIN elected USING (row_id) JOIN posteriors USING (row_id)"""

META_FEATURES_SQL = f"""
    WITH {BINARY_SPLIT_CTE}, {_BASE_MODELS_CTE}
    SELECT row_id, {_META_FEATURES_EXPR} || features AS meta_features
    FROM scored JOIN elected USING (row_id) JOIN posteriors USING (row_id)"""

BASE_PREDICTIONS_SQL = f"""
    WITH {MEASUREMENTS_SPLIT_CTE}, {_BASE_MODELS_CTE},
    centroid_gaps AS (
        SELECT row_id, label, sum((x - mean) ** 2) AS gap FROM scored_cells JOIN means USING (j) GROUP BY ALL)
    SELECT row_id, 'knn' AS base, prediction, probabilities FROM elected
    UNION ALL SELECT row_id, 'nb', prediction, probabilities FROM posteriors
    UNION ALL SELECT row_id, 'centroid', first(label ORDER BY gap, label), NULL FROM centroid_gaps GROUP BY row_id"""
