"""DuckDB SQL fragments for the input tables.

Each split defines ``fitted`` (training) and ``scored`` (test) CTEs. Their ``part`` column distinguishes models
trained in the same query, such as one per cross-validation fold.
"""

from conclave.queries.tables import MEASUREMENT_COLUMNS


def valid_vector_predicate(vector_expr: str, width: int) -> str:
    return f"len({vector_expr}) = {width} AND len(list_filter({vector_expr}, lambda x: isfinite(x))) = {width}"


def build_holdout_ctes(source_sql: str, weight_expr: str = "1") -> str:
    return f"""
    fitted AS (
        SELECT 0 AS part, {weight_expr} AS weight, * FROM ({source_sql})
        WHERE NOT held_out AND label IS NOT NULL AND isfinite({weight_expr}) AND {weight_expr} >= 0),
    scored AS (SELECT 0 AS part, * FROM ({source_sql}) WHERE held_out)"""


def build_fold_ctes(source_sql: str, fold_expr: str) -> str:
    return f"""
    scored AS (SELECT ({fold_expr})::INTEGER AS part, * FROM ({source_sql})),
    fitted AS (
        SELECT folds.part, 1 AS weight, scored.* EXCLUDE (part)
        FROM (SELECT DISTINCT part FROM scored) folds JOIN scored ON scored.part != folds.part)"""


def standardized(problem: str) -> str:
    """Wrap the ``fitted`` and ``scored`` CTEs to standardize their features using training set statistics."""
    scaled_expr = "list_transform(features, lambda x, j: (x - means[j]) / deviations[j]) AS features"
    return f"""
    raw_fitted AS (WITH {problem} FROM fitted),
    raw_scored AS (WITH {problem} FROM scored),
    scaling AS (
        SELECT list(mean ORDER BY j) AS means, list(deviation ORDER BY j) AS deviations
        FROM (
            SELECT j, if(min(x) = max(x), min(x), avg(x)) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
            FROM (SELECT {UNNEST_FEATURES_EXPR} FROM raw_fitted) GROUP BY j)),
    fitted AS (SELECT raw_fitted.* REPLACE ({scaled_expr}) FROM raw_fitted, scaling),
    scored AS (SELECT raw_scored.* REPLACE ({scaled_expr}) FROM raw_scored, scaling)"""


UNNEST_FEATURES_EXPR = "generate_subscripts(features, 1) AS j, unnest(features) AS x"
FEATURE_VECTOR_EXPR = f"[{', '.join(MEASUREMENT_COLUMNS)}]"

TRAINING_ROWS_SQL = f"""
    SELECT row_id, source_id, sample_weight, {FEATURE_VECTOR_EXPR} AS features, label_num AS label, false AS held_out
    FROM train_rows WHERE label_num IS NOT NULL AND {valid_vector_predicate(FEATURE_VECTOR_EXPR, 39)}"""
TEST_ROWS_SQL = f"""
    SELECT row_id, source_id, NULL AS sample_weight, {FEATURE_VECTOR_EXPR} AS features, label_num AS label, true AS held_out
    FROM test_rows WHERE {valid_vector_predicate(FEATURE_VECTOR_EXPR, 39)}"""
MEASUREMENT_ROWS_SQL = f"{TRAINING_ROWS_SQL} UNION ALL {TEST_ROWS_SQL}"
BINARY_ROWS_SQL = f"FROM binary_rows WHERE {valid_vector_predicate('features', 12)}"
COUNT_ROWS_SQL = f"""
    SELECT *, counts::DOUBLE[] AS features FROM count_rows WHERE {valid_vector_predicate("counts", 32)} AND list_min(counts) >= 0"""
REGRESSION_ROWS_SQL = f"""
    SELECT *, if(isfinite(target_value), target_value, NULL) AS label
    FROM regression_rows WHERE {valid_vector_predicate("features", 8)}"""

MEASUREMENTS_SPLIT_CTE = build_holdout_ctes(MEASUREMENT_ROWS_SQL)
BINARY_SPLIT_CTE = build_holdout_ctes(BINARY_ROWS_SQL)
REGRESSION_SPLIT_CTE = build_holdout_ctes(REGRESSION_ROWS_SQL)
