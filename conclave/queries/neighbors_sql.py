"""Brute-force nearest-neighbour search in DuckDB SQL, suitable only for small tables."""

from conclave.queries.tables_sql import (
    BINARY_SPLIT_CTE,
    BINARY_ROWS_SQL,
    MEASUREMENTS_SPLIT_CTE,
    REGRESSION_SPLIT_CTE,
    TRAINING_ROWS_SQL,
    build_holdout_ctes,
    standardized,
    valid_vector_predicate,
)

_EUCLIDEAN = "list_distance(q.features, s.features)"
_ABS_DIFFS = "list_transform(q.features, lambda x, j: abs(x - s.features[j]))"
_SELECT_PAIRS = (
    "SELECT row_id AS query_id, neighbor_rank, neighbor_id, distance FROM nearest"
)


def nearest(distance_expr: str = _EUCLIDEAN, k: int = 5, allowed: str = "true") -> str:
    """Build the ``nearest`` CTE, which holds the ``k`` nearest ``fitted`` rows for each ``scored`` row."""
    return f"""
    nearest AS (
        SELECT row_id, generate_subscripts(found, 1)::INTEGER AS neighbor_rank, unnest(found, recursive := true)
        FROM (
            SELECT q.row_id, min({{distance: {distance_expr}, neighbor_id: s.row_id}}, {k}) AS found
            FROM scored q JOIN fitted s ON q.part = s.part AND {allowed} GROUP BY q.row_id))"""


def _self_join(source_sql: str, distance_expr: str = _EUCLIDEAN, prepare=str) -> str:
    input_ctes = (
        f"fitted AS (SELECT 0 AS part, * FROM ({source_sql})), scored AS (FROM fitted)"
    )
    return f"{prepare(input_ctes)}, {nearest(distance_expr, allowed='q.row_id != s.row_id')}"


def votes(weight_expr: str = "1") -> str:
    """Build the ``voters`` (weighted votes) and ``elected`` (predictions) CTEs from ``nearest``."""
    return f"""
    voters AS (
        SELECT *, {weight_expr} AS say FROM nearest JOIN (SELECT row_id AS neighbor_id, label, weight FROM fitted GROUP BY ALL)
        USING (neighbor_id)),
    elected AS (
        SELECT row_id, first(class ORDER BY share DESC, class) AS prediction,
               list(share ORDER BY class) AS probabilities
        FROM (
            SELECT row_id, class, sum(if(label = class, say, 0)) / sum(say) AS share
            FROM voters, (SELECT DISTINCT label AS class FROM fitted) GROUP BY row_id, class)
        GROUP BY row_id)"""


_INVERSE_DISTANCE_WEIGHT = "if(min(distance) OVER (PARTITION BY row_id) = 0, (distance = 0)::DOUBLE, 1 / distance)"
_MEANS_CTE = f"""{nearest()}, {votes(_INVERSE_DISTANCE_WEIGHT)},
    means AS (
        SELECT row_id, avg(label) AS prediction, sum(say * label) / sum(say) AS weighted_prediction
        FROM voters GROUP BY row_id)"""

NEAREST_TRAINING_ROWS_SQL = (
    f"WITH {MEASUREMENTS_SPLIT_CTE}, {nearest()} {_SELECT_PAIRS}"
)

KNN_SELF_JOIN_SQL = (
    f"WITH {_self_join(TRAINING_ROWS_SQL, prepare=standardized)} {_SELECT_PAIRS}"
)

NEIGHBOR_GRAPH_SQL = f"""
    WITH {_self_join("SELECT row_id, [x1, x2] AS features FROM plane_points WHERE isfinite(x1) AND isfinite(x2)")}
    SELECT row_id AS src, neighbor_id AS dst, 1 AS connectivity, distance FROM nearest"""

_EMBEDDINGS_SQL = f"""
    SELECT vec_id AS row_id, embedding::DOUBLE[] AS features FROM embeddings
    WHERE {valid_vector_predicate("embedding", 64)} AND (list_min(embedding) != 0 OR list_max(embedding) != 0)"""
_COSINE = "list_cosine_distance(q.features, s.features)"
NEAREST_BY_COSINE_SQL = f"WITH {_self_join(_EMBEDDINGS_SQL, f'if({_COSINE} < 1e-12, 0, {_COSINE})')} {_SELECT_PAIRS}"

NEAREST_BY_OTHER_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS metric, * FROM (WITH {BINARY_SPLIT_CTE}, {nearest(distance_expr)} {_SELECT_PAIRS})"
    for name, distance_expr in {
        "manhattan": f"list_sum({_ABS_DIFFS})",
        "chebyshev": f"list_max({_ABS_DIFFS})",
        "minkowski3": f"cbrt(list_sum(list_transform({_ABS_DIFFS}, lambda gap: gap ** 3)))",
    }.items()
)

NEIGHBOR_VOTES_SQL = (
    f"WITH {MEASUREMENTS_SPLIT_CTE}, {nearest()}, {votes()} FROM elected"
)

DISTANCE_WEIGHTED_VOTES_SQL = f"WITH {standardized(MEASUREMENTS_SPLIT_CTE)}, {nearest()}, {votes(_INVERSE_DISTANCE_WEIGHT)} FROM elected"

ROW_WEIGHTED_VOTES_SQL = f"""
    WITH {build_holdout_ctes(BINARY_ROWS_SQL, "sample_weight")}, {nearest(k=3)}, {votes("weight / (distance + 1e-8)")}
    SELECT row_id, first(label ORDER BY summed DESC, first_rank) AS prediction, max(summed) AS vote
    FROM (SELECT row_id, label, sum(say) AS summed, min(neighbor_rank) AS first_rank FROM voters GROUP BY ALL)
    GROUP BY row_id"""

_CANBERRA = """list_sum(list_transform(
    q.features, lambda x, j: if(x = s.features[j], 0, abs(x - s.features[j]) / (abs(x) + abs(s.features[j])))))"""
CANBERRA_VOTES_SQL = f"""
    WITH {BINARY_SPLIT_CTE}, {nearest(_CANBERRA)}, {votes("exp(-distance)")}
    SELECT row_id, prediction, probabilities[2] AS probability FROM elected"""

NEIGHBOR_MEANS_SQL = f"WITH {REGRESSION_SPLIT_CTE}, {_MEANS_CTE} FROM means"

EXPLAINED_VARIANCE_SQL = f"""
    WITH {standardized(REGRESSION_SPLIT_CTE)}, {_MEANS_CTE},
    errors AS (
        SELECT label, unnest(['uniform', 'distance']) AS weighting,
               unnest([prediction, weighted_prediction]) - label AS error
        FROM means JOIN scored USING (row_id))
    SELECT weighting, count(label) AS row_count,
           CASE WHEN row_count < 2 THEN NULL
                WHEN min(label) = max(label) THEN (avg(error ** 2) = 0)::DOUBLE
                ELSE 1 - avg(error ** 2) / var_pop(label) END AS r2
    FROM errors GROUP BY weighting"""
