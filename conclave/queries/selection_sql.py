"""Cross-validated comparison of KNN and naive Bayes in DuckDB SQL."""

from conclave.queries.bayes_sql import gaussian
from conclave.queries.evaluation_sql import scores
from conclave.queries.neighbors_sql import nearest, votes
from conclave.queries.tables_sql import BINARY_ROWS_SQL, build_fold_ctes

TWO_MODEL_FOLD_SCORES_SQL = f"""
    WITH {build_fold_ctes(f"{BINARY_ROWS_SQL} AND label IS NOT NULL", "(row_id % 5 + 5) % 5")},
    both_models AS (
        (WITH {nearest()}, {votes()}, {scores("part", "elected")} SELECT 'KNN' AS model, * FROM scores)
        UNION ALL
        (WITH {gaussian()}, {scores("part")} SELECT 'NB', * FROM scores))
    SELECT *, model = first(model) OVER (ORDER BY mean_f1 DESC, model) AS is_best
    FROM (
        SELECT model, grp AS fold, row_count, macro_f1, avg(macro_f1) OVER (PARTITION BY model) AS mean_f1
        FROM both_models)"""
