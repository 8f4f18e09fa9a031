"""Classification metrics in DuckDB SQL."""

from conclave.queries.bayes_sql import gaussian
from conclave.queries.tables_sql import (
    MEASUREMENTS_SPLIT_CTE,
    TRAINING_ROWS_SQL,
    build_fold_ctes,
)


def scores(group_expr: str, predictions_cte: str = "posteriors") -> str:
    """Build the ``assessed``, ``by_label`` and ``scores`` CTEs, with the grouping key aliased as ``grp``."""
    return f"""
    assessed AS (
        SELECT {group_expr} AS grp, label, prediction FROM scored JOIN {predictions_cte} USING (row_id)
        WHERE label IS NOT NULL AND grp IS NOT NULL),
    by_label AS (
        SELECT grp, class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS claims,
               count(*) FILTER (label = prediction) AS hits, 2 * hits / (support + claims) AS f1
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM assessed) GROUP BY grp, class),
    scores AS (
        SELECT grp, sum(support)::BIGINT AS row_count, count(*)::INTEGER AS label_count,
               sum(hits) / row_count AS accuracy, avg(f1) AS macro_f1
        FROM by_label GROUP BY grp)"""


CONFUSION_MATRIX_SQL = f"""
    WITH {MEASUREMENTS_SPLIT_CTE}, {gaussian()}, {scores("0")}
    SELECT a.class AS actual, p.class AS predicted,
           (SELECT count(*) FROM assessed WHERE label = a.class AND prediction = p.class) AS row_count
    FROM by_label a, by_label p"""

CLASSIFICATION_REPORT_SQL = f"""
    WITH {MEASUREMENTS_SPLIT_CTE}, {gaussian()}, {scores("0")},
    lines AS (
        SELECT class::VARCHAR AS entry, hits / greatest(claims, 1) AS precision, hits / greatest(support, 1) AS recall,
               f1, support
        FROM by_label)
    FROM lines
    UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM lines
    UNION ALL SELECT 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
                     weighted_avg(f1, support), sum(support)::BIGINT FROM lines
    UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, row_count FROM scores"""

SCORES_BY_SOURCE_SQL = f"""
    WITH {MEASUREMENTS_SPLIT_CTE}, {gaussian()}, {scores("source_id")} SELECT * RENAME (grp AS source_id) FROM scores"""

SCORES_BY_DEVICE_FOLD_SQL = f"""
    WITH {build_fold_ctes(f"{TRAINING_ROWS_SQL} AND source_id IS NOT NULL", "(source_id % 5 + 5) % 5")},
         {gaussian()}, {scores("part")}
    SELECT grp AS fold, row_count, accuracy, macro_f1, avg(macro_f1) OVER () AS mean_f1 FROM scores"""
