"""Validation, CSV parsing, encoding and scaling in DuckDB SQL."""

from conclave.queries.tables_sql import (
    BINARY_SPLIT_CTE,
    UNNEST_FEATURES_EXPR,
    MEASUREMENTS_SPLIT_CTE,
    TRAINING_ROWS_SQL,
    FEATURE_VECTOR_EXPR,
    standardized,
    valid_vector_predicate,
)

ROW_VALIDATION_SQL = f"""
    WITH flagged AS (
        SELECT row_id, label_num, {FEATURE_VECTOR_EXPR} AS cells,
               list_filter(range(39), lambda j: isfinite(cells[j + 1]) IS NOT TRUE) AS bad
        FROM train_rows)
    SELECT row_id,
           CASE WHEN len(bad) > 0 THEN 'bad_feature' WHEN label_num IS NULL THEN 'no_label' ELSE 'ok' END AS status,
           len(bad)::INTEGER AS bad_cells, printf('f%02d', bad[1]) AS first_bad,
           if(status = 'ok', cells, NULL) AS features
    FROM flagged"""

VECTOR_VALIDATION_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name,
           CASE WHEN {vector_col} IS NULL THEN 'null_vector'
                WHEN len({vector_col}) != {width} THEN 'wrong_length'
                WHEN list_count({vector_col}) < {width} THEN 'null_cell'
                WHEN len(list_filter({vector_col}, lambda x: isnan(x))) > 0 THEN 'nan'
                WHEN len(list_filter({vector_col}, lambda x: isinf(x))) > 0 THEN 'infinite'
                WHEN table_name = 'count_rows' AND list_min({vector_col}) < 0 THEN 'negative'
                ELSE 'ok' END AS verdict,
           count(*) AS row_count, min({id_col}) AS first_id
    FROM {table} GROUP BY ALL"""
    for table, vector_col, width, id_col in (
        ("binary_rows", "features", 12, "row_id"),
        ("count_rows", "counts", 32, "row_id"),
        ("regression_rows", "features", 8, "row_id"),
        ("score_requests", "features", 39, "request_id"),
    )
)

LABEL_INDEXES_SQL = """
    SELECT row_id,
           if(label IS NULL, NULL, dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INTEGER AS text_index,
           if(label_num IS NULL, NULL, dense_rank() OVER (ORDER BY label_num NULLS LAST) - 1)::INTEGER AS number_index,
           label AS decoded_label
    FROM train_rows"""

STANDARDIZED_ROWS_SQL = f"WITH {standardized(MEASUREMENTS_SPLIT_CTE)} SELECT row_id, features AS scaled FROM scored"

SHIFTED_ROWS_SQL = f"""
    WITH {BINARY_SPLIT_CTE},
    minima AS (
        SELECT list(low ORDER BY j) AS lows, min(low) AS lowest
        FROM (SELECT j, min(x) AS low FROM (SELECT {UNNEST_FEATURES_EXPR} FROM fitted) GROUP BY j))
    SELECT row_id,
           list_transform(features, lambda x: if(lowest < 0, greatest(x - lowest + 1e-8, 0), x)) AS global_shifted,
           list_transform(features, lambda x, j: if(lowest < 0, greatest(x - lows[j] + 1e-8, 0), x)) AS feature_shifted
    FROM scored, minima"""

CLASS_WEIGHTS_SQL = f"""
    SELECT row_id, label AS label_num,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
           (CASE label WHEN 7 THEN 3 WHEN 10 THEN 5 ELSE 1 END)::DOUBLE AS listed_weight
    FROM ({TRAINING_ROWS_SQL})"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPLIT_LINES_CTE = f"""
    split AS (
        SELECT *, if(
            regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*'),
            list_transform(
                regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)),
            NULL) AS fields
        FROM csv_lines),
    headers AS (
        SELECT file_id, line_text AS header, fields AS names,
               coalesce(list_position(names, 'label_num'), list_position(names, 'Label')) AS label_at,
               list_filter(range(1, len(names) + 1), lambda j: names[j] NOT IN ('label_num', 'Label'))[:39]
                   AS feature_at
        FROM split WHERE line_no = 1)"""

PARSED_LINES_CTE = f"""{_SPLIT_LINES_CTE},
    parsed AS (
        SELECT file_id, line_no, names[label_at] AS label_name, fields[label_at] AS label,
               list_transform(
                   list_transform(feature_at, lambda j: trim(fields[j], ' ')),
                   lambda cell: if(regexp_full_match(cell, '{_DECIMAL_PATTERN}'), try_cast(cell AS DOUBLE), NULL)) AS features,
               label_at IS NULL OR len(feature_at) < 39 AS headless, line_text = '' AS blank,
               len(fields) IS DISTINCT FROM len(names) AS misshapen
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1),
    assessed_lines AS (
        SELECT *, CASE WHEN headless THEN 'bad_header' WHEN blank THEN 'blank' WHEN misshapen THEN 'bad_shape'
                       WHEN NOT ({valid_vector_predicate("features", 39)}) THEN 'bad_feature' WHEN label = '' THEN 'no_label'
                       ELSE 'ok' END AS status
        FROM parsed)"""

LINE_VALIDATION_SQL = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_id, line_no, status, if(status = 'ok', features, NULL) AS features,
           if(status = 'ok', label, NULL) AS label
    FROM assessed_lines"""

FILE_SCHEMA_SQL = f"""
    WITH {_SPLIT_LINES_CTE},
    cells AS (
        SELECT file_id, j, if(trim(field, ' ') IN ('', 'NaN', 'NA', 'n/a', 'null'), NULL, trim(field, ' ')) AS cell
        FROM (
            SELECT file_id, generate_subscripts(fields, 1) AS j, unnest(fields) AS field
            FROM split JOIN headers USING (file_id) WHERE line_text != header AND len(fields) = len(names)))
    SELECT file_id, (j - 1)::INTEGER AS position, column_name,
           CASE WHEN j = label_at THEN 'label' WHEN j IN feature_at THEN 'feature' ELSE 'unused' END AS role,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}|-?inf')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cells.j) AS row_count, count(cells.j) - count(cell) AS missing_count
    FROM (SELECT *, generate_subscripts(names, 1) AS j, unnest(names) AS column_name FROM headers)
         LEFT JOIN cells USING (file_id, j)
    GROUP BY ALL"""
