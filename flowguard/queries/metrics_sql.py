"""DuckDB SQL equivalents of the queries in :mod:`flowguard.queries.metrics`."""

from flowguard.queries.common_sql import DECIMAL, NON_EMPTY_LINES
from flowguard.schema import REPORT_HEADINGS, SUMMARY_HEADINGS


def _text(heading: str) -> str:
    return f"line[list_position(header, '{heading}')]"


def _cast_numeric_columns(headings: dict[str, str]) -> str:
    return ", ".join(
        f"try_cast({_text(heading)} AS DOUBLE) AS {name}"
        for name, heading in headings.items()
    )


def _class_id(label_expr: str) -> str:
    lookup_sql = f"(SELECT label_id FROM stored_labels WHERE label = {label_expr})"
    return f"if(model_id = 2, list_position(['BENIGN', 'ATTACK'], {label_expr}), {lookup_sql})"


def _valid_runs_filter(kinds: list[str], condition: str = "true") -> str:
    all_ok = f"bool_and(status = 'ok' AND {condition})"
    return f"run_id IN (SELECT run_id FROM files WHERE kind IN {kinds} GROUP BY ALL HAVING {all_ok})"


_EXPORT_KINDS = [
    "metrics_summary",
    "classification_report",
    "confusion_matrix",
    "feature_importance",
    "anomaly_scores",
]
_SUMMARY, _REPORT, _MATRIX, _IMPORTANCE, _SCORES = _EXPORT_KINDS

_FILES_CTE = f"""
    WITH layouts (kind, model_ids, text_columns, number_columns) AS (
        VALUES ('{_SUMMARY}', [1, 2, 3], ['Model'], {list(SUMMARY_HEADINGS.values())}),
               ('{_REPORT}', [1, 2, 3], [], {list(REPORT_HEADINGS.values())}),
               ('{_MATRIX}', [1, 3], [], []),
               ('{_IMPORTANCE}', [1], ['Feature'], ['Importance']),
               ('{_SCORES}', [2], ['true_label', 'predicted_label'], ['anomaly_score'])
    ), expected AS (
        SELECT *, ['xgboost', 'isolation_forest', 'rulebased'][model_id] || '_' || kind || '.csv' AS file_name,
               unnest((SELECT list(DISTINCT run_id) FROM metric_files)) AS run_id,
               list_sort(if(model_id = 2, ['BENIGN', 'ATTACK'], (SELECT list(label) FROM stored_labels))) AS classes
        FROM (SELECT *, unnest(model_ids) AS model_id FROM layouts)
    ), split AS (
        SELECT *, [string_split(text, ',') FOR text IN {NON_EMPTY_LINES}] AS all_lines
        FROM expected LEFT JOIN metric_files USING (run_id, file_name)
    ), parsed AS (
        SELECT *, all_lines[1] AS header,
               [line FOR line IN all_lines[2:]
                IF kind <> '{_REPORT}' OR line[1] NOT IN ('accuracy', 'macro avg', 'weighted avg')] AS body
        FROM split
    ), parts AS (
        SELECT *, if(kind IN ('{_REPORT}', '{_MATRIX}'), list_sort([line[1] FOR line IN body]), classes) AS line_names,
               if(kind = '{_MATRIX}', list_sort(header[2:]), classes) AS column_names,
               if(kind = '{_SCORES}', list_distinct([{_text("true_label")} FOR line IN body]), classes) AS true_names,
               if(kind = '{_SCORES}', list_distinct([{_text("predicted_label")} FOR line IN body]), classes)
                   AS predicted,
               if(kind = '{_MATRIX}', flatten([line[2:] FOR line IN body]), []) AS cells,
               flatten([[line[list_position(header, name)] FOR name IN number_columns] FOR line IN body]) AS numbers
        FROM parsed
    ), files AS MATERIALIZED (
        SELECT run_id, file_name, kind, model_id, header, body, cells,
               [x FOR x IN text_columns || number_columns IF header IS NULL OR x NOT IN header] AS missing_columns,
               list_distinct([x FOR x IN line_names || column_names || true_names || predicted IF x NOT IN classes])
                   AS unknown_names,
               len(true_names) = len(classes) AND len(predicted) = len(classes) AS two_sided,
               CASE WHEN csv_text IS NULL THEN 'missing'
                    WHEN header IS NULL OR len(missing_columns) > 0
                         OR len([line FOR line IN body IF len(line) <> len(header)]) > 0 THEN 'bad_columns'
                    WHEN len(unknown_names) > 0 THEN 'unknown_class'
                    WHEN line_names <> classes OR column_names <> classes OR (kind = '{_SUMMARY}' AND len(body) <> 1)
                         THEN 'bad_shape'
                    WHEN false IN [regexp_full_match(x, '[0-9]+') FOR x IN cells]
                         OR false IN [regexp_full_match(x, '{DECIMAL}') AND isfinite(try_cast(x AS DOUBLE))
                                      FOR x IN numbers] THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM parts
    ), lines AS (SELECT run_id, kind, model_id, header, unnest(body) AS line FROM files WHERE status = 'ok')
"""

VALIDATE_METRIC_FILES = f"{_FILES_CTE} SELECT run_id, file_name, status FROM files"

METRIC_FILE_FAULTS = f"""{_FILES_CTE}, failed AS (
        SELECT *, MAP {{'bad_columns': missing_columns, 'unknown_class': unknown_names}}[status] AS details
        FROM files WHERE status <> 'ok'
    )
    SELECT run_id, file_name, status, unnest(if(len(details) > 0, details, [NULL])) AS detail FROM failed
"""

SUPPORT_TOTALS_CHECK = f"""{_FILES_CTE}, totals AS (
        SELECT run_id, model_id,
               round(sum(list_sum([try_cast({_text("support")} AS DOUBLE) FOR line IN body]))
                     FILTER (kind = '{_REPORT}' AND status = 'ok'))::BIGINT AS support_total,
               sum(if(kind = '{_SCORES}', len(body), list_sum([try_cast(x AS BIGINT) FOR x IN cells])))
                   FILTER (kind IN ('{_MATRIX}', '{_SCORES}') AND status = 'ok')::BIGINT AS confusion_total
        FROM files GROUP BY ALL
    )
    SELECT *, support_total = confusion_total AS totals_agree,
           if(count(support_total) OVER run = 3, count(DISTINCT support_total) OVER run = 1, NULL) AS models_agree
    FROM totals WINDOW run AS (PARTITION BY run_id)
"""

BUILD_CLASS_METRIC_FACTS = f"""{_FILES_CTE}
    SELECT run_id, model_id, {_class_id("line[1]")} AS class_id, if(model_id = 2, 'binary', 'multiclass') AS grain,
           {_cast_numeric_columns(REPORT_HEADINGS)}
    FROM lines WHERE kind = '{_REPORT}' AND {_valid_runs_filter([_REPORT])}
"""

BUILD_CONFUSION_FACTS = f"""{_FILES_CTE}, cells (run_id, model_id, actual, predicted, amount) AS (
        SELECT run_id, model_id, line[1], unnest(header[2:]), unnest(line[2:]) FROM lines WHERE kind = '{_MATRIX}'
        UNION ALL
        SELECT run_id, model_id, {_text("true_label")}, {_text("predicted_label")}, '1'
        FROM lines WHERE kind = '{_SCORES}'
        UNION ALL
        SELECT run_id, model_id, unnest(['BENIGN', 'BENIGN', 'ATTACK', 'ATTACK']),
               unnest(['BENIGN', 'ATTACK', 'BENIGN', 'ATTACK']), '0'
        FROM files WHERE kind = '{_SCORES}'
    )
    SELECT run_id, model_id, {_class_id("actual")} AS actual_id, {_class_id("predicted")} AS predicted_id,
           if(model_id = 2, 'binary', 'multiclass') AS grain, count_val
    FROM (SELECT * EXCLUDE (amount), sum(amount::BIGINT)::BIGINT AS count_val FROM cells GROUP BY ALL)
    WHERE {_valid_runs_filter([_MATRIX, _SCORES], "two_sided")}
"""

LOAD_MODEL_METRIC_FACTS = f"""{_FILES_CTE}
    SELECT run_id, model_id, ['XGBoost', 'IsolationForest', 'Rule-Based Signature Engine'][model_id] AS model_name,
           if(model_id = 2, 'Binary', 'Multiclass') AS task_type, {_cast_numeric_columns(SUMMARY_HEADINGS)}
    FROM lines WHERE kind = '{_SUMMARY}' AND {_valid_runs_filter([_SUMMARY])}
"""

LOAD_FEATURE_IMPORTANCE_FACTS = f"""{_FILES_CTE}
    SELECT run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY importance_score DESC, feature_name)::INT AS rank_val,
           model_id, dense_rank() OVER (ORDER BY feature_name) AS feature_id, feature_name, importance_score
    FROM (
        SELECT run_id, model_id, {_text("Feature")} AS feature_name, {_cast_numeric_columns({"importance_score": "Importance"})}
        FROM lines WHERE kind = '{_IMPORTANCE}'
    )
"""

LOAD_ANOMALY_SCORE_FACTS = f"""{_FILES_CTE}
    SELECT run_id, model_id, if({_text("true_label")} = 'BENIGN', 1, 2) AS actual_binary_label_id,
           if({_text("predicted_label")} = 'BENIGN', 1, 2) AS predicted_binary_label_id,
           {_cast_numeric_columns({"anomaly_score": "anomaly_score"})}
    FROM lines WHERE kind = '{_SCORES}'
"""

LOAD_METRIC_WAREHOUSE = f"""{_FILES_CTE}, sizes (run_id, table_name, size) AS (
        SELECT run_id,
               CASE kind WHEN '{_SUMMARY}' THEN 'fact_model_metrics'
                         WHEN '{_REPORT}'
                         THEN 'fact_classification_metrics_' || if(model_id = 2, 'binary', 'multiclass')
                         WHEN '{_MATRIX}' THEN 'fact_confusion_matrix_multiclass' ELSE 'fact_' || kind END,
               if(kind = '{_MATRIX}', len(cells), len(body))
        FROM files
        UNION ALL SELECT DISTINCT run_id, 'fact_confusion_matrix_binary', 4 FROM files
    )
    SELECT run_id, table_name, loaded, if(loaded, sum(size), 0)::BIGINT AS row_count
    FROM (SELECT *, {_valid_runs_filter(_EXPORT_KINDS, "two_sided")} AS loaded FROM sizes) GROUP BY run_id, table_name, loaded
"""
