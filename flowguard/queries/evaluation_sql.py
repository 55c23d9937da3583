"""DuckDB SQL equivalents of the queries in :mod:`flowguard.queries.evaluation`."""

_CLASS_SCORES = """(
    SELECT run_id, detector, class_name, count(*) FILTER (true_label = class_name) AS support,
           count(*) FILTER (predicted_label = class_name) AS predicted,
           count(*) FILTER (true_label = predicted_label) AS correct,
           if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS class_name FROM prediction_log)
    GROUP BY run_id, detector, class_name
)"""

TEST_SUMMARIES = f"""(
    SELECT run_id, detector, list(class_name ORDER BY class_name) AS classes, count(*)::INT AS class_count,
           sum(support)::BIGINT AS test_rows, sum(correct)::BIGINT AS correct_rows,
           correct_rows / test_rows AS accuracy,
           sum(p * support) / test_rows AS precision_weighted, sum(r * support) / test_rows AS recall_weighted,
           sum(f * support) / test_rows AS f1_weighted,
           avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro
    FROM {_CLASS_SCORES} GROUP BY run_id, detector
)"""

_SCORED_PREDICTIONS = "(FROM prediction_log WHERE detector = 'isolation_forest' AND NOT isnan(anomaly_score))"

CONFUSION_MATRIX_LONG = f"""
    WITH lines AS (SELECT run_id, detector, classes, unnest(classes) AS true_label FROM {TEST_SUMMARIES}),
         cells AS (SELECT run_id, detector, true_label, unnest(classes) AS predicted_label FROM lines)
    SELECT run_id, detector, true_label, predicted_label, count(row_no) AS row_count
    FROM cells LEFT JOIN prediction_log USING (run_id, detector, true_label, predicted_label) GROUP BY ALL
"""

CONFUSION_MATRIX_WIDE = f"""
    SELECT run_id, detector, true_label, list(predicted_label ORDER BY predicted_label) AS classes,
           list(row_count ORDER BY predicted_label) AS counts
    FROM ({CONFUSION_MATRIX_LONG}) GROUP BY ALL
"""

CLASS_REPORT = f"""
    WITH tests AS {TEST_SUMMARIES}
    SELECT run_id, detector, false AS is_summary, class_name, p AS precision_score, r AS recall_score, f AS f1_score,
           support::DOUBLE AS support
    FROM {_CLASS_SCORES}
    UNION ALL SELECT run_id, detector, true, 'accuracy', accuracy, accuracy, accuracy, accuracy FROM tests
    UNION ALL SELECT run_id, detector, true, 'macro avg', precision_macro, recall_macro, f1_macro, test_rows FROM tests
    UNION ALL SELECT run_id, detector, true, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, test_rows
    FROM tests
"""

MODEL_COMPARISON = f"""
    SELECT run_id, detector,
           if(detector = 'isolation_forest', 'Binary (anomaly detection)', 'Multiclass (attack type)') AS task,
           * EXCLUDE (run_id, detector, classes, class_count, correct_rows)
    FROM {TEST_SUMMARIES}
"""

TOP_ANOMALIES = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY anomaly_score DESC, row_no)::INT AS severity_rank,
           row_no, true_label, predicted_label, anomaly_score
    FROM {_SCORED_PREDICTIONS} QUALIFY severity_rank <= 10
"""

CONTAMINATION_SWEEP = f"""
    WITH runs AS (SELECT run_id, list(anomaly_score ORDER BY anomaly_score) AS scores FROM {_SCORED_PREDICTIONS} GROUP BY ALL),
         settings AS (
             SELECT run_id, contamination_pct,
                    scores[(100 - contamination_pct) * (len(scores) - 1) // 100 + 1] AS threshold
             FROM (SELECT *, unnest(range(5, 55, 5))::INT AS contamination_pct FROM runs)
         )
    SELECT run_id, contamination_pct, threshold, count(*) FILTER (anomaly_score > threshold) AS flagged,
           count(*) FILTER (anomaly_score > threshold AND true_label <> 'BENIGN') AS caught,
           if(caught = 0, 0, caught / flagged) AS precision_score,
           if(caught = 0, 0, caught / count(*) FILTER (true_label <> 'BENIGN')) AS recall_score
    FROM settings JOIN {_SCORED_PREDICTIONS} USING (run_id) GROUP BY run_id, contamination_pct, threshold
"""
