"""DuckDB reference SQL for :mod:`flowguard.queries.streams` results that do not depend on micro-batch boundaries."""

from flowguard.queries.cleaning_sql import CAPTURES
from flowguard.queries.evaluation_sql import TEST_SUMMARIES
from flowguard.queries.signatures_sql import SIGNATURE_VERDICTS

STREAM_CAPTURE_FILES = f"""
    SELECT source_file, source_day,
           CASE WHEN len(lines) = 0 THEN 'empty' WHEN header_fits THEN 'loaded' ELSE 'bad_header' END AS status,
           len([line FOR line IN lines[2:] IF header_fits AND len(string_split(line, ',')) = 81]) AS loaded_lines,
           len(lines[2:]) - loaded_lines AS rejected_lines
    FROM {CAPTURES}
"""

STREAM_FLOW_FACTS = """
    SELECT flow_id, label_id, day_id, port_group_id, protocol_id,
           if(list_count([label_id, day_id, port_group_id, protocol_id]) = 4, 'facts', 'quarantine') AS written_to
    FROM typed_flows LEFT JOIN stored_labels USING (label, binary_label) LEFT JOIN stored_days USING (source_day)
    LEFT JOIN stored_port_groups USING (port_group) LEFT JOIN stored_protocols USING (protocol)
"""

STREAM_SIGNATURE_ALERT_COUNTS = f"""
    SELECT date_trunc('hour', flow_timestamp) AS hour_start, predicted_label, count(*) AS alerts,
           min(flow_timestamp) AS first_seen, max(flow_timestamp) AS last_seen
    FROM ({SIGNATURE_VERDICTS}) JOIN upload_flows USING (flow_id) WHERE predicted_label <> 'BENIGN' GROUP BY ALL
"""

STREAM_MODEL_METRICS = f"""
    SELECT run_id, detector, test_rows, correct_rows, class_count, accuracy, f1_macro, f1_weighted FROM {TEST_SUMMARIES}
"""
