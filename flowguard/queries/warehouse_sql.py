"""DuckDB reference SQL for :mod:`flowguard.queries.warehouse`."""

from flowguard.queries.cleaning_sql import CLEAN_FLOWS
from flowguard.queries.common_sql import (
    FACT_COLUMNS,
    FLAT_FLOW_COLUMNS,
    FLOW_KEY,
    MEASURE_LIST,
)

_NEW_FACTS = """(
    FROM typed_flows JOIN stored_labels USING (label, binary_label) JOIN stored_days USING (source_day)
    JOIN stored_port_groups USING (port_group) JOIN stored_protocols USING (protocol)
)"""

_DIMENSION_VALUES = """(
    SELECT 'label' AS dimension, label AS member, binary_label FROM typed_flows WHERE trim(label, ' ') <> ''
    UNION ALL SELECT 'day', source_day, NULL FROM typed_flows WHERE source_day IS NOT NULL
    UNION ALL SELECT 'port_group', port_group, NULL FROM typed_flows WHERE port_group IS NOT NULL
    UNION ALL SELECT 'protocol', protocol, NULL FROM typed_flows WHERE trim(protocol, ' ') <> ''
)"""

REBUILD_WAREHOUSE = f"""
    SELECT record_id, dense_rank() OVER (ORDER BY label) AS label_id,
           dense_rank() OVER (ORDER BY source_day NULLS LAST) AS day_id,
           dense_rank() OVER (ORDER BY port_group) AS port_group_id,
           dense_rank() OVER (ORDER BY protocol) AS protocol_id,
           label, binary_label, source_day, port_group, protocol,
           source_port, destination_port, flow_timestamp, {MEASURE_LIST}
    FROM {CLEAN_FLOWS} QUALIFY source_day IS NOT NULL
"""

BUILD_STAR_DIMENSIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member, binary_label) AS member_id
    FROM (SELECT DISTINCT * FROM {_DIMENSION_VALUES} WHERE dimension <> 'label' OR binary_label IS NOT NULL)
"""

BUILD_FLOW_FACTS = f"SELECT flow_id, {FACT_COLUMNS} FROM {_NEW_FACTS}"

_KEY_CHECK = """
    SELECT '{0}' AS key_column, count(*) AS fact_rows, count(*) - count({0}) AS null_rows,
           count(*) FILTER (orphan) AS orphan_rows,
           coalesce(list(DISTINCT {0} ORDER BY {0}) FILTER (orphan), []) AS orphan_ids, orphan_rows = 0 AS holds
    FROM (SELECT {0}, {0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1}) AS orphan FROM stored_facts)
"""

CHECK_FOREIGN_KEYS = "UNION ALL".join(
    _KEY_CHECK.format(f"{name}_id", f"stored_{name}s")
    for name in ("label", "day", "port_group", "protocol")
)

WAREHOUSE_SANITY_COUNTS = """
    WITH members (breakdown, member) AS (
        SELECT 'label', label FROM stored_facts JOIN stored_labels USING (label_id)
        UNION ALL SELECT 'binary_label', binary_label FROM stored_facts JOIN stored_labels USING (label_id)
        UNION ALL SELECT 'source_day', source_day FROM stored_facts JOIN stored_days USING (day_id)
    )
    SELECT breakdown, member, count(*) AS flows,
           row_number() OVER (PARTITION BY breakdown ORDER BY count(*) DESC, member)::INT AS flow_rank
    FROM members GROUP BY breakdown, member
"""

FLATTEN_TRAINING_VIEW = f"""
    SELECT {FLAT_FLOW_COLUMNS}
    FROM stored_facts JOIN stored_labels USING (label_id) JOIN stored_days USING (day_id)
    JOIN stored_port_groups USING (port_group_id) JOIN stored_protocols USING (protocol_id)
"""

UPSERT_DIMENSIONS = f"""
    WITH stored (dimension, member, binary_label, stored_id) AS (
        SELECT 'label', label, binary_label, label_id FROM stored_labels
        UNION ALL SELECT 'day', source_day, NULL, day_id FROM stored_days
        UNION ALL SELECT 'port_group', port_group, NULL, port_group_id FROM stored_port_groups
        UNION ALL SELECT 'protocol', protocol, NULL, protocol_id FROM stored_protocols
    ), used AS (SELECT dimension, member, count(*) AS flows FROM {_DIMENSION_VALUES} GROUP BY ALL)
    SELECT dimension, member,
           if(dimension = 'label', coalesce(binary_label, if(member = 'BENIGN', member, 'ATTACK')), NULL)
               AS binary_label,
           stored_id,
           coalesce(stored_id, coalesce(max(stored_id) OVER (PARTITION BY dimension), 0)
                               + row_number() OVER (PARTITION BY dimension, stored_id ORDER BY member)) AS member_id,
           coalesce(flows, 0) AS flows
    FROM stored FULL JOIN used USING (dimension, member)
"""

MERGE_NEW_FLOWS = f"""
    SELECT flow_id, {FACT_COLUMNS} FROM (FROM stored_facts UNION ALL BY NAME FROM {_NEW_FACTS})
    QUALIFY flow_id IS NULL
         OR row_number() OVER (PARTITION BY {FLOW_KEY}, label_id ORDER BY flow_id NULLS FIRST) = 1
"""

RELOAD_CAPTURE_DAY = f"""
    WITH session AS (SELECT day_id FROM stored_days WHERE source_day = 'Thursday-Afternoon'),
         sides (side, day_id, flow_duration) AS (
             SELECT 'before', day_id, 0 FROM stored_facts
             UNION ALL SELECT 'after', day_id, flow_duration FROM stored_facts ANTI JOIN session USING (day_id)
             UNION ALL SELECT 'after', day_id, flow_duration FROM {_NEW_FACTS} SEMI JOIN session USING (day_id)
         )
    SELECT day_id, count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after,
           sum(flow_duration) AS duration_after
    FROM sides GROUP BY ALL
"""

EXPORT_FLAT_TABLE = f"""
    SELECT flow_id, source_port, destination_port, nullif(protocol, '') AS protocol, flow_timestamp, {MEASURE_LIST},
           nullif(label, '') AS label, nullif(binary_label, '') AS binary_label,
           nullif(port_group, '') AS port_group, nullif(source_day, '') AS source_day
    FROM typed_flows
"""

FETCH_FLOWS_BY_LABEL = f"""
    SELECT label, {FACT_COLUMNS} FROM stored_facts JOIN stored_labels USING (label_id) WHERE label = 'DDoS'
"""

FETCH_ATTACK_SAMPLE = """
    SELECT flow_id, flow_timestamp, destination_port, protocol, flow_duration, flow_bytes_s, label
    FROM typed_flows WHERE label <> 'BENIGN' ORDER BY flow_id LIMIT 5000
"""
