"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`flowguard.queries.profiles`."""

from flowguard.queries.cleaning_sql import CLEAN_FLOWS
from flowguard.queries.common_sql import TRAIN_FLOWS

HOURLY_ATTACK_PROFILE = f"""
    SELECT *, flows / sum(flows) OVER (PARTITION BY source_day, hour_of_day) AS share_of_hour,
           flows / sum(flows) OVER (PARTITION BY label) AS share_of_label
    FROM (SELECT source_day, hour_of_day, label, count(*) AS flows FROM {TRAIN_FLOWS} GROUP BY ALL)
"""

PORT_TRAFFIC_PROFILE = f"""
    SELECT destination_port, port_group, count(*) AS flows, count(*) FILTER (binary_label = 'ATTACK') AS attack_flows,
           first(label ORDER BY class_flows DESC, label) FILTER (binary_label = 'ATTACK') AS top_attack,
           quantile_cont(flow_duration, 0.5) AS median_duration, quantile_cont(flow_bytes_s, 0.95) AS p95_bytes_s
    FROM (SELECT *, count(*) OVER (PARTITION BY destination_port, label) AS class_flows FROM {CLEAN_FLOWS})
    GROUP BY ALL
"""
