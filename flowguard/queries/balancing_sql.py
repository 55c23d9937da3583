"""DuckDB SQL equivalents of the :mod:`flowguard.queries.balancing` queries that need no neighbour search."""

from flowguard.queries.common_sql import TRAIN_FLOWS

OVERSAMPLING_TARGETS = f"""
    SELECT label, flows, if(goal > flows, goal, NULL) AS target, greatest(goal - flows, 0) AS to_add
    FROM (
        SELECT label, count(*) AS flows, least(2000, max(count(*)) OVER () // 2) AS goal
        FROM {TRAIN_FLOWS} GROUP BY label
    )
"""
