"""DuckDB reference SQL for the queries in :mod:`rowferry.queries.movement`."""

from rowferry.queries.comparison_sql import WITH_EMPLOYEES

_MOVED_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, 'success' AS status, count(*) AS rows_moved FROM {table}"
    for table in (
        "message_headers",
        "entity_feed",
        "entity_names",
        "summary_feed",
        "member_feed",
    )
)
MOVE_SCHEMA = f"""
SELECT *, 5::BIGINT AS tables_moved, 1::BIGINT AS tables_failed, 83.33::DECIMAL(5,2) AS success_rate
FROM ({_MOVED_TABLE_COUNTS} UNION ALL SELECT 'lost_feed', 'failed', 0)
"""

FULL_LOAD = f"{WITH_EMPLOYEES} SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM s"

INCREMENTAL_LOAD = f"""{WITH_EMPLOYEES},
actions AS (
    SELECT empno, CASE WHEN sum(target_copies) = 0 THEN 'inserted'
                       WHEN bool_and(source_copies = target_copies) THEN 'unchanged'
                       ELSE 'updated' END AS action
    FROM copies GROUP BY empno)
SELECT action, s.* FROM s JOIN actions USING (empno)
UNION ALL SELECT 'kept', * FROM t ANTI JOIN s USING (empno)
"""

MERGE_LOAD_POLICIES = f"""{WITH_EMPLOYEES}
SELECT 'overwrite' AS policy, 'source' AS origin, * FROM s
UNION ALL SELECT 'overwrite', 'target', * FROM t ANTI JOIN s USING (empno)
UNION ALL SELECT 'skip', 'source', * FROM s ANTI JOIN t USING (empno)
UNION ALL SELECT 'skip', 'target', * FROM t
UNION ALL SELECT 'append', 'source', * FROM s ANTI JOIN t USING (empno)
UNION ALL SELECT 'append', 'source', * REPLACE (empno || '_dup' AS empno)
          FROM s SEMI JOIN t USING (empno)
UNION ALL SELECT 'append', 'target', * FROM t
"""

COPY_THROUGH_DATABASE = (
    "SELECT * REPLACE (edlevel::INT AS edlevel) FROM employee_source"
)
