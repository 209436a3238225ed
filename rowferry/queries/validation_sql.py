"""DuckDB SQL equivalents of the :mod:`rowferry.queries.validation` queries."""

from collections.abc import Sequence

from rowferry.queries.comparison_sql import (
    COLUMNS,
    DIFF_SUMMARY,
    MONEY_COLUMNS,
    WITH_EMPLOYEES,
)


def _counts(
    pair_name: str,
    source: str,
    target: str,
    join_key: str | None,
    compared_columns: Sequence[str],
) -> str:
    columns_equal = " AND ".join(
        f"s.{column} IS NOT DISTINCT FROM t.{column}" for column in compared_columns
    )
    join_condition = f"s.{join_key} = t.{join_key}" if join_key else columns_equal
    return f"""SELECT '{pair_name}' AS pair_name,
        (SELECT count(*) FROM {source}) AS source_rows,
        (SELECT count(*) FROM {target}) AS target_rows,
        (SELECT count(*) FROM {source} s ANTI JOIN {target} t ON {join_condition}) AS missing_in_target,
        (SELECT count(*) FROM {target} t ANTI JOIN {source} s ON {join_condition}) AS missing_in_source,
        (SELECT count(*) FROM {source} s JOIN {target} t ON {join_condition} WHERE NOT ({columns_equal})) AS changed,
        {source == target} AS self_compared"""


_EMPLOYEE_COUNTS_SQL = _counts(
    "staff", "employee_source", "employee_target", "empno", COLUMNS
)
_SELF_COMPARISON_COUNTS_SQL = _counts(
    "self", "addresses", "addresses", "address_id", ["street", "house_no", "postcode"]
)
_DIFF_COUNT_EXPR = "missing_in_target + missing_in_source + changed"

VALIDATE_TABLE_PAIR = f"""{WITH_EMPLOYEES}
SELECT source_rows, target_rows, abs(source_rows - target_rows) AS row_gap,
       * EXCLUDE (source_rows, target_rows),
       NOT EXISTS (FROM copies WHERE source_copies != target_copies) AS checksum_match
FROM ({DIFF_SUMMARY})
"""

VALIDATE_SCHEMA = f"""
SELECT pair_name, if({_DIFF_COUNT_EXPR} > 0, 'different', 'match') AS status, * EXCLUDE (pair_name)
FROM ({_EMPLOYEE_COUNTS_SQL} UNION ALL {_SELF_COMPARISON_COUNTS_SQL}
    UNION ALL {_counts("pay", "employee_source", "employee_target", "empno", MONEY_COLUMNS)}
    UNION ALL
    {_counts("bodies", "message_approvals", "entity_feed", "body_id", ["entity_tin", "batch_id"])}
    UNION ALL
    {_counts("reports", "summary_feed", "member_feed", None, ["report_id", "res_country"])})
UNION ALL SELECT 'lost', 'error', NULL, NULL, NULL, NULL, NULL, false
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(s.{column} IS DISTINCT FROM t.{column}, '{column}', NULL)"
    for column in ("workdept", *MONEY_COLUMNS)
)
VALIDATE_SCOPED_PAIR = f"""
WITH s AS (FROM employee_source WHERE hiredate >= DATE '2010-01-01'),
t AS (FROM employee_target WHERE hiredate >= DATE '2010-01-01')
SELECT 'missing_in_target' AS status, empno, NULL AS changed_fields FROM s ANTI JOIN t USING (empno)
UNION ALL SELECT 'missing_in_source', empno, NULL FROM t ANTI JOIN s USING (empno)
UNION ALL SELECT 'changed', s.empno, concat_ws(',', {_CHANGED_FIELD_EXPRS}) AS fields
FROM s JOIN t ON s.empno = t.empno WHERE fields != ''
"""

VALIDATION_RUN_TOTALS = f"""
SELECT count(*) AS total_tables, count(*) FILTER ({_DIFF_COUNT_EXPR} > 0) AS tables_with_differences,
       sum({_DIFF_COUNT_EXPR})::BIGINT AS total_differences, sum(source_rows)::BIGINT AS total_source_rows,
       sum(target_rows)::BIGINT AS total_target_rows
FROM ({_EMPLOYEE_COUNTS_SQL} UNION ALL {_SELF_COMPARISON_COUNTS_SQL}
    UNION ALL {_counts("bodies", "message_approvals", "entity_feed", "body_id", ["entity_tin"])})
"""

LATEST_RUN_RESULTS = f"""{WITH_EMPLOYEES}
SELECT 'run_20250102' AS run_id, 'employee_source' AS table_name, status, empno,
       count(*) AS differences
FROM differences GROUP BY status, empno
"""

REPAIR_AND_REVALIDATE = f"""{WITH_EMPLOYEES}
SELECT empno, CASE WHEN sum(target_copies) = 0 THEN 'insert'
                   WHEN sum(source_copies) = 0 THEN 'delete' ELSE 'replace' END AS action,
       sum(greatest(target_copies - source_copies, 0))::BIGINT AS rows_deleted,
       sum(greatest(source_copies - target_copies, 0))::BIGINT AS rows_inserted
FROM copies GROUP BY empno HAVING bool_or(source_copies != target_copies)
"""
