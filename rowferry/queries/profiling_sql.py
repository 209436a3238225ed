"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`rowferry.queries.profiling`."""

from itertools import combinations

from rowferry.queries.comparison_sql import COLUMNS, TEXT_COLUMNS, WITH_EMPLOYEES

COMPARE_COLUMN_PROFILES = WITH_EMPLOYEES + " UNION ALL ".join(
    f"""SELECT '{side}' AS side, '{column}' AS field, count(*) - count({column}) AS null_count,
               count(DISTINCT {column}) AS distinct_count, min({column})::VARCHAR AS min_value,
               max({column})::VARCHAR AS max_value,
               max(length({column if column in TEXT_COLUMNS else "NULL::VARCHAR"}))::INT AS max_length
        FROM sides WHERE side = '{side}'"""
    for side in ("source", "target")
    for column in COLUMNS
)

DUPLICATE_KEYS = f"""{WITH_EMPLOYEES}
SELECT side, empno, count(*) AS row_count, count(DISTINCT sides) AS distinct_rows
FROM sides GROUP BY side, empno HAVING count(*) > 1
"""

_KEY_LIKE_COLUMNS = {
    "employee_source": ("empno", "midinit", "phoneno"),
    "member_feed": ("seq_id", "sender_id", "batch_id"),
    "addresses": ("address_id", "house_no", "postcode"),
}
PROFILE_KEY_CANDIDATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {candidate_no} AS candidate_no,
               count(*) AS row_count, count(*) - count({column}) AS null_count,
               count(DISTINCT {column}) AS distinct_count, distinct_count = row_count AS is_key
        FROM {table}"""
    for table, columns in _KEY_LIKE_COLUMNS.items()
    for candidate_no, column in enumerate(columns, start=1)
)

_CANDIDATE_COLUMNS = (
    "birthdate",
    "empno",
    "firstnme",
    "hiredate",
    "lastname",
    "phoneno",
    "workdept",
)
_UNIQUENESS_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT {list(key_columns)} AS names,
               count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in key_columns)}) AS rows_with_null
        FROM staff HAVING count(*) = count(DISTINCT row({", ".join(key_columns)}))"""
    for key_size in range(1, len(_CANDIDATE_COLUMNS) + 1)
    for key_columns in combinations(_CANDIDATE_COLUMNS, key_size)
)
DISCOVER_COMPOSITE_KEYS = f"""
WITH staff AS MATERIALIZED (SELECT DISTINCT * FROM employee_source),
keys AS MATERIALIZED ({_UNIQUENESS_CHECKS_SQL})
SELECT array_to_string(names, ',') AS key_columns, len(names)::INT AS key_size, rows_with_null
FROM keys k
WHERE NOT EXISTS (FROM keys part WHERE part.names != k.names AND list_has_all(k.names, part.names))
"""
