"""DuckDB SQL equivalents of the queries in :mod:`rowferry.queries.comparison`."""

TEXT_COLUMNS = (
    "empno",
    "firstnme",
    "midinit",
    "lastname",
    "workdept",
    "phoneno",
    "job",
    "sex",
)
MONEY_COLUMNS = ("salary", "bonus", "comm")
COLUMNS = (
    *TEXT_COLUMNS[:6],
    "hiredate",
    "job",
    "edlevel",
    "sex",
    "birthdate",
    *MONEY_COLUMNS,
)

_ALIGNED_COLUMNS = """empno, firstnme, midinit, lastname, workdept, phoneno, hiredate, job,
    edlevel::INT AS edlevel, sex, birthdate, salary::DECIMAL(12,3) AS salary,
    bonus::DECIMAL(12,3) AS bonus, comm::DECIMAL(12,3) AS comm"""
_CELL_DIFFS = " UNION ALL ".join(
    f"""SELECT s.empno, '{name}' AS field, s.{name}::VARCHAR AS source_value,
               t.{name}::VARCHAR AS target_value
        FROM s JOIN t ON s.empno = t.empno WHERE s.{name} IS DISTINCT FROM t.{name}"""
    for name in COLUMNS
)
_CHANGED_COLUMNS = " + ".join(
    f"(s.{name} IS DISTINCT FROM t.{name})::INT" for name in COLUMNS
)

WITH_EMPLOYEES = f"""
WITH s AS (SELECT {_ALIGNED_COLUMNS} FROM employee_source),
t AS (SELECT {_ALIGNED_COLUMNS} FROM employee_target),
sides AS (SELECT 'source' AS side, * FROM s UNION ALL SELECT 'target', * FROM t),
copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS source_copies,
           count(*) FILTER (side = 'target') AS target_copies
    FROM sides GROUP BY ALL),
differences AS (
    SELECT 'missing_in_target' AS status, empno, NULL::INT AS changed_columns,
           lastname AS source_lastname, NULL AS target_lastname
    FROM s ANTI JOIN t USING (empno)
    UNION ALL
    SELECT 'missing_in_source', empno, NULL, NULL, lastname FROM t ANTI JOIN s USING (empno)
    UNION ALL
    SELECT 'changed', s.empno, {_CHANGED_COLUMNS} AS n, s.lastname, t.lastname
    FROM s JOIN t ON s.empno = t.empno WHERE n > 0)
"""
_ROWS_PER_SIDE = """sum(source_copies)::BIGINT AS source_rows,
    sum(target_copies)::BIGINT AS target_rows"""

DIFF_SUMMARY = f"""{WITH_EMPLOYEES}
SELECT (SELECT count(*) FROM s) AS source_rows, (SELECT count(*) FROM t) AS target_rows,
       count(*) FILTER (status = 'missing_in_target') AS missing_in_target,
       count(*) FILTER (status = 'missing_in_source') AS missing_in_source,
       count(*) FILTER (status = 'changed') AS changed, count(*) > 0 AS has_differences
FROM differences
"""

ROW_COUNTS = """
SELECT *, abs(source_rows - target_rows) AS row_gap
FROM (SELECT count(*) AS source_rows FROM employee_source),
     (SELECT count(*) AS target_rows FROM employee_target)
"""

DIFF_TABLES = f"{WITH_EMPLOYEES} FROM differences"

MISSING_ROWS = f"""{WITH_EMPLOYEES}
SELECT 'missing_in_target' AS status, * FROM s ANTI JOIN t USING (empno, workdept)
UNION ALL SELECT 'missing_in_source', * FROM t ANTI JOIN s USING (empno, workdept)
"""

CHANGED_ROWS = f"""{WITH_EMPLOYEES}
SELECT s.empno, {", ".join(f"s.{n} AS source_{n}, t.{n} AS target_{n}" for n in COLUMNS[1:])}
FROM s JOIN t ON s.empno = t.empno WHERE {_CHANGED_COLUMNS} > 0
"""

FIELD_DIFFS = f"{WITH_EMPLOYEES} {_CELL_DIFFS}"

DIFF_SAMPLES = f"""{WITH_EMPLOYEES}
SELECT status, row_number() OVER (PARTITION BY status ORDER BY empno NULLS LAST)::INT AS sample_no,
       empno, count(*) OVER (PARTITION BY status) AS total, total > 10 AS truncated
FROM differences QUALIFY sample_no <= 10
"""

KEYLESS_DIFF = f"""{WITH_EMPLOYEES}
SELECT if(side = 'source', 'missing_in_target', 'missing_in_source') AS status, * EXCLUDE (side)
FROM sides
QUALIFY count(DISTINCT side) OVER (PARTITION BY {", ".join(COLUMNS)}) = 1
"""

KEYLESS_DIFF_COPIES = (
    f"{WITH_EMPLOYEES} FROM copies WHERE source_copies != target_copies"
)

LENIENT_DIFF = f"""{WITH_EMPLOYEES},
trimmed AS (
    SELECT * EXCLUDE (side) REPLACE ({", ".join(f"rtrim({n}, ' ') AS {n}" for n in TEXT_COLUMNS)}),
           count(*) FILTER (side = 'source') AS source_copies,
           count(*) FILTER (side = 'target') AS target_copies
    FROM sides GROUP BY ALL)
SELECT empno, CASE WHEN sum(target_copies) = 0 THEN 'missing_in_target'
                   WHEN sum(source_copies) = 0 THEN 'missing_in_source'
                   ELSE 'changed' END AS status, {_ROWS_PER_SIDE}
FROM trimmed GROUP BY empno HAVING bool_or(source_copies != target_copies)
"""

_SUMS = ", ".join(
    f"sum({name} * nullif({side}_copies, 0))::DECIMAL(38,3) AS {side}_{name}"
    for name in MONEY_COLUMNS
    for side in ("source", "target")
)
GROUPED_RECONCILE = f"""{WITH_EMPLOYEES}
SELECT workdept, {_ROWS_PER_SIDE}, {_SUMS}, bool_and(source_copies = target_copies) AS content_match
FROM copies GROUP BY workdept
"""

MISMATCH_CAUSES = f"""{WITH_EMPLOYEES}
SELECT field,
       CASE WHEN source_value IS NULL THEN 'null_in_source'
            WHEN target_value IS NULL THEN 'null_in_target'
            WHEN field IN {MONEY_COLUMNS} THEN if(
                abs(source_value::DECIMAL(18,3) - target_value::DECIMAL(18,3)) < 0.01,
                'rounding', 'other')
            WHEN field NOT IN {TEXT_COLUMNS} THEN 'other'
            WHEN rtrim(source_value, ' ') = rtrim(target_value, ' ') THEN 'padding'
            WHEN lower(source_value) = lower(target_value) THEN 'case'
            WHEN starts_with(source_value, target_value) THEN 'truncated'
            ELSE 'other' END AS cause,
       count(*) AS cells, count(DISTINCT empno) AS distinct_keys
FROM ({_CELL_DIFFS}) GROUP BY field, cause
"""

_ENCODED_ROW = " || ".join(
    f"coalesce(length({name}::VARCHAR) || ':' || {name}::VARCHAR, '~')"
    for name in sorted(COLUMNS)
)
TABLE_CHECKSUMS = f"""{WITH_EMPLOYEES},
hashes AS (SELECT side, ('0x' || left(md5({_ENCODED_ROW}), 15))::BIGINT AS hash FROM sides),
sums AS (
    SELECT side, count(hash) AS row_count, coalesce(sum(hash), 0)::VARCHAR AS checksum
    FROM (VALUES ('source'), ('target')) v(side) LEFT JOIN hashes USING (side) GROUP BY side)
SELECT *, count(DISTINCT checksum) OVER () = 1 AS checksum_match FROM sums
"""

CHECKSUM_DRILLDOWN = f"""{WITH_EMPLOYEES}
SELECT prefix_length, left(empno, prefix_length) AS key_prefix, {_ROWS_PER_SIDE}
FROM copies, (VALUES (2), (4), (6), (8)) v(prefix_length)
GROUP BY prefix_length, key_prefix HAVING bool_or(source_copies != target_copies)
"""
