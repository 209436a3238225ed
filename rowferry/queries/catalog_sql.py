"""DuckDB SQL equivalents of the queries in :mod:`rowferry.queries.catalog`."""

_WITH_TABLES = """
WITH tables AS (
    SELECT side, schema_name, table_name, list(column_name ORDER BY column_no, column_name) AS names
    FROM catalog_columns GROUP BY ALL),
s AS (FROM tables WHERE side = 'source'),
t AS (FROM tables WHERE side = 'target')
"""

CATALOG_INVENTORY = """
SELECT side, schema_name, table_name, column_name,
       row_number() OVER (PARTITION BY side, schema_name, table_name
                          ORDER BY column_no, column_name)::INT AS column_position,
       CASE WHEN type_length IS NULL THEN type
            WHEN type IN ('DECIMAL', 'NUMERIC')
                THEN type || '(' || type_length || ',' || coalesce(type_scale, 0) || ')'
            WHEN type IN ('CHAR', 'CHARACTER', 'VARCHAR', 'VARCHAR2')
                THEN type || '(' || type_length || ')'
            ELSE type END AS declared_type
FROM (SELECT *, upper(trim(type_name, ' ')) AS type FROM catalog_columns)
WHERE NOT (side = 'source' AND schema_name LIKE 'SYS%')
"""

TABLE_DEFINITIONS = f"""
SELECT side, schema_name, table_name, count(*) - count(declared_type) AS untyped_columns,
       if(untyped_columns > 0, NULL, printf('CREATE TABLE "%s"."%s" (\n  %s\n)',
           replace(schema_name, '"', '""'), replace(table_name, '"', '""'),
           string_agg(printf('"%s" %s', replace(column_name, '"', '""'), declared_type), ',\n  '
                      ORDER BY column_position))) AS definition
FROM ({CATALOG_INVENTORY}) GROUP BY side, schema_name, table_name
"""

SELECT_TABLES = """
SELECT schema_name, table_name,
       regexp_extract(lower(table_name), '^(order|user|product)') || '*' AS matched_pattern,
       count(*) AS column_count
FROM catalog_columns
WHERE side = 'source' AND matched_pattern != '*'
  AND NOT regexp_matches(lower(table_name), '_(backup|archive|temp)$')
GROUP BY ALL
"""

DISCOVER_SCHEMA_TABLES = f"""{_WITH_TABLES},
rest AS (
    SELECT *, lower(table_name) AS folded,
           row_number() OVER (PARTITION BY side, schema_name, lower(table_name)
                              ORDER BY table_name) AS place
    FROM (FROM s ANTI JOIN t USING (schema_name, table_name)
          UNION ALL FROM t ANTI JOIN s USING (schema_name, table_name))),
matches AS (
    SELECT schema_name, table_name AS source_table, table_name AS target_table,
           'exact' AS match_type, s.names
    FROM s JOIN t USING (schema_name, table_name)
    UNION ALL
    SELECT schema_name, a.table_name, b.table_name,
           CASE WHEN b.side IS NULL THEN 'source_only' WHEN a.side IS NULL THEN 'target_only'
                ELSE 'case_insensitive' END,
           if(b.side IS NULL, NULL, a.names)
    FROM (FROM rest WHERE side = 'source') a
    FULL JOIN (FROM rest WHERE side = 'target') b USING (schema_name, folded, place))
SELECT * EXCLUDE (names, likely), if(len(likely) > 0, likely[1:3], names[1:1]) AS suggested_keys
FROM (SELECT *, [n FOR n IN names IF regexp_matches(lower(n), 'id|pk|key|code|num|no')] AS likely
      FROM matches)
"""

MANIFEST_ROUND_TRIP = f"""{_WITH_TABLES}
SELECT schema_name || '.' || table_name AS source_table, source_table AS target_table,
       [trim(n, ' ') FOR n IN split(s.names[1], ',') IF trim(n, ' ') != ''] AS key_fields,
       [trim(n, ' ') FOR n IN split(array_to_string(s.names, ', '), ',') IF trim(n, ' ') != '']
           AS include_fields
FROM s JOIN t USING (schema_name, table_name)
"""

SCHEMA_DRIFT = f"""{_WITH_TABLES},
pairs AS (
    SELECT s.schema_name, s.table_name AS source_table, t.table_name AS target_table
    FROM s JOIN t ON s.schema_name = t.schema_name AND lower(s.table_name) = lower(t.table_name)),
typed AS (
    SELECT p.*, side, column_name, lower(column_name) AS folded,
           CASE upper(trim(type_name, ' ')) WHEN 'CHARACTER' THEN 'CHAR'
                WHEN 'VARCHAR2' THEN 'VARCHAR' WHEN 'NUMERIC' THEN 'DECIMAL'
                ELSE upper(trim(type_name, ' ')) END AS type,
           coalesce(type_length, 0) AS length, coalesce(type_scale, 0) AS scale
    FROM pairs p JOIN catalog_columns c ON c.schema_name = p.schema_name
    WHERE c.table_name = if(side = 'source', source_table, target_table))
SELECT schema_name, source_table, target_table,
       a.column_name AS source_column, b.column_name AS target_column,
       CASE WHEN b.side IS NULL THEN 'missing_in_target'
            WHEN a.side IS NULL THEN 'missing_in_source'
            WHEN a.type IS NULL OR b.type IS NULL THEN 'unknown_type'
            WHEN a.type != b.type THEN 'retyped'
            WHEN b.length < a.length OR b.scale < a.scale THEN 'narrowed'
            WHEN b.length > a.length OR b.scale > a.scale THEN 'widened' END AS drift
FROM (FROM typed WHERE side = 'source') a
FULL JOIN (FROM typed WHERE side = 'target') b
    USING (schema_name, source_table, target_table, folded)
WHERE drift IS NOT NULL
"""

PLAN_TARGET_SCHEMA = """
WITH renamed AS (
    SELECT *, upper(trim(type_name, ' ')) AS listed,
           CASE WHEN listed IN ('CV', 'VARCHAR2') THEN 'VARCHAR' WHEN listed IN ('CF', 'CHARACTER') THEN 'CHAR'
                WHEN listed IN ('D', 'NUMERIC') THEN 'DECIMAL' WHEN listed IN ('I1', 'I2', 'BYTEINT') THEN 'SMALLINT'
                WHEN listed = 'I' THEN 'INTEGER' WHEN listed = 'I8' THEN 'BIGINT'
                WHEN listed IN ('F', 'FLOAT') THEN 'DOUBLE' WHEN listed = 'DA' THEN 'DATE'
                WHEN listed = 'TS' THEN 'TIMESTAMP' ELSE listed END AS base
    FROM catalog_columns),
typed AS (
    SELECT *, lower(column_name) NOT IN ('order_scan', 'user_remark') AS kept,
           CASE WHEN type_length IS NULL THEN base
                WHEN base = 'DECIMAL' THEN base || '(' || type_length || ',' || coalesce(type_scale, 0) || ')'
                WHEN base IN ('CHAR', 'VARCHAR') THEN base || '(' || type_length || ')' ELSE base END AS type
    FROM renamed),
tables AS (
    SELECT side, schema_name, table_name,
           list(column_name || ' ' || type ORDER BY column_no, column_name) FILTER (kept) AS lines,
           list(lower(column_name) || chr(0) || type) FILTER (kept) AS folded,
           coalesce(bool_or(type IS NULL) FILTER (kept), true) AS unclear
    FROM typed GROUP BY ALL)
SELECT s.schema_name, s.table_name, if(s.unclear, NULL, s.lines) AS definitions,
       CASE WHEN s.unclear THEN 'review' WHEN count(t.table_name) = 0 THEN 'create'
            WHEN bool_or(list_has_all(t.folded, s.folded)) THEN 'ready' ELSE 'alter' END AS action
FROM tables s LEFT JOIN tables t
    ON t.side = 'target' AND t.schema_name = s.schema_name AND lower(t.table_name) = lower(s.table_name)
WHERE s.side = 'source' GROUP BY s.schema_name, s.table_name, s.unclear, s.lines
"""
