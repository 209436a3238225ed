"""DuckDB SQL equivalents of the :mod:`rowferry.queries.scripts` queries that analyze raw script text."""

CLASSIFY_SCRIPTS = r"""
SELECT script_path, split(script_path, '/')[-1] AS file_name,
       CASE WHEN regexp_matches(lower(file_name), 'tera|\.bteq$') THEN 'teradata'
            WHEN contains(lower(file_name), 'db2') THEN 'db2' ELSE 'other' END AS name_dialect,
       CASE WHEN script_text IS NULL THEN name_dialect
            WHEN regexp_matches(lower(script_text), 'sel |qualify') THEN 'teradata'
            ELSE 'other' END AS dialect,
       strlen(script_text) AS size_bytes
FROM sql_scripts WHERE regexp_matches(script_path, '\.(sql|bteq|txt)$')
"""

AUDIT_SCRIPTS = r"""
WITH lines AS (
    SELECT script_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT script_path, split(translate(script_text, 'abcdefghijklmnopqrstuvwxyz',
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), chr(10)) AS lines
          FROM sql_scripts)),
counted AS (
    SELECT script_path, line_no,
           len(regexp_extract_all(line, '\bSEL\b')) AS sel,
           len(regexp_extract_all(line, '\bQUALIFY\b')) AS "qualify",
           len(regexp_extract_all(line, '\bDATE[ \t]+''')) AS date_literal,
           len(regexp_extract_all(line, '\bCOLLECT[ \t]+(STATS|STATISTICS)\b')) AS collect_stats,
           len(regexp_extract_all(line, '\bBYTEINT\b|\bTIMESTAMP\(6\)')) AS vendor_type
    FROM lines)
SELECT script_path, line_no, rule, if(rule = 'qualify', 'error', 'warning') AS severity,
       hits::INT AS hits
FROM counted UNPIVOT (hits FOR rule IN (sel, "qualify", date_literal, collect_stats, vendor_type))
WHERE hits > 0
"""

MIGRATION_REPORT = f"""
SELECT script_path, coalesce(sum(hits) FILTER (severity = 'warning'), 0)::BIGINT AS warnings,
       coalesce(sum(hits) FILTER (severity = 'error'), 0)::BIGINT AS errors,
       coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS rules_hit,
       count(*) FILTER (rule IN ('sel', 'date_literal')) > 0 AS rewritable,
       errors > 0 OR count(script_text) = 0 AS needs_review
FROM sql_scripts LEFT JOIN ({AUDIT_SCRIPTS}) USING (script_path) GROUP BY script_path
"""
