"""DuckDB SQL batch equivalents of the final results of :mod:`rowferry.queries.streams`."""

from rowferry.queries.comparison_sql import WITH_EMPLOYEES
from rowferry.queries.history_sql import FOREIGN_SUMMARIES, same_message

CONTINUOUS_SYNC = """
SELECT country, entity_tin, tin, seq_id, batch_id, issued_by, member_name
FROM member_feed WHERE entity_tin IS NOT NULL AND tin IS NOT NULL AND op_type IN ('I', 'A', 'D')
QUALIFY row_number() OVER (PARTITION BY country, entity_tin, tin ORDER BY seq_id DESC) = 1
    AND op_type != 'D'
"""

STREAM_SUMMARY_HISTORY = f"""
SELECT seq_id, doc_ref, revenue, valid_from, valid_to, is_current FROM {FOREIGN_SUMMARIES}
"""

STREAM_RECONCILE = f"""{WITH_EMPLOYEES}
SELECT workdept, verdict, sum(target_copies)::BIGINT AS row_count
FROM (SELECT *, CASE WHEN empno IS NULL THEN 'no_key'
                     WHEN NOT EXISTS (FROM s WHERE s.empno = copies.empno) THEN 'missing_in_source'
                     WHEN source_copies > 0 THEN 'identical' ELSE 'changed' END AS verdict
      FROM copies WHERE target_copies > 0)
GROUP BY workdept, verdict
"""

STREAM_APPROVAL_GATE = f"""
SELECT DISTINCT seq_id, country, batch_id, body_id, op_type, doc_ref FROM entity_feed e
WHERE country = 'NL' OR EXISTS (
    FROM message_approvals a
    WHERE process_flag = 'Y' AND {same_message("a", "e")} AND a.body_id = e.body_id)
"""

STREAM_LATE_MESSAGES = """
SELECT date_trunc('week', received_at)::DATE AS week_start, country, count(*) AS messages,
       count(*) FILTER (message_type = 'CORRECTION') AS corrections,
       count(*) FILTER (staged_at > received_at + INTERVAL 192 HOUR) AS late_messages,
       max(batch_id) AS highest_batch
FROM message_headers GROUP BY ALL
"""
