"""DuckDB reference SQL for the queries in :mod:`rowferry.queries.relational`."""

from rowferry.queries.history_sql import same_message

TOP_ROWS = """
SELECT row_number() OVER (
           ORDER BY salary DESC NULLS LAST, empno NULLS LAST, lastname NULLS LAST)::INT AS row_no,
       empno, lastname, salary
FROM employee_source QUALIFY row_no <= 100
"""

_MATCHING_APPROVALS_SQL = (
    f"FROM message_approvals a WHERE {same_message('a', 'e')} AND a.body_id = e.body_id"
)
GATE_CHANGES = f"""
SELECT seq_id, body_id, op_type, doc_type,
       CASE WHEN NOT EXISTS ({_MATCHING_APPROVALS_SQL}) THEN 'no_approval'
            WHEN NOT EXISTS ({_MATCHING_APPROVALS_SQL} AND process_flag = 'Y') THEN 'rejected'
            WHEN doc_type = 'OECD0' THEN 'resend'
            WHEN doc_type = 'OECD3' THEN 'withdrawal'
            WHEN op_type NOT IN ('I', 'A') THEN 'other_op' ELSE 'pass' END AS verdict
FROM entity_feed e WHERE country != 'NL'
"""

JOIN_BLANK_SAFE = f"""
SELECT seq_id, m.sender_id, message_id, report_period, received_at
FROM member_feed m LEFT JOIN message_headers h ON {same_message("m", "h")}
"""

FIRST_DELIVERIES = """
SELECT seq_id, batch_id, body_id, report_id, member_id, member_name,
       rank() OVER (PARTITION BY batch_id, body_id, report_id ORDER BY member_id)::INT AS member_rank
FROM member_feed WHERE op_type IN ('I', 'A')
QUALIFY rank() OVER (PARTITION BY batch_id, body_id, report_id, member_id ORDER BY seq_id) = 1
"""

DISTINCT_CHANGES = """
SELECT message_ref, coalesce(sender_id, '') AS sender_id, country, batch_id, body_id, doc_ref,
       corr_doc_ref, op_type, count(*) AS detail_rows, min(seq_id) AS first_seq_id
FROM member_feed WHERE op_type IN ('A', 'D') GROUP BY ALL
"""

PATCH_VALUES = """
SELECT seq_id, country, s.res_country AS old_res_country,
       coalesce(new_value, s.res_country) AS res_country, revenue, new_value IS NOT NULL AS patched
FROM summary_feed s LEFT JOIN (
    VALUES ('DE', 'UK', 'GB'), ('NL', 'UK', 'GB'), ('US', 'UK', 'GB'), ('DE', 'GB', 'SE')
) p(country, res_country, new_value) USING (country, res_country)
"""

EXCLUDE_KEYS = """
SELECT seq_id, country, issued_by, tin FROM member_feed
WHERE tin NOT IN ('NOTIN', 'NO TIN') AND issued_by IS NOT NULL
  AND NOT (country = 'DE' AND issued_by = 'BE' OR country = 'US' AND issued_by = 'US')
"""

LATEST_MESSAGE_PER_SENDER = """
SELECT country, coalesce(sender_id, '') AS sender_id, message_id, message_ref, report_period,
       received_at
FROM message_headers WHERE year(received_at) = 2023
QUALIFY row_number() OVER (
    PARTITION BY country, coalesce(sender_id, '') ORDER BY received_at DESC, message_id DESC) = 1
"""

GROUP_VALUE_COUNTS = """
SELECT seq_id, country, entity_tin, count(*) OVER w AS group_rows, count(tin) OVER w AS filled_tins
FROM member_feed WINDOW w AS (PARTITION BY country, entity_tin)
"""

RUNNING_SUMS = """
SELECT seq_id, entity_tin, currency,
       sum(tax_paid) OVER (PARTITION BY entity_tin, currency ORDER BY batch_id, seq_id)
           AS running_tax,
       (sum(employees) OVER (ORDER BY batch_id, seq_id))::BIGINT AS running_employees
FROM (SELECT DISTINCT * FROM summary_feed)
"""
