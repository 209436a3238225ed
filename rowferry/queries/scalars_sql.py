"""DuckDB reference SQL for the queries in :mod:`rowferry.queries.scalars`."""

NULL_DEFAULTS = """
SELECT seq_id, nullif(tax_paid, 0) AS tax_or_null, coalesce(tax_paid, 0) AS tax_or_zero,
       coalesce(currency, 'EUR') AS currency_or_default,
       coalesce(revenue, profit, tax_paid) AS first_amount,
       revenue::DOUBLE / nullif(employees, 0) AS revenue_per_employee
FROM summary_feed
"""

STRING_SEARCH = """
SELECT seq_id, strpos(tin, 'NL')::INT AS nl_at,
       (strpos(tin[9:], 'B') + 8 * contains(tin[9:], 'B')::INT)::INT AS b_from_9,
       (length(regexp_extract(tin, '^[^0-9]*[0-9]+')) + regexp_matches(tin, '[0-9]')::INT)::INT
           AS after_digits,
       strpos(member_name, '.')::INT AS dot_at
FROM member_feed
"""

STRING_EDIT = """
SELECT seq_id, trim(member_name, ' ') AS name_trimmed, length(name_trimmed)::INT AS name_length,
       name_trimmed[3:12] AS name_piece, regexp_replace(tin, '[.-]', '', 'g') AS tin_compact,
       lpad(tin_compact, 12, '0') AS tin_padded, batch_id || '_' || entity_tin AS batch_label
FROM member_feed
"""

DATE_ARITHMETIC = """
SELECT message_id, (report_period + INTERVAL 2 MONTH)::DATE AS plus_2_months,
       (report_period - INTERVAL 1 YEAR)::DATE AS minus_1_year, report_period + 90 AS plus_90_days,
       year(report_period)::INT AS period_year, received_at - INTERVAL 1 SECOND AS second_before,
       received_at + INTERVAL '36 hours 30 minutes' AS due_at,
       (DATE '2025-01-01' - received_at::DATE)::INT AS age_days
FROM message_headers
"""

DATE_DIFFERENCES = """
SELECT empno, birthdate, hiredate, date_diff('day', birthdate, hiredate)::INT AS day_gap,
       date_diff('month', birthdate, hiredate)::INT AS month_gap,
       date_diff('year', birthdate, hiredate)::INT AS year_gap
FROM employee_source
"""

DATE_TEXT = """
SELECT message_id,
       if(year(moment) > 0 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = sent, moment, NULL) AS sent_at,
       if(year(moment) > 0 AND strftime(moment, '%Y-%m-%d') = sent, moment::DATE, NULL) AS sent_on,
       strftime(report_period, '%Y-%m-%d') AS period_iso,
       strftime(report_period, '%Y%m%d') AS period_compact,
       strftime(received_at, '%Y%m%d%H%M%S') AS received_compact
FROM (SELECT *, trim(sent_text, ' ') AS sent, TRY_CAST(sent AS TIMESTAMP) AS moment
      FROM message_headers)
"""

NUMBER_TEXT = """
SELECT empno, format('{:,.2f}', salary::DOUBLE) AS salary_text,
       format('{:,.2f}', comm::DOUBLE) AS comm_text, trunc(comm)::INT AS comm_whole,
       if(regexp_full_match(empno, ' *[0-9]{1,18} *'), empno, NULL)::BIGINT AS empno_number,
       empno_number::VARCHAR AS empno_plain
FROM employee_source
"""
