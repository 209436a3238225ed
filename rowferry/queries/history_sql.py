"""DuckDB reference SQL for the queries in :mod:`rowferry.queries.history`."""


def same_sender(left: str, right: str) -> str:
    """Return a join condition on country and sender, treating a null sender as an empty string."""
    return f"""{left}.country = {right}.country
        AND coalesce({left}.sender_id, '') = coalesce({right}.sender_id, '')"""


def same_message(left: str, right: str) -> str:
    """Return a join condition that matches rows from the same message."""
    return f"""{same_sender(left, right)} AND {left}.message_ref = {right}.message_ref
        AND {left}.batch_id = {right}.batch_id"""


def with_header(feed: str) -> str:
    """Return a subquery that deduplicates a feed and joins each row to its first message header."""
    return f"""(
        SELECT f.*, h.message_id, h.report_period, h.received_at
        FROM {feed} f JOIN message_headers h ON {same_message("f", "h")}
        QUALIFY row_number() OVER (PARTITION BY f.seq_id ORDER BY h.message_id) = 1)"""


def approved(feed: str) -> str:
    """Return a subquery that selects a feed's foreign rows that have a header and an approval."""
    return f"""(
        FROM {with_header(feed)} r WHERE country != 'NL' AND EXISTS (
            FROM message_approvals a
            WHERE process_flag = 'Y' AND a.body_id = r.body_id AND {same_message("a", "r")}))"""


def versions(
    changes_sql: str, open_condition: str, close_condition: str, scope_condition: str
) -> str:
    """Return a subquery of SCD Type 2 versions ``v``, each ended by its first closing change ``c``."""
    return f"""(
        SELECT v.*, v.received_at AS valid_from, c.received_at - INTERVAL 1 SECOND AS valid_to,
               c.received_at IS NULL AS is_current
        FROM (FROM {changes_sql} WHERE {open_condition}) v
        LEFT JOIN (FROM {changes_sql} WHERE {close_condition}) c
            ON c.corr_doc_ref = v.doc_ref AND v.batch_id <= c.batch_id AND {scope_condition}
        QUALIFY row_number() OVER (PARTITION BY v.seq_id ORDER BY c.batch_id, c.received_at) = 1)"""


_OPENS = "op_type IN ('I', 'A')"
_CLOSES = "op_type IN ('A', 'D')"
_SAME_ENTITY = "c.entity_tin = v.entity_tin"
_VERSION_COLUMNS = "seq_id, batch_id, doc_ref, valid_from, valid_to, is_current"

_FOREIGN_ENTITIES = versions(
    approved("entity_feed"),
    f"{_OPENS} AND doc_type NOT IN ('OECD0', 'OECD3')",
    _CLOSES,
    _SAME_ENTITY,
)
FOREIGN_SUMMARIES = versions(
    approved("summary_feed"), _OPENS, _CLOSES, same_sender("c", "v")
)
_FOREIGN_MEMBERS = versions(
    approved("member_feed"), _OPENS, _CLOSES, same_sender("c", "v")
)


def _domestic_versions_sql(feed: str) -> str:
    changes_sql = f"(FROM {with_header(feed)} WHERE country = 'NL')"
    return versions(changes_sql, "op_type = 'I'", "op_type = 'D'", _SAME_ENTITY)


def _name_versions_sql(entity_versions_sql: str, open_condition: str) -> str:
    return f"""(
        SELECT n.*, p.seq_id AS parent, valid_from, valid_to, is_current
        FROM (FROM entity_names WHERE {open_condition}) n
        JOIN {entity_versions_sql} p USING (batch_id, body_id, doc_ref, entity_tin)
        QUALIFY row_number() OVER (PARTITION BY n.seq_id ORDER BY p.seq_id) = 1)"""


def _with_own_name(document_filter: str, name_filter: str) -> str:
    return f"""(
        SELECT d.*, n.name AS own_name
        FROM (FROM {with_header("entity_feed")} WHERE {document_filter}) d
        LEFT JOIN (FROM entity_names WHERE {name_filter}) n USING (batch_id, body_id, entity_tin)
        QUALIFY row_number() OVER (PARTITION BY d.seq_id ORDER BY name_no NULLS FIRST, n.seq_id) = 1)"""


APPLY_FOREIGN_CHANGES = f"""
SELECT 'entity_feed' AS feed, {_VERSION_COLUMNS} FROM {_FOREIGN_ENTITIES}
UNION ALL SELECT 'summary_feed', {_VERSION_COLUMNS} FROM {FOREIGN_SUMMARIES}
UNION ALL SELECT 'member_feed', {_VERSION_COLUMNS} FROM {_FOREIGN_MEMBERS}
          QUALIFY seq_id = min(seq_id) OVER (PARTITION BY batch_id, body_id, report_id, member_id)
"""

APPLY_DOMESTIC_CHANGES = f"""
SELECT 'entity_feed' AS feed, {_VERSION_COLUMNS} FROM {_domestic_versions_sql("entity_feed")}
UNION ALL SELECT 'summary_feed', {_VERSION_COLUMNS} FROM {_domestic_versions_sql("summary_feed")}
UNION ALL SELECT 'entity_names', {_VERSION_COLUMNS}
          FROM {_name_versions_sql(_domestic_versions_sql("entity_feed"), "op_type = 'I'")}
"""

LOAD_NAME_HISTORY = f"""
SELECT seq_id, body_id, doc_ref, name,
       rank() OVER (PARTITION BY parent ORDER BY name_no NULLS FIRST)::INT AS name_rank,
       valid_from, valid_to, is_current
FROM {_name_versions_sql(_FOREIGN_ENTITIES, _OPENS)}
"""

_LINK_COLUMNS = """message_id, body_id, entity_tin, report_period, received_at, batch_id, country,
    coalesce(sender_id, '') AS sender_id"""
_IS_FOREIGN_DOCUMENT = (
    "country != 'NL' AND entity_tin IS NOT NULL AND doc_type IN ('OECD1', 'OECD2')"
)
MAINTAIN_MESSAGE_BRIDGE = f"""
WITH entities AS (FROM {with_header("entity_feed")}),
links AS (
    SELECT {_LINK_COLUMNS} FROM entities WHERE {_IS_FOREIGN_DOCUMENT}
    UNION SELECT {_LINK_COLUMNS} FROM {with_header("summary_feed")} WHERE {_IS_FOREIGN_DOCUMENT}),
withdrawn AS (
    SELECT d.*, w.received_at AS withdrawn_at
    FROM (FROM entities WHERE {_IS_FOREIGN_DOCUMENT}) d JOIN entities w
        ON w.doc_type = 'OECD3' AND {same_sender("w", "d")} AND w.entity_tin = d.entity_tin
        AND w.corr_doc_ref = d.doc_ref AND d.batch_id <= w.batch_id),
ended AS (
    SELECT message_id, body_id, entity_tin, report_period, received_at AS valid_from, least(
        (SELECT min(n.received_at) - INTERVAL 1 SECOND FROM links n
         WHERE {same_sender("n", "l")} AND n.entity_tin = l.entity_tin
           AND n.report_period = l.report_period AND n.received_at > l.received_at),
        (SELECT min(withdrawn_at) - INTERVAL 2 SECOND FROM withdrawn d
         WHERE {same_sender("d", "l")} AND d.entity_tin = l.entity_tin
           AND d.report_period = l.report_period AND l.received_at <= withdrawn_at
           AND l.received_at >= d.received_at AND l.batch_id >= d.batch_id)) AS valid_to
    FROM links l)
SELECT *, valid_to IS NULL AS is_current FROM ended
"""

NAME_FOREIGN_REPORTS = f"""
WITH RECURSIVE documents AS (
    FROM {_with_own_name("country != 'NL' AND doc_type IN ('OECD1', 'OECD2')", "true")}),
grouped AS (FROM documents WHERE doc_type = 'OECD1' AND own_name IS NOT NULL),
firsts AS (
    SELECT seq_id, own_name, rank() OVER (
        PARTITION BY country, entity_tin, own_name, year(report_period) ORDER BY report_period
    ) - 1 AS earlier
    FROM grouped
    QUALIFY received_at = min(received_at) OVER (
        PARTITION BY country, entity_tin, own_name, report_period)),
heirs AS (
    SELECT d.seq_id, min(p.seq_id) AS parent
    FROM (FROM documents ANTI JOIN firsts USING (seq_id)) d JOIN documents p
        ON p.doc_ref = d.corr_doc_ref AND {same_sender("p", "d")} AND p.batch_id <= d.batch_id
    GROUP BY d.seq_id),
named AS (
    SELECT seq_id, own_name || if(earlier > 0, ' - ' || earlier, '') AS name_key FROM firsts
    UNION ALL SELECT h.seq_id, n.name_key FROM heirs h JOIN named n ON h.parent = n.seq_id)
SELECT seq_id, doc_ref, report_period, name_key FROM documents LEFT JOIN named USING (seq_id)
"""

NAME_DOMESTIC_REPORTS = f"""
SELECT seq_id, entity_tin, report_period, own_name,
       first_value(own_name IGNORE NULLS) OVER (
           PARTITION BY entity_tin, report_period ORDER BY batch_id, received_at, body_id, seq_id
       ) AS name_key
FROM {_with_own_name("country = 'NL' AND op_type = 'I'", "name IS NOT NULL")}
"""

_DETAILS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, seq_id, message_ref, sender_id, country, batch_id, body_id, doc_ref, corr_doc_ref
        FROM {with_header(feed)} WHERE {_OPENS}"""
    for feed in ("summary_feed", "member_feed")
)
NAME_REPORT_DETAILS = f"""
WITH RECURSIVE details AS MATERIALIZED ({_DETAILS}),
offers AS (
    SELECT seq_id, name_key, 'filing' AS named_by FROM ({NAME_DOMESTIC_REPORTS})
    UNION ALL SELECT seq_id, name_key, 'filing' FROM ({NAME_FOREIGN_REPORTS})
        SEMI JOIN (FROM entity_feed WHERE doc_type = 'OECD1') USING (seq_id)
    UNION ALL SELECT seq_id, own_name, 'resend'
        FROM {_with_own_name("country != 'NL' AND doc_type = 'OECD0'", "true")}),
direct AS MATERIALIZED (
    SELECT d.feed, d.seq_id, o.name_key, o.named_by
    FROM details d JOIN entity_feed e ON {same_message("d", "e")} AND d.body_id = e.body_id
    JOIN offers o ON o.seq_id = e.seq_id AND o.name_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.feed, d.seq_id ORDER BY o.named_by = 'resend', e.seq_id) = 1),
followers AS MATERIALIZED (
    SELECT d.feed, d.seq_id, min(p.seq_id) AS parent
    FROM (FROM details ANTI JOIN direct USING (feed, seq_id)) d JOIN details p
        ON p.feed = d.feed AND p.doc_ref = d.corr_doc_ref AND {same_sender("p", "d")} AND p.batch_id <= d.batch_id
    WHERE d.country != 'NL' GROUP BY ALL),
tied AS (
    FROM direct
    UNION ALL SELECT f.feed, f.seq_id, t.name_key, 'chain'
    FROM followers f JOIN tied t ON t.feed = f.feed AND t.seq_id = f.parent)
SELECT feed, seq_id, doc_ref, name_key, coalesce(named_by, 'none') AS named_by
FROM details LEFT JOIN tied USING (feed, seq_id)
"""

LOAD_AUDIT = f"""
WITH taken AS (FROM {with_header("summary_feed")} WHERE country = 'NL'),
closings AS (
    SELECT v.seq_id, min(c.batch_id) AS batch_id
    FROM taken v JOIN taken c ON c.corr_doc_ref = v.doc_ref AND {_SAME_ENTITY}
    WHERE v.op_type = 'I' AND c.op_type = 'D' AND v.batch_id <= c.batch_id GROUP BY v.seq_id),
batches AS (
    SELECT batch_id, count(*) AS rows_read, count(*) FILTER (op_type = 'I') AS rows_inserted,
           (SELECT count(*) FROM closings c WHERE c.batch_id = taken.batch_id) AS rows_updated,
           max(received_at) AS latest
    FROM taken GROUP BY batch_id)
SELECT * EXCLUDE (latest),
       (sum(rows_inserted - rows_updated) OVER (ORDER BY batch_id))::BIGINT AS open_rows,
       max(latest) OVER (ORDER BY batch_id) AS latest_change_at
FROM batches
"""

_VERDICTS = (
    f"FROM message_approvals a WHERE {same_message('a', 'f')} AND a.body_id = f.body_id"
)
HELD_BACK_ROWS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, country, reason,
               count(DISTINCT (message_ref, coalesce(sender_id, ''), batch_id, body_id)) AS bodies,
               count(*) AS staged_rows, max(batch_id) AS latest_batch
        FROM (SELECT *, CASE
                  WHEN NOT EXISTS (FROM message_headers h WHERE {same_message("h", "f")})
                      THEN 'no_header'
                  WHEN country = 'NL' OR EXISTS ({_VERDICTS} AND process_flag = 'Y') THEN 'admitted'
                  WHEN EXISTS ({_VERDICTS}) THEN 'rejected' ELSE 'no_approval' END AS reason
              FROM {feed} f)
        GROUP BY country, reason"""
    for feed in ("entity_feed", "summary_feed", "member_feed")
)

REPORT_TOTALS_AS_OF = f"""
WITH known AS (
    FROM {with_header("summary_feed")},
         (SELECT make_timestamp(unnest([2021, 2023, 2025]), 1, 1, 0, 0, 0) AS as_of)
    WHERE received_at <= as_of)
SELECT as_of, year(report_period)::INT AS report_year, currency, count(*) AS reports,
       count(DISTINCT entity_tin) AS entities, sum(revenue) AS revenue, sum(profit) AS profit,
       sum(tax_paid) AS tax_paid
FROM known v
WHERE {_OPENS} AND NOT EXISTS (
    FROM known c WHERE c.as_of = v.as_of AND c.{_CLOSES} AND c.corr_doc_ref = v.doc_ref
        AND c.country = v.country AND {_SAME_ENTITY} AND c.batch_id >= v.batch_id)
GROUP BY ALL
"""


def _correction_errors_sql(feed: str) -> str:
    scope_condition = (
        "o.country = c.country AND o.entity_tin IS NOT DISTINCT FROM c.entity_tin"
    )
    referenced_docs_sql = f"FROM {feed} o WHERE {scope_condition} AND o.{_OPENS} AND o.doc_ref = c.corr_doc_ref"
    return f"""
        SELECT DISTINCT '{feed}' AS feed, seq_id, doc_ref, corr_doc_ref,
               CASE WHEN corr_doc_ref IS NULL OR corr_doc_ref = '' THEN 'no_reference'
                    WHEN corr_doc_ref = doc_ref THEN 'self'
                    WHEN NOT EXISTS ({referenced_docs_sql}) THEN 'orphan'
                    WHEN NOT EXISTS ({referenced_docs_sql} AND o.batch_id <= c.batch_id) THEN 'too_early'
                    WHEN EXISTS (
                        FROM {feed} o WHERE {scope_condition} AND o.{_CLOSES} AND o.doc_type != 'OECD0'
                            AND o.corr_doc_ref = c.corr_doc_ref AND o.doc_ref != c.doc_ref
                    ) THEN 'contested' END AS fault
        FROM {feed} c WHERE {_CLOSES} AND doc_type != 'OECD0'"""


CORRECTION_FAULTS = f"""
FROM ({_correction_errors_sql("entity_feed")} UNION ALL {_correction_errors_sql("summary_feed")}) WHERE fault IS NOT NULL
"""

CORRECTION_CHAIN_ROOTS = """
WITH RECURSIVE documents AS (
    SELECT country, doc_ref, nullif(corr_doc_ref, '') AS parent
    FROM entity_feed WHERE country != 'NL' AND doc_type != 'OECD0'
    QUALIFY row_number() OVER (PARTITION BY country, doc_ref ORDER BY seq_id) = 1),
walks AS (
    SELECT country, doc_ref, doc_ref AS root_doc_ref, 0 AS hops,
           if(parent IS NULL, 'rooted', 'orphaned') AS status
    FROM documents d
    WHERE NOT EXISTS (FROM documents p WHERE p.country = d.country AND p.doc_ref = d.parent)
    UNION ALL
    SELECT d.country, d.doc_ref, w.root_doc_ref, w.hops + 1, w.status
    FROM documents d JOIN walks w ON w.country = d.country AND w.doc_ref = d.parent)
SELECT country, doc_ref, root_doc_ref, hops, coalesce(status, 'cycle') AS status
FROM documents LEFT JOIN walks USING (country, doc_ref)
"""
