"""DuckDB SQL equivalents of the queries in :mod:`rowferry.queries.enrichment`."""

from rowferry.queries.history_sql import approved, same_message, with_header

_WITH_ACTIVE_REGISTERS = (
    "WITH live AS (FROM tax_registers WHERE retired_at = TIMESTAMP '9999-12-31')"
)


def _home_entities_sql(entities: str, members: str, extra_cols: str = "") -> str:
    document_cols = f"country, batch_id, body_id, doc_ref, entity_tin {extra_cols}"
    return f"""(
        SELECT 'RE' AS origin, {document_cols}, entity_tin AS tin, n.name AS entity_name
        FROM {entities} e LEFT JOIN entity_names n USING (batch_id, body_id, doc_ref, entity_tin)
        WHERE country != 'NL' AND doc_type IN ('OECD1', 'OECD2')
          AND issued_by = 'NL' AND entity_tin != 'NOTIN'
        QUALIFY row_number() OVER (PARTITION BY e.seq_id ORDER BY name_no NULLS FIRST, n.seq_id) = 1
        UNION ALL
        SELECT DISTINCT 'CE', {document_cols}, tin, member_name FROM {members} m
        WHERE country != 'NL' AND doc_type IN ('OECD1', 'OECD2') AND tin NOT IN ('NOTIN', 'NO TIN')
          AND (issued_by = 'NL' OR res_country = 'NL' OR res_country IS NULL AND EXISTS (
              FROM summary_feed s WHERE s.res_country = 'NL' AND s.batch_id = m.batch_id
                  AND s.body_id = m.body_id AND s.report_id = m.report_id)))"""


def _clean_tax_ids_sql(relation: str) -> str:
    def extract_before(marker: str, min_length: int) -> str:
        return f"""WHEN length(c) >= {min_length} AND strpos(c, '{marker}') > 9
            THEN right(split_part(c, '{marker}', 1), 9)"""

    return f"""(
        SELECT * EXCLUDE (c), CASE
            WHEN length(c) >= 11 AND contains(c, 'NL') THEN substr(c, strpos(c, 'NL') + 2, 9)
            {extract_before("B", 12)} {extract_before("V", 10)} {extract_before("L0", 10)}
            WHEN c LIKE '00_________' THEN right(c, 9)
            WHEN c LIKE '8________' OR c LIKE '00_______' THEN c
            WHEN c LIKE '0_______' OR length(c) = 7 THEN lpad(c, 9, '0')
            WHEN country = 'AT' AND length(tin) IN (9, 11) AND tin LIKE '%.0'
                THEN lpad(left(tin, -2), 9, '0')
            {extract_before("(", 10)}
            WHEN length(c) >= 12 AND strpos(c[9:], 'B') > 1 THEN substr(c, strpos(c[9:], 'B') - 1, 9)
            END AS tin_clean,
            if(regexp_full_match(tin_clean, '[0-9]{{9}}'), tin_clean, NULL)::BIGINT AS tax_no
        FROM (SELECT *, replace(regexp_replace(tin, '[ .''#",:-]', '', 'g'), 'RSIN', '') AS c
              FROM {relation}))"""


def _resolve_dossiers_sql(companies: str) -> str:
    def latest_record_sql(kind: str, condition: str) -> str:
        return f"""(SELECT arg_max(r, (valid_from, record_id)) FROM live r
            WHERE kind = '{kind}' AND {condition})"""

    as_of_condition = "r.valid_from <= c.report_period AND c.report_period < r.valid_to"
    return f"""{_WITH_ACTIVE_REGISTERS},
        tried AS (
            SELECT *, {latest_record_sql("PARTY", f"r.tax_no = c.tax_no AND {as_of_condition}")} AS party,
                   {latest_record_sql("LINK", f"r.tax_no = c.tax_no AND {as_of_condition}")} AS link,
                   {latest_record_sql("LINK", "r.tax_no = c.tax_no")} AS any_link
            FROM {companies} c),
        linked AS (
            SELECT * EXCLUDE (party, link, any_link), party.name AS party_name,
                   party.name IS NOT NULL AND link.dossier_no IS NULL AS retried,
                   CASE WHEN retried THEN any_link.dossier_no
                        WHEN party.record_id IS NOT NULL THEN link.dossier_no END AS dossier_no
            FROM tried)
        SELECT * EXCLUDE (retried, dossier), dossier.name AS dossier_name, dossier.code AS team,
               if(dossier_no IS NULL, 'none', if(retried, 'fallback', 'dated')) AS resolved_by
        FROM (SELECT *,
              {latest_record_sql("DOSSIER", f"r.dossier_no = c.dossier_no AND (retried OR {as_of_condition})")} AS dossier
              FROM linked c)"""


BUILD_ENRICHED_ENTITIES = _resolve_dossiers_sql(
    _clean_tax_ids_sql(
        _home_entities_sql(
            approved("entity_feed"), approved("member_feed"), ", report_period"
        )
    )
)

COLLECT_HOME_ENTITIES = f"FROM {_home_entities_sql('entity_feed', 'member_feed')}"

CLEAN_TAX_IDS = "FROM " + _clean_tax_ids_sql(
    "(SELECT DISTINCT country, tin FROM member_feed WHERE tin IS NOT NULL)"
)

ENRICH_FROM_REGISTERS = _resolve_dossiers_sql(
    f"""(
    SELECT DISTINCT body_id, digits::BIGINT AS tax_no, report_period
    FROM (SELECT *, regexp_replace(tin, '[ .-]', '', 'g') AS digits FROM {with_header("member_feed")})
    WHERE country != 'NL' AND issued_by = 'NL' AND regexp_full_match(digits, '[0-9]{{9}}'))"""
)

FILL_MEMBER_COUNTRY = f"""
SELECT seq_id, report_id, coalesce(own, if(len(offers) = 1, offers[1], NULL)) AS res_country,
       CASE WHEN own IS NOT NULL THEN 'kept' WHEN len(offers) = 1 THEN 'filled'
            WHEN len(offers) > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
FROM (SELECT seq_id, report_id, res_country AS own, (
          SELECT list(DISTINCT s.res_country) FROM summary_feed s
          WHERE {same_message("s", "m")} AND s.body_id = m.body_id AND s.report_id = m.report_id
            AND s.doc_ref = m.doc_ref AND s.res_country IS NOT NULL) AS offers
      FROM member_feed m)
"""

REBUILD_ADDRESS_MART = f"""{_WITH_ACTIVE_REGISTERS},
parties AS (
    FROM live WHERE kind = 'PARTY'
    QUALIFY row_number() OVER (PARTITION BY tax_no ORDER BY valid_from DESC, record_id DESC) = 1)
SELECT r.record_id, r.tax_no, p.name AS party_name, r.code AS address_type, r.valid_from,
       r.address_id, street, city,
       if(trim(postcode, ' ') != '',
          replace(concat(postcode, '&', house_no, '&', house_suffix), ' ', ''), NULL) AS address_key,
       CASE WHEN location_code >= 5000 THEN location_code
            WHEN location_code != 0 OR postcode IS NOT NULL OR city IS NOT NULL THEN 6030
            ELSE 0 END AS country_code,
       if(location_code < 5000, location_code, 0) AS municipality_code,
       TIMESTAMP '2025-01-01' AS loaded_at
FROM live r LEFT JOIN parties p ON p.tax_no = r.tax_no
LEFT JOIN addresses a ON a.address_id = r.address_id
WHERE r.kind = 'ADDRESS'
"""

TEMPORAL_LOOKUP = f"""{_WITH_ACTIVE_REGISTERS},
senders AS (
    SELECT message_id,
           if(regexp_full_match(sender_id, '[0-9]{{9}}'), sender_id, NULL)::BIGINT AS tax_no,
           report_period
    FROM message_headers WHERE country = 'NL')
SELECT s.*, record_id, code AS address_type, r.address_id, city
FROM senders s LEFT JOIN (FROM live WHERE kind = 'ADDRESS') r
    ON r.tax_no = s.tax_no AND valid_from <= report_period AND report_period < valid_to
LEFT JOIN addresses a ON a.address_id = r.address_id
"""

REGISTER_PERIOD_FAULTS = f"""{_WITH_ACTIVE_REGISTERS},
owned AS (
    SELECT record_id, kind, if(kind = 'DOSSIER', dossier_no, tax_no) AS owner_no, valid_from, valid_to
    FROM live WHERE kind IN ('PARTY', 'LINK', 'DOSSIER') AND owner_no IS NOT NULL),
reached AS (
    SELECT *, max(valid_to) OVER (PARTITION BY kind, owner_no ORDER BY valid_from, record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM owned WHERE valid_to > valid_from)
SELECT record_id, kind, owner_no, 'bad_period' AS fault, NULL::INT AS fault_days
FROM owned WHERE valid_to IS NULL OR valid_to <= valid_from
UNION ALL SELECT record_id, kind, owner_no, 'gap', (valid_from - reach)::INT
          FROM reached WHERE valid_from > reach
UNION ALL SELECT record_id, kind, owner_no, 'overlap', (least(reach, valid_to) - valid_from)::INT
          FROM reached WHERE valid_from < reach
"""
