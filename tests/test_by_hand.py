"""Query edge cases on small inputs, checked against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from rowferry.operators.grouping import deduplicate_changes
from rowferry.operators.keys import suggest_keys
from rowferry.plans import target_schema
from rowferry.queries import (
    catalog,
    comparison,
    enrichment,
    history,
    profiling,
    relational,
    scalars,
)
from rowferry.queries.tables import SCHEMAS
from tests.helpers import arrow_table, to_multiset, table

_MESSAGE_DEFAULTS = {"message_ref": "m", "country": "DE", "batch_id": 1}
_DOCUMENT_DEFAULTS = {
    **_MESSAGE_DEFAULTS,
    "body_id": 1,
    "entity_tin": "T",
    "op_type": "I",
    "doc_type": "OECD1",
    "doc_ref": "d",
}
_HEADER_DEFAULTS = {
    **_MESSAGE_DEFAULTS,
    "message_id": 1,
    "report_period": date(2019, 12, 31),
    "received_at": datetime(2020, 1, 1),
}
_ACTIVE_RECORD_DEFAULTS = {
    "retired_at": datetime(9999, 12, 31),
    "valid_from": date(2020, 1, 1),
}


def rows(columns: str, *values: tuple, **shared) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, with ``shared`` as defaults."""
    return [shared | dict(zip(columns.split(), row, strict=True)) for row in values]


def day(day_of_month: int) -> date:
    return date(2020, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query, **tables):
        for name, schema in SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, tables.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


_CATALOG_COLUMNS = (
    "side table_name column_name column_no type_name type_length type_scale"
)
_CATALOG_ROWS = rows(
    _CATALOG_COLUMNS,
    ("source", "T", "pay", 7, "numeric ", 9, None),
    ("source", "T", "id", 7, "INTEGER", 4, 0),
    ("source", "T", 'a"b', 9, "CHARACTER", 3, None),
    ("source", "T", "lost", 10, "DATE", None, None),
    ("target", "t", "PAY", 0, "DECIMAL", 8, 2),
    ("target", "t", "ID", 1, "BIGINT", 8, 0),
    ("target", "t", 'a"b', 2, "CHAR", 4, 0),
    ("target", "t", "new", 3, None, None, None),
    schema_name="S",
)


def test_catalog_inventory_and_table_definitions(run):
    system_rows = rows(
        _CATALOG_COLUMNS,
        ("source", "X", "x", 1, "DATE", None, None),
        schema_name="SYSIBM",
    )
    inventory_df = run(
        catalog.catalog_inventory, catalog_columns=_CATALOG_ROWS + system_rows
    ).filter("side = 'source'")
    assert to_multiset(
        inventory_df.select("column_name", "column_position", "declared_type")
    ) == to_multiset(
        [
            ("id", 1, "INTEGER"),
            ("pay", 2, "NUMERIC(9,0)"),
            ('a"b', 3, "CHARACTER(3)"),
            ("lost", 4, "DATE"),
        ]
    )
    columns = (
        '"id" INTEGER,\n  "pay" NUMERIC(9,0),\n  "a""b" CHARACTER(3),\n  "lost" DATE'
    )
    statement = f'CREATE TABLE "S"."T" (\n  {columns}\n)'
    definitions_df = run(catalog.table_definitions, catalog_columns=_CATALOG_ROWS)
    assert to_multiset(
        definitions_df.select("untyped_columns", "definition")
    ) == to_multiset([(0, statement), (1, None)])


def test_schema_drift_classifies_column_changes(run):
    drift_df = run(catalog.schema_drift, catalog_columns=_CATALOG_ROWS)
    assert to_multiset(
        drift_df.select("source_column", "target_column", "drift")
    ) == to_multiset(
        [
            ("pay", "PAY", "narrowed"),
            ("id", "ID", "retyped"),
            ('a"b', 'a"b', "widened"),
            ("lost", None, "missing_in_target"),
            (None, "new", "missing_in_source"),
        ]
    )


def test_target_schema_plan_assigns_action_per_table(spark, warehouse):
    catalog_rows = rows(
        _CATALOG_COLUMNS,
        ("source", "ORDER", "ID", 1, "I8", 8, None),
        ("source", "ORDER", "net pay", 2, "d ", 9, None),
        ("source", "ORDER", "scan", 3, None, None, None),
        ("source", "A", "k", 1, "CV", 20, None),
        ("source", "A", "v", 2, "I1", 1, None),
        ("target", "a", "K", 1, "VARCHAR", 10, None),
        ("source", "B", "k", 1, "CV", 20, None),
        ("target", "B", "other", 1, "DATE", None, None),
        ("target", "b", "K", 1, "VARCHAR2", 20, None),
        ("source", "C", "SCAN", 1, "I", 4, None),
        ("source", "D", "k", 1, None, None, None),
        schema_name="S",
    )
    catalog_df = table(spark, SCHEMAS["catalog_columns"], catalog_rows)
    source, target = (
        catalog_df.filter(f"side = '{side}'") for side in ("source", "target")
    )
    plan = target_schema.plan_target_schema(
        source, target, warehouse, "r", include=[""], exclude=[" Scan"]
    )
    assert to_multiset(
        plan.select("table_name", "definitions", "action")
    ) == to_multiset(
        [
            ("ORDER", ["ID BIGINT", "net pay DECIMAL(9,0)"], "create"),
            ("A", ["k VARCHAR(20)", "v SMALLINT"], "alter"),
            ("B", ["k VARCHAR(20)"], "ready"),
            ("C", None, "review"),
            ("D", None, "review"),
        ]
    )
    assert to_multiset(warehouse.read(target_schema.CREATE_STATEMENTS)) == to_multiset(
        [
            (
                "S",
                "ORDER",
                'CREATE TABLE S."ORDER" (\n  ID BIGINT,\n  "net pay" DECIMAL(9,0)\n)',
            )
        ]
    )
    assert to_multiset(warehouse.read(target_schema.COLUMN_CHANGES)) == to_multiset(
        [
            ("S", "A", "a", "k", "differing", "VARCHAR(20)", "VARCHAR(10)"),
            ("S", "A", "a", "v", "missing", "SMALLINT", None),
        ]
    )
    assert to_multiset(warehouse.read(target_schema.TABLES_TO_REVIEW)) == to_multiset(
        [("S", "C", "no column is chosen"), ("S", "D", "no type for k")]
    )


_APPROVAL_GATE_TABLES = {
    "entity_feed": rows(
        "seq_id body_id op_type doc_type",
        *(
            (1, 1, "I", "OECD1"),
            (2, 1, "I", "OECD0"),
            (3, 1, "A", "OECD3"),
            (4, 1, "D", "OECD2"),
        ),
        *((5, 2, "I", "OECD0"), (6, 3, "I", "OECD1")),
        **_DOCUMENT_DEFAULTS,
    )
    + rows("seq_id country", (7, "NL"), **_DOCUMENT_DEFAULTS),
    "message_approvals": rows(
        "body_id process_flag",
        (1, "Y"),
        (1, "Y"),
        (1, "N"),
        (2, "y"),
        sender_id="",
        **_MESSAGE_DEFAULTS,
    ),
    "message_headers": [_HEADER_DEFAULTS],
}


def test_assigns_approval_verdicts(run):
    assert to_multiset(
        run(relational.gate_changes, **_APPROVAL_GATE_TABLES).select(
            "seq_id", "verdict"
        )
    ) == to_multiset(
        enumerate(
            ["pass", "resend", "withdrawal", "other_op", "rejected", "no_approval"], 1
        )
    )


def test_counts_admitted_and_excluded_rows_by_reason(run):
    assert to_multiset(
        run(history.held_back_rows, **_APPROVAL_GATE_TABLES).select(
            "country", "reason", "bodies", "staged_rows"
        )
    ) == to_multiset(
        [
            ("DE", "admitted", 1, 4),
            ("DE", "rejected", 1, 1),
            ("DE", "no_approval", 1, 1),
            ("NL", "no_header", 1, 1),
        ]
    )


def test_finds_invalid_corrections(run):
    feed = rows(
        "seq_id op_type doc_ref corr_doc_ref batch_id",
        *(
            (1, "I", "a", None, 2),
            (2, "A", "b", "", 2),
            (3, "A", "c", "c", 2),
            (4, "D", "d", "x", 2),
        ),
        *(
            (5, "A", "e", "a", 1),
            (6, "A", "f", "a", 2),
            (6, "A", "f", "a", 2),
            (7, "D", "g", "f", 2),
        ),
        **_DOCUMENT_DEFAULTS,
    )
    assert to_multiset(
        run(history.correction_faults, summary_feed=feed).select("seq_id", "fault")
    ) == to_multiset(
        enumerate(["no_reference", "self", "orphan", "too_early", "contested"], 2)
    )


def test_as_of_totals_exclude_rows_received_later(run):
    headers = rows(
        "batch_id received_at",
        (1, datetime(2021, 1, 1)),
        (2, datetime(2023, 1, 1, 0, 0, 1)),
        **_HEADER_DEFAULTS,
    )
    feed = rows(
        "seq_id batch_id op_type doc_ref corr_doc_ref revenue",
        *((1, 1, "I", "a", None, 10), (1, 1, "I", "a", None, 10)),
        *((2, 1, "I", "b", None, None), (3, 2, "A", "c", "a", 7)),
        **_DOCUMENT_DEFAULTS,
    )
    totals_df = run(
        history.report_totals_as_of, summary_feed=feed, message_headers=headers
    )
    assert to_multiset(totals_df) == to_multiset(
        (datetime(year, 1, 1), 2019, None, 2, 1, revenue, None, None)
        for year, revenue in [(2021, 10), (2023, 10), (2025, 7)]
    )


def test_resolves_detail_names_from_filing_resend_or_correction_chain(run):
    details_df = run(
        history.name_report_details,
        message_headers=[_HEADER_DEFAULTS],
        entity_feed=rows(
            "seq_id body_id doc_type",
            (1, 1, "OECD1"),
            (2, 2, "OECD0"),
            (3, 3, "OECD2"),
            **_DOCUMENT_DEFAULTS,
        ),
        entity_names=rows(
            "seq_id body_id name",
            (1, 1, "Filed"),
            (2, 2, "Resent"),
            (3, 3, "Corrected"),
            **_DOCUMENT_DEFAULTS,
        ),
        summary_feed=rows(
            "seq_id body_id doc_ref corr_doc_ref",
            *(
                (1, 1, "a", None),
                (2, 2, "b", "a"),
                (3, 3, "c", "b"),
                (4, 3, "d", "c"),
                (5, 3, "e", "e"),
            ),
            **_DOCUMENT_DEFAULTS,
        ),
        member_feed=rows(
            "seq_id body_id corr_doc_ref", (6, 3, "a"), **_DOCUMENT_DEFAULTS
        ),
    )
    assert to_multiset(
        details_df.select("seq_id", "name_key", "named_by")
    ) == to_multiset(
        [
            (1, "Filed", "filing"),
            (2, "Resent", "resend"),
            (3, "Resent", "chain"),
            (4, "Resent", "chain"),
        ]
        + [(5, None, "none"), (6, None, "none")]
    )


def test_rebuilds_address_mart(run):
    addresses = rows(
        "address_id location_code postcode house_no city",
        *((1, 0, "1234 ab", 5, None), (2, 4999, " ", 5, None)),
        *((3, 5000, "X", None, "Gent"), (4, None, None, None, None)),
    )
    registers = rows(
        "record_id address_id",
        *((n, n) for n in range(1, 6)),
        kind="ADDRESS",
        tax_no=9,
        **_ACTIVE_RECORD_DEFAULTS,
    )
    parties = (7, "Old", day(1)), (6, "New", day(2))
    registers += rows(
        "record_id name valid_from",
        *parties,
        kind="PARTY",
        tax_no=9,
        **_ACTIVE_RECORD_DEFAULTS,
    )
    mart_df = run(
        enrichment.rebuild_address_mart, addresses=addresses, tax_registers=registers
    )
    assert to_multiset(
        mart_df.select(
            "record_id",
            "party_name",
            "address_key",
            "country_code",
            "municipality_code",
        )
    ) == to_multiset(
        [
            (1, "New", "1234ab&5&", 6030, 0),
            (2, "New", None, 6030, 4999),
            (3, "New", "X&&", 5000, 0),
        ]
        + [(4, "New", None, 0, 0), (5, "New", None, 0, 0)]
    )


def test_temporal_lookup_includes_period_start_and_excludes_end(run):
    headers = rows(
        "message_id sender_id",
        (1, "000000009"),
        (2, "9"),
        country="NL",
        report_period=day(5),
    )
    registers = rows(
        "record_id valid_from valid_to",
        *(
            (1, day(5), day(6)),
            (2, day(1), day(5)),
            (3, day(1), day(9)),
            (4, day(1), None),
        ),
        kind="ADDRESS",
        tax_no=9,
        **_ACTIVE_RECORD_DEFAULTS,
    )
    result_df = run(
        enrichment.temporal_lookup, message_headers=headers, tax_registers=registers
    )
    assert to_multiset(
        result_df.select("message_id", "tax_no", "record_id")
    ) == to_multiset([(1, 9, 1), (1, 9, 3), (2, None, None)])


def test_detects_gaps_overlaps_and_invalid_periods(run):
    periods = [(1, 10), (3, 5), (10, 12), (15, 20), (18, 25), (26, 26)]
    registers = rows(
        "record_id valid_from valid_to",
        *((n, day(start), day(end)) for n, (start, end) in enumerate(periods)),
        kind="LINK",
        tax_no=9,
        **_ACTIVE_RECORD_DEFAULTS,
    )
    violations_df = run(enrichment.register_period_faults, tax_registers=registers)
    assert to_multiset(
        violations_df.select("record_id", "fault", "fault_days")
    ) == to_multiset(
        [(1, "overlap", 2), (3, "gap", 3), (4, "overlap", 2), (5, "bad_period", None)]
    )


def test_collects_domestic_entities(run):
    entities_df = run(
        enrichment.collect_home_entities,
        entity_feed=rows(
            "seq_id entity_tin issued_by",
            (1, "T", "NL"),
            (2, "NOTIN", "NL"),
            (3, "U", "DE"),
            **_DOCUMENT_DEFAULTS,
        ),
        entity_names=rows(
            "seq_id name_no name",
            (1, 1, "Second"),
            (2, None, "First"),
            **_DOCUMENT_DEFAULTS,
        ),
        summary_feed=rows(
            "report_id res_country", (1, "NL"), (2, "BE"), **_DOCUMENT_DEFAULTS
        ),
        member_feed=rows(
            "tin report_id issued_by res_country",
            *(("a", 2, "NL", None), ("a", 2, None, "NL"), ("b", 1, None, None)),
            *(("c", 1, None, "BE"), ("d", 2, None, None), ("NO TIN", 1, "NL", None)),
            **_DOCUMENT_DEFAULTS,
        ),
    )
    assert to_multiset(
        entities_df.select("origin", "tin", "entity_name")
    ) == to_multiset([("RE", "T", "First"), ("CE", "a", None), ("CE", "b", None)])


def test_diff_samples_are_truncated_above_ten_keys(run):
    source = rows("empno", *zip("abcdefghi"), (None,))
    target = rows("empno", *zip("ABCDEFGHIJK"))
    assert to_multiset(
        run(comparison.diff_samples, employee_source=source, employee_target=target)
    ) == to_multiset(
        [
            ("missing_in_target", n, key, 10, False)
            for n, key in enumerate([*"abcdefghi", None], 1)
        ]
        + [
            ("missing_in_source", n, key, 11, True)
            for n, key in enumerate("ABCDEFGHIJ", 1)
        ]
    )


_EMPLOYEE_TABLES = {
    "employee_source": rows(
        "empno salary",
        ("00001", Decimal("1.5")),
        ("0011", 2),
        ("0011", 2),
        (None, 3),
        (None, 4),
    ),
    "employee_target": rows(
        "empno salary",
        ("00001", Decimal("1.5")),
        ("0011", 2),
        ("0011", 9),
        (None, 4),
        (None, 3),
    ),
}


def test_checksum_drilldown_expands_only_mismatched_ranges(run):
    ranges_df = run(comparison.checksum_drilldown, **_EMPLOYEE_TABLES)
    assert to_multiset(ranges_df) == to_multiset(
        [(2, "00", 3, 3), *((length, "0011", 2, 2) for length in (4, 6, 8))]
    )


def test_finds_duplicate_keys(run):
    assert to_multiset(
        run(profiling.duplicate_keys, **_EMPLOYEE_TABLES)
    ) == to_multiset(
        [
            ("source", "0011", 2, 1),
            ("source", None, 2, 2),
            ("target", "0011", 2, 2),
            ("target", None, 2, 2),
        ]
    )


def test_column_profiles(run):
    predicate = "side = 'source' AND field IN ('empno', 'salary', 'job')"
    profiles_df = run(profiling.compare_column_profiles, **_EMPLOYEE_TABLES).filter(
        predicate
    )
    assert to_multiset(profiles_df.drop("side")) == to_multiset(
        [
            ("empno", 2, 2, "00001", "0011", 5),
            ("salary", 0, 4, "1.500", "4.000", None),
            ("job", 5, 0, None, None, None),
        ]
    )


def test_discovers_composite_keys(run):
    employees = rows(
        "empno lastname phoneno",
        ("1", "a", "p"),
        ("1", "a", "p"),
        ("1", None, "q"),
        ("2", None, "r"),
    )
    keys_df = run(profiling.discover_composite_keys, employee_source=employees)
    assert to_multiset(keys_df) == to_multiset(
        [("phoneno", 1, 0), ("empno,lastname", 2, 2)]
    )
    assert run(
        profiling.discover_composite_keys, employee_source=rows("salary", (1,), (2,))
    ).isEmpty()


def test_validation_samples_ten_percent_of_keys_without_false_positives(run):
    statuses = ["match", "changed", "missing_in_target", "missing_in_source"]
    source = rows(
        "empno salary", *((str(n), 0) for n in range(4000) if n % 4 != 3), (None, 0)
    )
    target = rows("empno salary", *((str(n), n % 4) for n in range(4000) if n % 4 != 2))
    sampled_rows = run(
        comparison.sampled_validation, employee_source=source, employee_target=target
    ).collect()
    assert all(row.status == statuses[int(row.empno) % 4] for row in sampled_rows)
    assert all(
        52 <= sum(row.status == status for row in sampled_rows) <= 148
        for status in statuses
    )


def test_excludes_blocklisted_keys(run):
    members = rows(
        "tin issued_by",
        *(("NOTIN", "NL"), ("NO TIN", "NL"), (None, "NL"), ("1", None), ("2", "BE")),
        *(("notin", "US"), ("NOTIN ", "NL"), ("", "NL"), ("", "NL")),
        country="DE",
    )
    assert to_multiset(
        run(relational.exclude_keys, member_feed=members).select("tin")
    ) == to_multiset(zip(["notin", "NOTIN ", "", ""]))


def test_top_rows(run):
    employees = rows(
        "empno salary", ("a", None), (None, 9), ("a", 9), ("B", 9), *[("z", 1)] * 200
    )
    assert to_multiset(
        run(relational.top_rows, employee_source=employees).select("row_no", "empno")
    ) == to_multiset(enumerate(["B", "a", None, *"z" * 97], 1))


def test_parses_and_formats_dates(run):
    date_strings = [
        " 2020-02-29 23:59:59 ",
        "2020-02-29",
        "2021-02-29",
        "2020-01-01 24:00:00",
        "2020-1-1",
        "0000-01-01",
        None,
    ]
    received_at = datetime(2020, 1, 2, 15, 4, 5, 999)
    headers = rows(
        "message_id sent_text",
        *enumerate(date_strings),
        report_period=day(2),
        received_at=received_at,
    )
    parsed = [
        (datetime(2020, 2, 29, 23, 59, 59), None),
        (None, date(2020, 2, 29)),
        *[(None, None)] * 5,
    ]
    assert to_multiset(run(scalars.date_text, message_headers=headers)) == to_multiset(
        (n, *values, "2020-01-02", "20200102", "20200102150405")
        for n, values in enumerate(parsed)
    )


def test_parses_and_formats_numbers(run):
    values = (
        (" 007 ", Decimal("1234567.5"), Decimal("-125.5")),
        ("000", 0, None),
        ("1" * 19, None, 1),
    )
    employees = rows("empno salary comm", *values)
    assert to_multiset(
        run(scalars.number_text, employee_source=employees).drop("empno")
    ) == to_multiset(
        [
            ("1,234,567.50", "-125.50", -125, 7, "7"),
            ("0.00", None, None, 0, "0"),
            (None, "1.00", 1, None, None),
        ]
    )


def test_null_defaults(run):
    values = (0, "", 5, 1, 2), (None, None, None, -3, 1), (-1, "USD", 4, 1, 0)
    feed = rows("tax_paid currency revenue profit employees", *values)
    assert to_multiset(
        run(scalars.null_defaults, summary_feed=feed).drop("seq_id")
    ) == to_multiset(
        [(None, 0, "", 5, 2.5), (None, 0, "EUR", -3, None), (-1, -1, "USD", 4, None)]
    )


def test_string_transformations(run):
    values = (" \t😀bcdefghijklmn ", "1.2-3", "T"), ("ab", "1234567890123", None)
    members = rows("member_name tin entity_tin", *values, batch_id=7)
    assert to_multiset(
        run(scalars.string_edit, member_feed=members).drop("seq_id")
    ) == to_multiset(
        [
            ("\t😀bcdefghijklmn", 15, "bcdefghijk", "123", "000000000123", "7_T"),
            ("ab", 2, "", "1234567890123", "123456789012", None),
        ]
    )


def test_suggests_keys_by_column_name_and_checks_uniqueness(spark):
    schema = "name string, MIDINIT string, empno int, dept_code int, row_id int"
    employees_df = table(
        spark,
        schema,
        [("a", "x", 1, 7, 1), ("b", "x", 2, None, 2), ("c", "y", 3, 8, 3)],
    )
    result_columns = ["candidate_no", "distinct_count", "is_key"]
    assert to_multiset(
        suggest_keys(employees_df).select(*result_columns)
    ) == to_multiset([(1, 2, False), (2, 3, True), (3, 2, False)])
    assert to_multiset(
        suggest_keys(employees_df.select("name")).select("column_name", *result_columns)
    ) == to_multiset([("name", 1, 3, True)])


def test_deduplicates_detail_rows_to_one_change_per_document(spark):
    details = [
        (5, "d", None),
        (3, "d", None),
        (3, "d", None),
        (4, "d", ""),
        (1, None, None),
    ]
    feed_df = table(spark, "seq_id int, doc_ref string, corrects string", details)
    changes_df = deduplicate_changes(feed_df, ["doc_ref", "corrects"], "seq_id")
    assert to_multiset(changes_df) == to_multiset(
        [("d", None, 3, 3), ("d", "", 1, 4), (None, None, 1, 1)]
    )
