"""Tests that incremental runs of the filing jobs match a full load and recover from failures."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from rowferry.operators.history import END_COLUMNS
from rowferry.operators.rows import union_tagged
from rowferry.plans import (
    bridge,
    deactivation,
    detail_names,
    enrichment,
    naming,
    nightly,
    reporting,
)
from rowferry.plans.changes import DOMESTIC_STREAM, FOREIGN_STREAM, apply_changes
from rowferry.plans.filings import (
    DOMESTIC,
    ENTITIES,
    FOREIGN,
    HISTORY_TABLES,
    MEMBERS,
    NAME_COLUMNS,
    NAMES,
    SUMMARIES,
    LoadedFilings,
    StagedFilings,
)
from rowferry.plans.history_tables import HistoryTable
from rowferry.queries import enrichment_sql, history_sql
from rowferry.queries.history import nightly_warehouse_run
from rowferry.queries.tables import staging
from rowferry.sources.run_control import read_run_log, get_successful_runs
from rowferry.sources.tables import FileSource
from rowferry.sources.warehouse import Warehouse
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    count_rows_on_disk,
    run_sql,
    capture_write_scans,
    session_settings,
    get_shuffle_row_counts,
    table,
    while_writing,
)


@pytest.fixture(scope="module")
def everything(spark, odd_dir):
    return staging(spark, odd_dir)


@pytest.fixture(scope="module")
def early(everything):
    return replace(everything, visible="batch_id <= 1")


@pytest.fixture(scope="module")
def two_nights(spark, early, everything, tmp_path_factory):
    """Return a warehouse after two nightly runs, the second of which failed at step 2 and was retried."""
    path = str(tmp_path_factory.mktemp("nights"))
    nightly.run_nightly_pipeline(Warehouse(spark, path), early, "n1")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(naming, "foreign_name_keys", None)
        nightly.run_nightly_pipeline(Warehouse(spark, path), everything, "n2")
    nightly.run_nightly_pipeline(Warehouse(spark, path), everything, "n2")
    return Warehouse(spark, path)


@pytest.mark.parametrize(
    ("stream", "feeds", "statement"),
    [
        (FOREIGN, [ENTITIES, SUMMARIES, MEMBERS], history_sql.APPLY_FOREIGN_CHANGES),
        (DOMESTIC, [ENTITIES, NAMES, SUMMARIES], history_sql.APPLY_DOMESTIC_CHANGES),
    ],
    ids=["foreign", "domestic"],
)
def test_incremental_history_matches_full_load(
    two_nights, odd_dir, stream, feeds, statement
):
    columns, expected = run_sql(odd_dir, statement)
    history_by_feed = {
        feed: two_nights.read(HISTORY_TABLES[feed]).filter(stream).select(*columns[1:])
        for feed in feeds
    }
    assert to_multiset(union_tagged(history_by_feed, "feed")) == expected


def test_name_versions_are_end_dated_with_parent_entity(two_nights, odd_dir):
    assert_matches_sql(
        two_nights.read(HISTORY_TABLES[NAMES]).filter(FOREIGN),
        odd_dir,
        history_sql.LOAD_NAME_HISTORY,
    )


def test_members_inherit_country_from_summary(two_nights, odd_dir):
    sql_result = run_sql(
        odd_dir,
        f"SELECT DISTINCT seq_id, res_country FROM ({enrichment_sql.FILL_MEMBER_COUNTRY})",
    )
    assert (
        to_multiset(
            two_nights.read(HISTORY_TABLES[MEMBERS]).select("seq_id", "res_country")
        )
        <= sql_result[1]
    )


def test_reading_history_without_end_dates_avoids_join(two_nights):
    assert "Join" in get_final_plan(two_nights.read(HISTORY_TABLES[ENTITIES]))
    assert "Join" not in get_final_plan(LoadedFilings(two_nights).table(ENTITIES))


def test_late_loaded_names_are_end_dated_with_parent_entity(
    warehouse, early, everything, odd_dir
):
    apply_changes(warehouse, early, "r1", stream=FOREIGN_STREAM, feeds=[ENTITIES])
    apply_changes(
        warehouse, everything, "r2", stream=FOREIGN_STREAM, feeds=[ENTITIES, NAMES]
    )
    assert_matches_sql(
        warehouse.read(HISTORY_TABLES[NAMES]), odd_dir, history_sql.LOAD_NAME_HISTORY
    )


def test_incremental_history_without_broadcast_matches_full_load(
    spark, warehouse, early, everything, odd_dir
):
    with session_settings(spark, NO_BROADCAST_CONF):
        for staged in (early, everything):
            apply_changes(
                warehouse, staged, "r", stream=FOREIGN_STREAM, feeds=[ENTITIES, NAMES]
            )
    assert_matches_sql(
        warehouse.read(HISTORY_TABLES[NAMES]), odd_dir, history_sql.LOAD_NAME_HISTORY
    )


def test_run_control_shows_each_step_finished_once(two_nights, odd_dir):
    assert_matches_sql(
        nightly.get_finished_steps(two_nights).filter("run_id LIKE 'n_'"),
        odd_dir,
        """SELECT if(batch_id <= 1, 'n1', 'n2') AS run_id, step_no, count(*) AS new_messages,
                  max(batch_id) AS highest_batch
           FROM message_headers JOIN range(1, 7) steps(step_no) ON (step_no > 4) = (country = 'NL')
           GROUP BY ALL""",
    )
    failed_runs_df = (
        read_run_log(two_nights).filter("result = 'ERROR'").select("run_id", "job_name")
    )
    assert to_multiset(failed_runs_df) == to_multiset([("n2", "name_foreign_reports")])


def test_reload_without_watermark_is_idempotent(two_nights, everything):
    apply_changes(two_nights, everything, "again", stream=FOREIGN_STREAM)
    assert to_multiset(
        get_successful_runs(two_nights, run_id="again").select(
            "rows_inserted", "rows_updated"
        )
    ) == to_multiset([(0, 0)])


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "filtered"]
)
def test_incremental_bridge_table_matches_full_load(
    spark, warehouse, early, everything, odd_dir, settings
):
    bridge.maintain_message_bridge(warehouse, early, "r1")
    with session_settings(spark, settings):
        bridge.maintain_message_bridge(warehouse, everything, "r2")
    assert_matches_sql(
        warehouse.read(bridge.BRIDGE), odd_dir, history_sql.MAINTAIN_MESSAGE_BRIDGE
    )


def test_incremental_domestic_naming_matches_full_load(
    warehouse, early, everything, odd_dir
):
    for staged, last_good_batch in ((early, None), (everything, 1)):
        naming.register_reports(
            warehouse, staged.documents(ENTITIES, naming.DOMESTIC_REPORTS), "r"
        )
        naming.name_domestic_reports(warehouse, staged, "r", last_good_batch)
    assert_matches_sql(
        warehouse.read(HISTORY_TABLES[ENTITIES]),
        odd_dir,
        history_sql.NAME_DOMESTIC_REPORTS,
    )


def test_incremental_foreign_naming_matches_full_recompute(
    warehouse, early, everything
):
    history_table = HISTORY_TABLES[ENTITIES]
    naming.register_reports(
        warehouse, early.documents(ENTITIES, naming.FOREIGN_REPORTS), "r1"
    )
    naming.name_foreign_reports(warehouse, early, "r1")
    naming.register_reports(
        warehouse, everything.documents(ENTITIES, naming.FOREIGN_REPORTS), "r2"
    )
    recomputed_keys_df = naming.foreign_name_keys(
        warehouse.read(history_table), everything.table(NAMES)
    )
    expected_df = (
        warehouse.read(history_table)
        .drop(*NAME_COLUMNS)
        .join(recomputed_keys_df, "seq_id")
    )
    naming.name_foreign_reports(warehouse, everything, "r2", last_good_batch=1)
    assert to_multiset(
        warehouse.read(history_table).select(*expected_df.columns)
    ) == to_multiset(expected_df)


def test_assigns_names_to_late_arriving_reports(warehouse, everything):
    reports_df = everything.documents(ENTITIES, naming.DOMESTIC_REPORTS)
    naming.register_reports(warehouse, reports_df.filter("batch_id > 1"), "r1")
    naming.name_domestic_reports(warehouse, everything, "r1")
    naming.register_reports(warehouse, reports_df, "r2")
    expected_df = naming.assign_domestic_name_keys(
        warehouse.read(HISTORY_TABLES[ENTITIES]), everything.table(NAMES)
    )
    naming.name_domestic_reports(warehouse, everything, "r2", last_good_batch=1000)

    history_df = warehouse.read(HISTORY_TABLES[ENTITIES])
    assert to_multiset(history_df.select(*expected_df.columns)) == to_multiset(
        expected_df
    )
    assert not history_df.filter("batch_id <= 1 AND own_name IS NOT NULL").isEmpty()
    unnamed_df = warehouse.read(naming.UNNAMED_DOMESTIC)
    assert to_multiset(unnamed_df) == to_multiset(
        history_df.filter("name_key IS NULL").select(*unnamed_df.columns)
    )


def test_incremental_naming_limits_shuffle_and_resolves_pending_reports(
    spark, tmp_path, warehouse
):
    # Report 1 corrects unnamed report 0, which corrects a document that is not registered until the second run.
    reports_df = spark.range(50_003).selectExpr(
        *(
            "id AS seq_id",
            "id AS body_id",
            "string(id) AS entity_tin",
            "'DE' AS country",
            "'' AS sender_id",
        ),
        "CASE WHEN id > 50000 THEN 3L WHEN id IN (0, 1, 50000) THEN 2L ELSE 1L END AS batch_id",
        "IF(id IN (0, 1, 50001), 'OECD2', 'OECD1') AS doc_type",
        "string(id) AS doc_ref",
        "CASE id WHEN 0 THEN '50000' WHEN 1 THEN '0' WHEN 50001 THEN '7' END AS corr_doc_ref",
        *(
            "DATE '2020-12-31' AS report_period",
            "TIMESTAMP_NTZ '2021-01-01' AS received_at",
        ),
    )
    names_df = reports_df.filter("doc_type = 'OECD1'").selectExpr(
        "*", "1 AS name_no", "'N' || seq_id AS name"
    )
    names_df.write.parquet(str(tmp_path / "staged/entity_names"))
    reports_df.select("country", "batch_id").distinct().write.parquet(
        str(tmp_path / "staged/message_headers")
    )
    staged = StagedFilings(FileSource(spark, str(tmp_path / "staged")))

    naming.register_reports(warehouse, reports_df.filter("seq_id < 50000"), "r1")
    naming.name_foreign_reports(warehouse, staged, "r1")
    assert to_multiset(
        warehouse.read(naming.UNNAMED_FOREIGN).select("seq_id")
    ) == to_multiset([(0,), (1,)])
    naming.register_reports(warehouse, reports_df, "r2")

    def count_written_and_shuffled_rows(df):
        return [df.count(), *get_shuffle_row_counts(df, "seq_id")]

    with session_settings(spark, NO_BROADCAST_CONF), while_writing(
        count_written_and_shuffled_rows
    ) as row_counts:
        naming.name_foreign_reports(warehouse, staged, "r2", last_good_batch=2)
    assert 0 < max(row_counts) < 500
    name_keys_df = (
        warehouse.read(HISTORY_TABLES[ENTITIES])
        .filter("batch_id > 1")
        .select("seq_id", "name_key")
    )
    assert dict(name_keys_df.collect()) == {
        0: "N50000",
        1: "N50000",
        50000: "N50000",
        50001: "N7",
        50002: "N50002",
    }
    assert warehouse.read(naming.UNNAMED_FOREIGN).isEmpty()
    run_log_df = get_successful_runs(
        warehouse, run_id="r2", job_name="name_foreign_reports"
    )
    assert to_multiset(
        run_log_df.select("rows_inserted", "rows_updated", "rows_deleted")
    ) == to_multiset([(0, 5, 0)])


def test_detail_names_load_incrementally_and_are_not_overwritten(
    warehouse, early, everything, odd_dir
):
    report_filter = f"({naming.FOREIGN_REPORTS}) OR ({naming.DOMESTIC_REPORTS})"
    naming.register_reports(
        warehouse, everything.documents(ENTITIES, report_filter), "r"
    )
    naming.name_foreign_reports(warehouse, everything, "r")
    detail_names.name_report_details(warehouse, early, "r1")
    naming.name_domestic_reports(warehouse, everything, "r")
    detail_names.name_report_details(warehouse, everything, "r2", last_good_batch=1)
    assert_matches_sql(
        warehouse.read(detail_names.DETAIL_NAMES),
        odd_dir,
        history_sql.NAME_REPORT_DETAILS,
    )

    with warehouse.transaction() as txn:
        entities_df = txn.read(HISTORY_TABLES[ENTITIES])
        txn.replace(
            HISTORY_TABLES[ENTITIES],
            entities_df.withColumn("name_key", entities_df.name_key.substr(1, 0)),
        )
    detail_names.name_report_details(warehouse, everything, "r3")
    assert to_multiset(
        get_successful_runs(warehouse, run_id="r3").select(
            "rows_inserted", "rows_updated"
        )
    ) == to_multiset([(0, 0)])


def test_incremental_delete_prunes_columns_limits_shuffle_and_writes_only_end_dates(
    spark, tmp_path, warehouse
):
    feed_df = spark.range(200_100).selectExpr(
        *(
            "id AS seq_id",
            "'m' AS message_ref",
            "'' AS sender_id",
            "'NL' AS country",
            "'T' AS entity_tin",
        ),
        "IF(id < 200000, 1L, 2L) AS batch_id",
        "IF(id < 200000, 'I', 'D') AS op_type",
        "string(id) AS doc_ref",
        "md5(string(id)) AS remarks",
        "IF(id < 200000, NULL, string((id - 200000) * 2000)) AS corr_doc_ref",
    )
    headers_df = (
        feed_df.select("message_ref", "sender_id", "country", "batch_id")
        .distinct()
        .selectExpr(
            "*",
            "batch_id AS message_id",
            "DATE '2020-12-31' AS report_period",
            "TIMESTAMP_NTZ '2021-01-01' AS received_at",
        )
    )
    feed_df.write.parquet(str(tmp_path / "staged/summary_feed"))
    headers_df.write.parquet(str(tmp_path / "staged/message_headers"))
    staged = StagedFilings(FileSource(spark, str(tmp_path / "staged")))

    apply_changes(
        warehouse,
        replace(staged, visible="batch_id = 1"),
        "r1",
        stream=DOMESTIC_STREAM,
        feeds=[SUMMARIES],
    )
    with session_settings(spark, NO_BROADCAST_CONF), capture_write_scans(
        "summary_history_versions"
    ) as scans:
        with while_writing(
            lambda df: get_shuffle_row_counts(df, "doc_ref")
        ) as shuffle_row_counts:
            apply_changes(
                warehouse, staged, "r2", 1, stream=DOMESTIC_STREAM, feeds=[SUMMARIES]
            )
    assert 100 <= sum(shuffle_row_counts) < 2000
    assert [scan.columns for scan in scans] == [
        {"seq_id", "country", "entity_tin", "doc_ref"}
    ]
    assert (
        count_rows_on_disk(warehouse.folder / "data/summary_history_versions")
        == 200_000
    )
    assert count_rows_on_disk(warehouse.folder / "data/summary_history_ends") == 100
    assert to_multiset(
        warehouse.read("summary_history").groupBy("is_current").count()
    ) == to_multiset([(True, 199_900), (False, 100)])


def test_interrupted_nightly_runs_complete_each_step_exactly_once(spark, sample_dir):
    assert_matches_sql(
        nightly_warehouse_run(spark, sample_dir),
        sample_dir,
        """WITH early AS (SELECT max(batch_id) AS last FROM message_headers WHERE staged_at < '2023-01-01')
           SELECT if(batch_id <= last, 1, 2) AS night, step_no, 'Success' AS result,
                  count(*) AS new_messages, max(batch_id) AS highest_batch
           FROM early, message_headers JOIN range(1, 7) steps(step_no) ON (step_no > 4) = (country = 'NL')
           GROUP BY ALL""",
    )


def test_foreign_name_key_is_preserved_when_earlier_period_arrives_late(spark):
    common_fields = {
        "country": "DE",
        "entity_tin": "T",
        "batch_id": 1,
        "body_id": 1,
        "valid_from": datetime(2022, 1, 1),
    }
    documents_df = table(
        spark,
        """seq_id bigint, country string, sender_id string, entity_tin string, batch_id bigint,
        body_id bigint, doc_type string, doc_ref string, corr_doc_ref string, report_period date,
        valid_from timestamp_ntz, own_name string, name_key string""",
        [
            {
                **common_fields,
                "seq_id": 1,
                "doc_type": "OECD1",
                "doc_ref": "a",
                "report_period": date(2021, 12, 31),
                "name_key": "N",
            },
            {
                **common_fields,
                "seq_id": 2,
                "doc_type": "OECD1",
                "doc_ref": "b",
                "report_period": date(2021, 6, 30),
            },
            {
                **common_fields,
                "seq_id": 3,
                "doc_type": "OECD2",
                "doc_ref": "c",
                "corr_doc_ref": "a",
            },
        ],
    )
    schema = "batch_id bigint, body_id bigint, entity_tin string, name_no int, seq_id bigint, name string"
    name_keys_df = naming.foreign_name_keys(
        documents_df, table(spark, schema, [(1, 1, "T", 1, 1, "N")])
    )
    assert to_multiset(name_keys_df.select("seq_id", "name_key")) == to_multiset(
        [(1, "N"), (2, "N"), (3, "N")]
    )


def test_enrichment_retries_only_companies_without_dossier(
    warehouse, early, everything, odd_dir
):
    registers_df = everything.source.read("tax_registers")
    enrichment.enrich_from_registers(
        warehouse, early, "r1", registers=registers_df, blocklist=[800000001]
    )
    blocked_df = warehouse.read(enrichment.ENRICHED_COMPANIES).filter(
        "tax_no = 800000001"
    )
    assert set(to_multiset(blocked_df.select("party_name", "resolved_by"))) == {
        (None, "none")
    }

    enrichment.enrich_from_registers(
        warehouse, everything, "r2", registers=registers_df
    )
    enriched_df = warehouse.read(enrichment.ENRICHED_COMPANIES)
    assert_matches_sql(enriched_df, odd_dir, enrichment_sql.ENRICH_FROM_REGISTERS)

    enrichment.enrich_from_registers(
        warehouse, everything, "r3", registers=registers_df.limit(0)
    )
    resolved_filter = "dossier_no IS NOT NULL"
    assert to_multiset(
        warehouse.read(enrichment.ENRICHED_COMPANIES).filter(resolved_filter)
    ) == to_multiset(enriched_df.filter(resolved_filter))


def test_enriched_entities_are_reloaded_above_watermark(warehouse, everything, odd_dir):
    registers_df = everything.source.read("tax_registers")
    enrichment.build_enriched_entities(
        warehouse,
        replace(everything, visible="batch_id < 4"),
        "r1",
        registers=registers_df,
    )
    enrichment.build_enriched_entities(
        warehouse, everything, "r2", 1, registers=registers_df
    )
    assert_matches_sql(
        warehouse.read(enrichment.ENRICHED_ENTITIES),
        odd_dir,
        enrichment_sql.BUILD_ENRICHED_ENTITIES,
    )


def test_each_batch_is_audited_once(warehouse, early, everything, odd_dir):
    for staged in (early, everything, everything):
        reporting.audit_history_load(
            warehouse, staged, "r", stream=DOMESTIC_STREAM, feed=SUMMARIES
        )
    assert_matches_sql(
        warehouse.read(reporting.LOAD_AUDIT), odd_dir, history_sql.LOAD_AUDIT
    )


def test_deactivation_skips_end_dated_rows_and_retains_worklist_on_failure(
    spark, warehouse
):
    earlier_ts = datetime(2020, 1, 1)
    later_ts = datetime(2021, 1, 1)
    history_schema = "seq_id int, tin string, body_id int, batch_id int, valid_to timestamp_ntz, is_current boolean"
    worklist_schema = (
        "entity_tin string, body_id int, batch_id int, valid_to timestamp_ntz"
    )
    with warehouse.transaction() as txn:
        history_rows = [
            (1, "T", 1, 1, None, True),
            (2, "T", 1, 1, later_ts, False),
            (3, None, 1, 1, None, True),
        ]
        history_df = table(spark, history_schema, history_rows).selectExpr(
            "*", "TIMESTAMP_NTZ '2019-01-01' AS valid_from"
        )
        HistoryTable("h").add_versions(txn, history_df)
        HistoryTable("h").add_ends(txn, history_df)
        worklist_rows = [
            ("T", 1, 1, later_ts),
            ("T", 1, 1, earlier_ts),
            (None, 1, 1, earlier_ts),
        ]
        txn.append(deactivation.WORKLIST, table(spark, worklist_schema, worklist_rows))

    with pytest.raises(LookupError):
        deactivation.deactivate_reports(warehouse, {"h": "tin", "gone": "tin"}, "r1")
    assert warehouse.read(deactivation.WORKLIST).count() == 3
    assert to_multiset(warehouse.read("h").drop("valid_from")) == to_multiset(
        history_rows
    )

    deactivation.deactivate_reports(warehouse, {"h": "tin"}, "r2")
    end_dates_df = warehouse.read("h").select("seq_id", *END_COLUMNS)
    assert to_multiset(end_dates_df) == to_multiset(
        [(1, earlier_ts, False), (2, later_ts, False), (3, None, True)]
    )
    assert warehouse.read(deactivation.WORKLIST).isEmpty()


def test_deactivation_prunes_partitions_and_appends_only_end_dates(spark, warehouse):
    versions_df = spark.range(2000).selectExpr(
        *(
            "id AS seq_id",
            "id % 20 AS batch_id",
            "id DIV 200 AS body_id",
            "'T' AS entity_tin",
        ),
        "md5(string(id)) AS note",
        "TIMESTAMP_NTZ '2020-01-01' AS valid_from",
    )
    worklist_df = versions_df.filter("seq_id IN (3, 1017)").withColumnRenamed(
        "valid_from", "valid_to"
    )
    with warehouse.transaction() as txn:
        HistoryTable("h").add_versions(txn, versions_df)
        txn.append(deactivation.WORKLIST, worklist_df)
    with session_settings(spark, NO_BROADCAST_CONF), capture_write_scans(
        "h_versions"
    ) as scans:
        deactivation.deactivate_reports(warehouse, {"h": "entity_tin"}, "r")

    files = [
        file
        for file in warehouse.read("h_versions").inputFiles()
        if "=3/" in file or "=17/" in file
    ]
    assert [(scan.columns, scan.files) for scan in scans] == [
        ({"seq_id", "body_id", "entity_tin"}, len(files))
    ]
    assert count_rows_on_disk(warehouse.location) == 2000 + 2 + 20
    assert warehouse.read("h").filter("NOT is_current").count() == 20
