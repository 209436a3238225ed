"""Tests for validation runs: result persistence, error handling and resumption."""

import json
from pathlib import Path

import pytest

from rowferry import cli
from rowferry.operators.checksums import table_checksum
from rowferry.operators.diff import field_diffs
from rowferry.plans.discovery import validate_discovered
from rowferry.plans.repair import repair_table
from rowferry.plans.validation import (
    ValidationOptions,
    RunFolder,
    ValidationError,
    Validator,
)
from rowferry.queries.tables import open_dataset, load_employee_pair
from rowferry.sources.manifest import Comparison, read_comparison_specs
from rowferry.sources.results import RunStore
from rowferry.sources.settings import open_source
from tests.helpers import to_multiset, table

_EMPLOYEE_COMPARISON = Comparison(
    "staff", "employee_source", "employee_target", ["empno"]
)


@pytest.fixture
def small(spark, warehouse):
    """Return a validator over two tables that differ in a single value."""
    with warehouse.transaction() as txn:
        txn.append(
            "old",
            table(spark, "id int, dept string, pay int", [(1, "a", 5), (2, "b", 5)]),
        )
        txn.append(
            "new",
            table(spark, "id int, dept string, pay int", [(1, "a", 5), (2, "b", 6)]),
        )
    return Validator(warehouse, warehouse, ValidationOptions(guess_keys=True))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_stored_results_include_all_differences(spark, odd_dir, tmp_path, file_format):
    dataset = open_dataset(spark, odd_dir)
    pair = load_employee_pair(spark, odd_dir)
    store = RunStore(spark, str(tmp_path), file_format)
    run = Validator(dataset, dataset).validate_schema(
        [_EMPLOYEE_COMPARISON], store.open_run("r")
    )

    summary = run.summaries().first()
    assert [summary.source_checksum, summary.target_checksum] == [
        r.checksum for r in table_checksum(pair).collect()
    ]
    assert to_multiset(run.field_diffs("staff")) == to_multiset(field_diffs(pair))
    assert to_multiset(
        run.details("samples", "staff").groupBy("diff_status").count()
    ) == to_multiset(
        (status, min(summary[status], 10))
        for status in ("missing_in_target", "missing_in_source", "changed")
    )


def test_input_columns_do_not_collide_with_result_columns(spark, warehouse, tmp_path):
    schema = "row_hash int, status string, sample_no int, differences int"
    with warehouse.transaction() as txn:
        txn.append("old", table(spark, schema, [(1, "a", 7, 8)]))
        txn.append("new", table(spark, schema, [(1, "b", 7, 8)]))
    run = RunStore(spark, str(tmp_path / "runs")).open_run("r")
    Validator(warehouse, warehouse).validate_schema(
        [Comparison("p", "old", "new", ["row_hash"])], run
    )
    assert to_multiset(run.details("samples", "p")) == to_multiset(
        [("changed", "source", 1, 1, "a", 7, 8, 1)]
    )


def test_incomplete_run_is_hidden_until_resumed(spark, small, tmp_path):
    store = RunStore(spark, str(tmp_path / "runs"))
    first_pair = Comparison("first", "old", "new")
    late_pair = Comparison("late", "old", "late")
    assert len(small.compare_pairs([first_pair, late_pair], store.open_run("r"))) == 1
    with pytest.raises(LookupError):
        store.finished_run()

    with small.target.transaction() as txn:
        txn.append("late", txn.read("old"))
    small.validate_schema([first_pair, late_pair], store.open_run("r"))
    assert to_multiset(
        store.latest_results().select("pair_name", "status")
    ) == to_multiset([("first", "different"), ("late", "match")])


def test_rerun_overwrites_only_its_own_results(spark, small, tmp_path):
    store = RunStore(spark, str(tmp_path / "runs"))
    for run_id, target in [("r1", "new"), ("r2", "new"), ("r1", "old")]:
        small.validate_schema(
            [Comparison("pair", "old", target)], store.open_run(run_id)
        )
    assert to_multiset(
        store.finished_run("r1").summaries().select("status", "self_compared")
    ) == to_multiset([("match", True)])
    assert to_multiset(
        store.latest_results().select("run_id", "status")
    ) == to_multiset([("r2", "different")])
    with pytest.raises(ValueError):
        store.open_run("../elsewhere")


def test_fail_fast_raises_and_leaves_run_unfinished(spark, small, tmp_path):
    store = RunStore(spark, str(tmp_path / "runs"))
    validator = Validator(
        small.source, small.target, ValidationOptions(keep_going=False)
    )
    with pytest.raises(ValidationError, match="unknown columns"):
        validator.validate_schema(
            [Comparison("pair", "old", "new", ["idd"])], store.open_run("r")
        )
    assert not store.open_run("r").is_finished


def test_rejects_default_key_missing_from_all_tables(spark, small, tmp_path):
    validator = Validator(
        small.source, small.target, ValidationOptions(default_keys=["idd"])
    )
    pairs = [Comparison("lost", "lost", "new"), Comparison("pair", "old", "new")]
    with pytest.raises(ValidationError, match="no table has the default key_fields"):
        validator.validate_schema(
            pairs, RunStore(spark, str(tmp_path / "runs")).open_run("r")
        )


def test_warns_when_table_lacks_default_key(spark, small, tmp_path):
    with small.target.transaction() as txn:
        txn.append("other", txn.read("old").drop("id"))
    validator = Validator(
        small.source, small.target, ValidationOptions(default_keys=["ID"])
    )
    pairs = [Comparison("keyless", "other", "other"), Comparison("keyed", "old", "new")]
    run = validator.validate_schema(
        pairs, RunStore(spark, str(tmp_path / "runs")).open_run("r")
    )
    assert to_multiset(run.summaries().select("key_fields", "warning")) == to_multiset(
        [([], "the table lacks the default key_fields ['ID']"), (["id"], None)]
    )


def test_ambiguous_pairs_are_reported_and_fail_the_run(spark, small, tmp_path):
    connection = {"warehouse": small.source.location}
    (tmp_path / "config.json").write_text(
        json.dumps({"source_connection": connection, "target_connection": connection})
    )
    lines = [
        "old,fine,source",
        "old,fine,target",
        "a.t,p,source",
        "x.t,p,target",
        "b.t,p,source",
        "w.t,p,target",
    ]
    (tmp_path / "config.csv").write_text(
        "\n".join(["table,comparison_pair,role", *lines, "old,q,sauce"])
    )
    assert cli.main(["validate", str(tmp_path)]) == 1
    run = RunFolder(spark, str(tmp_path)).store.finished_run()
    assert to_multiset(run.summaries().select("pair_name", "status")) == to_multiset(
        [("fine", "match")]
    )
    assert to_multiset(run.skipped_pairs()) == to_multiset(
        [
            ("p", "a.t, b.t", "w.t, x.t", "several lines for one role"),
            ("q", None, None, "a line without a known role"),
        ]
    )


def test_cli_validates_run_folder_and_prints_results(spark, small, tmp_path, capsys):
    connection = {"warehouse": small.source.location}
    (tmp_path / "config.json").write_text(
        json.dumps({"source_connection": connection, "target_connection": connection})
    )
    (tmp_path / "config.csv").write_bytes(
        b"table,Keys,include_fields,groupby_fields,comparison_pair,role\r\n"
        b"old,ID,pay,DEPT,p,source\r\nnew,ID,pay,DEPT,p,target\r\nold,,,,lonely,source\r\n"
    )
    assert cli.main(["validate", str(tmp_path)]) == 1
    assert cli.main(["results", str(tmp_path), "--pair", "p"]) == 1
    assert "source_value" in capsys.readouterr().out

    run = RunFolder(spark, str(tmp_path)).store.finished_run()
    assert to_multiset(run.skipped_pairs()) == to_multiset(
        [("lonely", "old", None, "no target line")]
    )
    assert to_multiset(run.details("groups", "p")) == to_multiset(
        [("a", 1, 1, 5, 5, True), ("b", 1, 1, 5, 6, False)]
    )


def test_validates_migrated_schema_without_manifest(spark, small, tmp_path):
    settings = {
        "source_connection": {"warehouse": small.source.location},
        "target_connection": {"warehouse": str(tmp_path / "moved")},
    }
    (tmp_path / "config.json").write_text(json.dumps(settings))
    assert cli.main(["move", str(tmp_path), "--exclude", "OL*"]) == 0
    assert (
        cli.main(
            ["validate", str(tmp_path), "--discover", "--run-id", "one_table_lost"]
        )
        == 1
    )
    assert cli.main(["plan", str(tmp_path), "--schema", "HR"]) == 1
    assert cli.main(["move", str(tmp_path), "--include", "old"]) == 0
    assert cli.main(["catalog", str(tmp_path)]) == 0
    assert cli.main(["validate", str(tmp_path), "--discover", "--run-id", "whole"]) == 0


def test_compares_catalog_database_with_file_source(spark, tmp_path):
    spark.sql("CREATE DATABASE old_system")
    spark.range(5).write.saveAsTable("old_system.items")
    spark.range(4).write.orc(str(tmp_path / "new/ITEMS.orc"))
    source = open_source(spark, {"database": "old_system"})
    target = open_source(spark, {"path": str(tmp_path / "new"), "format": "orc"})
    results_df = validate_discovered(
        Validator(source, target), RunStore(spark, str(tmp_path)).open_run("r")
    )

    assert to_multiset(
        results_df.select("match_type", "missing_in_target")
    ) == to_multiset([("case_insensitive", 1)])
    (manifest,) = (tmp_path / "r").rglob("manifest-*.csv")
    pairs_df = read_comparison_specs(spark, str(manifest)).select(
        "source_table", "target_table", "key_fields"
    )
    assert to_multiset(pairs_df) == to_multiset([("items", "ITEMS", ["id"])])


def test_passwords_are_redacted_from_stored_results(spark, tmp_path):
    # The password is a dummy value, and the JDBC URL is intentionally unreachable.
    connection = {
        "url": "jdbc:none:sesame;password=sesame",
        "driver": "no.sesame.Class",
        "password": "sesame",
    }
    (tmp_path / "config.json").write_text(
        json.dumps({"source_connection": connection, "target_connection": connection})
    )
    (tmp_path / "config.csv").write_text(
        "table,comparison_pair,role\na,p,source\nb,p,target\n"
    )
    summary = RunFolder(spark, str(tmp_path)).validate("r").summaries().first()
    assert summary.status == "error" and "***" in summary.error
    result_files = [
        path for path in Path(tmp_path / "results").rglob("*") if path.is_file()
    ]
    assert result_files and not any(
        b"sesame" in path.read_bytes() for path in result_files
    )


def test_manifest_without_roles_pairs_tables_by_name(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        'table,Keys,predicate\nSOURCE_DB.T,"007, b,",x > 1\nTARGET_DB.T,,\n'
    )
    assert to_multiset(
        read_comparison_specs(spark, str(tmp_path / "m.csv"))
    ) == to_multiset(
        [("T", "SOURCE_DB.T", "TARGET_DB.T", ["007", "b"], [], [], [], "x > 1", None)]
    )


def test_repair_commits_only_if_all_differences_are_resolved(spark, small):
    warehouse = small.target
    fractional_pay_df = table(spark, "id int, dept string, pay double", [(1, "a", 5.5)])
    with pytest.raises(ValidationError, match="still differs"):
        repair_table(warehouse, "new", fractional_pay_df, ["id"], "r1")
    source_df = warehouse.read("old")
    assert to_multiset(
        repair_table(warehouse, "new", source_df, ["id"], "r2")
    ) == to_multiset([(2, "replace", 1, 1)])
    assert repair_table(warehouse, "new", source_df, ["id"], "r3").isEmpty()
