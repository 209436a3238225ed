"""The comparison manifest: a CSV file with one source row and one target row per table pair."""

import csv
import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fragments import quote
from rowferry.operators.grouping import aggregate
from rowferry.sources.files import read_files, write_files

# The manifest's header. Only `table` is required when reading.
MANIFEST_FIELDS = (
    "table",
    "Keys",
    "predicate",
    "exclude_fields",
    "include_fields",
    "groupby_fields",
    "comparison_pair",
    "role",
    "target_table",
    "source_table",
)
_LIST_FIELD_COLUMNS = {
    "key_fields": "Keys",
    "include_fields": "include_fields",
    "exclude_fields": "exclude_fields",
    "groupby_fields": "groupby_fields",
}
# If these columns are missing, pair tables by unqualified name and infer roles from the schema names.
_DEFAULT_FIELD_EXPRS = {
    "comparison_pair": "substring_index(`table`, '.', -1)",
    "role": "regexp_substr(lower(`table`), 'source|target')",
}


@dataclass(frozen=True)
class Comparison:
    """Configuration for comparing two tables: join keys, row filter and column selection."""

    pair_name: str
    source_table: str
    target_table: str
    key_fields: Sequence[str] = ()
    include_fields: Sequence[str] = ()
    exclude_fields: Sequence[str] = ()
    groupby_fields: Sequence[str] = ()
    predicate: str | None = None


def render_manifest(comparisons: Iterable[Comparison]) -> str:
    """Render in-memory comparisons as the CSV text of a single, editable manifest file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, MANIFEST_FIELDS, lineterminator="\n")
    writer.writeheader()
    writer.writerows(
        {
            "table": getattr(comparison, f"{role}_table"),
            "role": role,
            "comparison_pair": comparison.pair_name,
            "predicate": comparison.predicate,
            "source_table": comparison.source_table,
            "target_table": comparison.target_table,
            **{
                column: ",".join(getattr(comparison, field))
                for field, column in _LIST_FIELD_COLUMNS.items()
            },
        }
        for comparison in comparisons
        for role in ("source", "target")
    )
    return buffer.getvalue()


def build_manifest_from_catalog(catalog_df: DataFrame) -> DataFrame:
    """Build one manifest row per catalog table, including all columns and using the first as the key.

    Schema and table names are quoted in the pair name, so names containing dots cannot collide.
    """
    tables_df = aggregate(
        catalog_df.filter("side IN ('source', 'target')"),
        ["side", "schema_name", "table_name"],
        names="sort_array(collect_list(struct(column_no, column_name))).column_name",
    )
    return tables_df.selectExpr(
        "schema_name || '.' || table_name AS `table`",
        "names[0] AS Keys",
        "array_join(names, ', ') AS include_fields",
        """format_string('"%s"."%s"', replace(schema_name, '"', '""'),
            replace(table_name, '"', '""')) AS comparison_pair""",
        "side AS role",
    )


def write_manifest(manifest_df: DataFrame, path: str) -> None:
    """Write a manifest as CSV with the full header, leaving missing fields empty."""
    write_files(_fill_missing_fields(manifest_df, {}), path, "csv")


def read_comparison_specs(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per pair with the :class:`Comparison` fields and any validation error in ``problem``.

    A pair needs exactly one source row and one target row. If a role has several rows, all their tables
    are listed and none is selected. Every field is read as a string. Settings come from the source row,
    and list fields are split on commas and trimmed.
    """
    manifest_df = _fill_missing_fields(
        read_files(spark, path, "csv", mode="PERMISSIVE"), _DEFAULT_FIELD_EXPRS
    )
    row_struct = (
        f"struct(`table`, predicate, {', '.join(_LIST_FIELD_COLUMNS.values())})"
    )
    role_aggs = {
        f"{role}s": f"collect_set({row_struct}) FILTER (WHERE role = '{role}')"
        for role in ("source", "target")
    }
    invalid_role_count = "count_if((role IN ('source', 'target')) IS NOT TRUE)"
    pairs_df = aggregate(
        manifest_df, ["comparison_pair"], **role_aggs, strays=invalid_role_count
    ).selectExpr("*", "get(sources, 0) AS line")

    def table_names_sql(role: str) -> str:
        return (
            f"nullif(array_join(sort_array({role}s.table), ', '), '') AS {role}_table"
        )

    def split_list_sql(column: str) -> str:
        return f"array_remove(transform(split(nvl(line.{column}, ''), ','), item -> trim(item)), '')"

    return pairs_df.selectExpr(
        "comparison_pair AS pair_name",
        table_names_sql("source"),
        table_names_sql("target"),
        *(
            f"{split_list_sql(column)} AS {field}"
            for field, column in _LIST_FIELD_COLUMNS.items()
        ),
        "line.predicate",
        """CASE WHEN comparison_pair IS NULL THEN 'no pair name'
                WHEN strays > 0 THEN 'a line without a known role'
                WHEN source_table IS NULL THEN 'no source line'
                WHEN target_table IS NULL THEN 'no target line'
                WHEN size(sources) + size(targets) > 2 THEN 'several lines for one role' END AS problem""",
    )


def _fill_missing_fields(manifest_df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    existing_columns = {name.lower() for name in manifest_df.columns}
    return manifest_df.selectExpr(
        *(
            f"{quote(name) if name.lower() in existing_columns else defaults.get(name, 'string(NULL)')} "
            f"AS {quote(name)}"
            for name in MANIFEST_FIELDS
        )
    )
