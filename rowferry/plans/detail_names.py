"""Map every summary and member row to the name key of the group that filed it.

The keys are stored in the narrow ``detail_names`` table, which joins to the summary and member
history on ``seq_id``. Assigning names therefore never writes to those two large tables.
"""

from pyspark.sql import DataFrame

from rowferry.operators.chains import trace_roots
from rowferry.operators.grouping import get_first_per_key
from rowferry.operators.history import OPENS_VERSION
from rowferry.operators.joins import (
    replace_nulls_with_blanks,
    join_blank_safe,
    lookup,
    filter_by_keys,
    exclude_existing_keys,
)
from rowferry.operators.key_filters import filter_matching_rows
from rowferry.operators.merges import build_incremental_predicate
from rowferry.operators.rows import union_all, union_tagged
from rowferry.plans import filings
from rowferry.plans.filings import (
    BODY_KEY,
    DOMESTIC,
    ENTITIES,
    FOREIGN,
    MEMBERS,
    SENDER_KEY,
    SUMMARIES,
    StagedFilings,
)
from rowferry.plans.naming import FILING_KEY, with_parents
from rowferry.plans.retried_tables import RetryTable
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Warehouse

DETAIL_NAMES = "detail_names"
DETAIL_KEY = ["feed", "seq_id"]

_DETAIL_NAMES_TABLE = RetryTable(DETAIL_NAMES, waits="name_key IS NULL")
_LINK_COLUMNS = [*DETAIL_KEY, *BODY_KEY, "doc_ref", "corr_doc_ref"]


def name_report_details(
    warehouse: Warehouse,
    staging: StagedFilings,
    run_id: str,
    last_good_batch: int | None = None,
) -> None:
    """Assign name keys to rows in new batches and retry unnamed rows. Existing keys are never overwritten.

    ``named_by`` records the source of each key: ``filing`` (the entity history for the row's own
    body), ``resend`` (a resend of the entity in that body), ``chain`` (the chain of documents that
    the row corrects) or ``none``. Domestic rows can only be named from their filing.
    """
    with staging.job(
        warehouse, run_id, "name_report_details", "true", last_good_batch, DETAIL_NAMES
    ) as txn:
        is_recent = build_incremental_predicate("batch_id", last_good_batch)
        feeds = {
            feed: staging.table(feed).filter(f"{OPENS_VERSION} AND {is_recent}")
            for feed in (SUMMARIES, MEMBERS)
        }
        details = union_tagged(
            {feed: rows.select(*_LINK_COLUMNS[1:]) for feed, rows in feeds.items()},
            "feed",
        )
        pending = (
            filings.admit(details, staging.admissions())
            .selectExpr(*_LINK_COLUMNS, "true AS is_new")
            .distinct()
        )
        sources = [
            txn.read(filings.HISTORY_TABLES[ENTITIES]),
            staging.table(ENTITIES),
            staging.table(filings.NAMES),
        ]
        previously_named = []
        if txn.exists(DETAIL_NAMES):
            existing_keys = txn.read(DETAIL_NAMES).filter(is_recent).select(*DETAIL_KEY)
            unnamed = _DETAIL_NAMES_TABLE.waiting(txn).selectExpr(
                *_LINK_COLUMNS, "false AS is_new"
            )
            pending = stage(
                exclude_existing_keys(pending, existing_keys, DETAIL_KEY).unionByName(
                    unnamed
                )
            ).rows
            sources = [
                filter_matching_rows(rows, pending, ["batch_id", "body_id"])
                for rows in sources
            ]
            previously_named.append(_DETAIL_NAMES_TABLE.settled(txn))

        with_filer_names = stage(
            join_blank_safe(pending, _get_filer_names(*sources), BODY_KEY, SENDER_KEY)
        ).rows
        named = _with_inherited_names(
            with_filer_names,
            union_all([with_filer_names.drop("is_new"), *previously_named]),
        )
        change_sql = "CASE WHEN is_new THEN 'inserted' WHEN name_key IS NOT NULL THEN 'updated' END AS change"
        _DETAIL_NAMES_TABLE.store(txn, named.selectExpr("*", change_sql).drop("is_new"))


def _get_filer_names(
    entity_history: DataFrame, entities: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each body's name key from its first named filing, falling back to its first named resend."""
    filed = entity_history.filter(f"{DOMESTIC} OR doc_type = '{filings.NEW}'")
    resent = lookup(
        entities.filter(f"{FOREIGN} AND doc_type = '{filings.RESEND}'"),
        filings.get_first_listed_names(names, FILING_KEY, "name_key"),
        FILING_KEY,
    )
    columns = [*BODY_KEY, "seq_id", "name_key"]
    candidates = union_tagged(
        {"filing": filed.select(*columns), "resend": resent.select(*columns)},
        "named_by",
    )
    named = replace_nulls_with_blanks(
        candidates.filter("name_key IS NOT NULL"), SENDER_KEY
    )
    return get_first_per_key(named, BODY_KEY, ["named_by", "seq_id"]).drop("seq_id")


def _with_inherited_names(rows: DataFrame, known_rows: DataFrame) -> DataFrame:
    """Fill the name key of unnamed foreign rows from their nearest named ancestor in ``known_rows``.

    Thousands of member rows can share one parent, so the traversal starts from the parents only.
    """
    can_inherit = f"name_key IS NULL AND corr_doc_ref IS NOT NULL AND {FOREIGN}"
    corrected = filter_by_keys(
        known_rows,
        rows.filter(can_inherit).selectExpr("corr_doc_ref AS doc_ref"),
        ["doc_ref"],
    )
    children = stage(
        with_parents(rows.filter(can_inherit), corrected, scope=["feed"])
    ).rows
    nodes = children.select(*DETAIL_KEY, "parent_seq_id", "name_key").unionByName(
        known_rows.filter("name_key IS NOT NULL").select(*DETAIL_KEY, "name_key"),
        allowMissingColumns=True,
    )
    parents = filter_by_keys(
        nodes, children.selectExpr("feed", "parent_seq_id AS seq_id"), DETAIL_KEY
    )
    root_names = trace_roots(
        parents, "seq_id", "parent_seq_id", ["feed"], label="name_key"
    ).select(*DETAIL_KEY, "root")
    inherited = lookup(
        children, root_names, {"feed": "feed", "parent_seq_id": "seq_id"}
    ).selectExpr(
        *_LINK_COLUMNS,
        "is_new",
        "root AS name_key",
        "nvl2(root, 'chain', NULL) AS named_by",
    )
    return (
        rows.filter(f"NOT ({can_inherit})")
        .unionByName(inherited)
        .fillna("none", ["named_by"])
    )
