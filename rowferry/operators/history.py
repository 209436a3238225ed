"""SCD Type 2 history: every row is a version with ``valid_from``, ``valid_to`` and ``is_current``.

Changes carry an ``op_type`` (``I`` insert, ``A`` amend, ``D`` delete), a ``batch_id``, their own
``doc_ref``, the ``corr_doc_ref`` of the document they correct, and their message's ``received_at``.
A version ends one ``gap`` before the event that closes it. Timestamps have no time zone.
"""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import all_not_null_sql, listed, quote_identifiers
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import Keys, replace_nulls_with_blanks, lookup
from rowferry.operators.windows import add_next_greater_value

OPENS_VERSION = "op_type IN ('I', 'A')"
CLOSES_VERSION = "op_type IN ('A', 'D')"
END_COLUMNS = ["valid_to", "is_current"]
ONE_SECOND = timedelta(seconds=1)

# Base-2 exponents for time bins of 1, 16, 256, ... seconds. The largest bin covers every timestamp.
_TIME_SCALES = range(0, 41, 4)


def open_versions(rows: DataFrame, start: str = "received_at") -> DataFrame:
    """Convert rows to open versions, using the ``start`` column as ``valid_from``."""
    end_type = rows.schema[start].dataType.simpleString()
    return rows.withColumnRenamed(start, "valid_from").selectExpr(
        "*", f"CAST(NULL AS {end_type}) AS valid_to", "true AS is_current"
    )


def add_first_corrections(
    rows: DataFrame,
    corrections: DataFrame,
    scope: Sequence[str],
    blank_safe: Collection[str] = (),
) -> DataFrame:
    """Add the batch (``corrected_in``) and receipt time (``corrected_at``) of each row's first correction.

    A correction applies if it matches the row's ``scope`` and is in the same or a later batch. A
    document's corrections are reduced to one per batch, each covering the batches since the previous one.
    A row therefore joins to at most one, however often its document is repeated or corrected.
    """
    document_key = [*scope, "corr_doc_ref"]
    first_in_batch = aggregate(
        replace_nulls_with_blanks(corrections, blank_safe).filter(
            all_not_null_sql(document_key)
        ),
        [*document_key, "batch_id"],
        corrected_at="min(received_at)",
    )
    batch_ranges = first_in_batch.selectExpr(
        *quote_identifiers(document_key),
        f"lag(batch_id) OVER (PARTITION BY {listed(document_key)} ORDER BY batch_id) AS _after",
        "batch_id AS corrected_in",
        "corrected_at",
    )
    return lookup(
        rows,
        batch_ranges,
        {**{name: name for name in scope}, "doc_ref": "corr_doc_ref"},
        blank_safe=blank_safe,
        where="batch_id <= corrected_in AND (_after IS NULL OR batch_id > _after)",
    ).drop("_after")


def close_corrected_versions(
    versions: DataFrame,
    corrections: DataFrame,
    scope: Sequence[str],
    blank_safe: Collection[str] = (),
    gap: timedelta = ONE_SECOND,
) -> DataFrame:
    """Close each open version at its first correction (:func:`add_first_corrections`), even if that predates it."""
    with_corrections = add_first_corrections(versions, corrections, scope, blank_safe)
    with_end_time = with_corrections.selectExpr(
        "*", f"IF(is_current, corrected_at - {_to_interval_sql(gap)}, NULL) AS _end"
    )
    return _apply_end_time(with_end_time.drop("corrected_in", "corrected_at"))


def cascade_close(children: DataFrame, parents: DataFrame, on: Keys) -> DataFrame:
    """Close the open children of every closed parent at the parent's ``valid_to``."""
    return deactivate(children, parents.filter("NOT is_current"), on)


def deactivate(versions: DataFrame, worklist: DataFrame, on: Keys) -> DataFrame:
    """Close the open versions that match the worklist, at the earliest ``valid_to`` listed for their key."""
    keys = list(on.values() if isinstance(on, dict) else on)
    end_times = aggregate(worklist, keys, _end="min(valid_to)")
    return _apply_end_time(lookup(versions, end_times, on, where="is_current"))


def supersede_versions(
    versions: DataFrame, key: Sequence[str], gap: timedelta = ONE_SECOND
) -> DataFrame:
    """Close each version before its key's next ``valid_from``. Versions with equal starts do not close each other."""
    with_next_start = add_next_greater_value(versions, key, "valid_from", into="_next")
    return _apply_end_time(
        with_next_start.selectExpr(
            "*", f"_next - {_to_interval_sql(gap)} AS _end"
        ).drop("_next")
    )


def withdraw_reports(
    versions: DataFrame,
    withdrawals: DataFrame,
    key: Sequence[str],
    gap: timedelta = ONE_SECOND,
) -> DataFrame:
    """Close superseded versions earlier when their report is withdrawn.

    A withdrawal has the report's key, its own ``withdrawn_at``, and the ``document_from`` and
    ``document_batch`` of the withdrawn document. That document ends one gap before the withdrawal.
    Versions at least as recent as the document, by both start time and batch, end one gap before that.

    A withdrawal only affects versions that are valid around ``withdrawn_at``, so a binned range join
    avoids comparing it with every version of its report. Each version is assigned to the one or two
    bins that cover it at the finest time scale that fits, and each withdrawal probes one bin per scale.
    """
    end_offset = _to_interval_sql(2 * gap)
    version_key = [*key, "valid_from", "batch_id"]
    intervals = versions.selectExpr(
        *quote_identifiers(version_key),
        f"{_to_seconds_sql('valid_from')} AS _first",
        f"greatest(_first, nvl({_to_seconds_sql(f'valid_to + {end_offset}')}, {2 ** max(_TIME_SCALES) - 1})) AS _last",
    )
    scaled_intervals = intervals.distinct().selectExpr(
        "*",
        f"int({_TIME_SCALES.step} * ceil(log2(_last - _first + 1) / {_TIME_SCALES.step})) AS _scale",
    )
    probes = withdrawals.selectExpr(
        "*", f"explode(array{tuple(_TIME_SCALES)}) AS _scale"
    )
    matches = lookup(
        scaled_intervals.selectExpr(
            "*", "explode(sequence(_first >> _scale, _last >> _scale)) AS _slot"
        ),
        probes.selectExpr(
            *quote_identifiers(key),
            *("withdrawn_at", "document_from", "document_batch", "_scale"),
            f"{_to_seconds_sql('withdrawn_at')} >> _scale AS _slot",
        ),
        [*key, "_scale", "_slot"],
        "inner",
        where="valid_from BETWEEN document_from AND withdrawn_at AND batch_id >= document_batch",
    )
    return _apply_end_time(
        lookup(
            versions,
            aggregate(matches, version_key, _end=f"min(withdrawn_at) - {end_offset}"),
            version_key,
        )
    )


def _apply_end_time(versions: DataFrame) -> DataFrame:
    """Close each version at its ``_end``, if set, unless it already ends earlier."""
    end_time_sql = "least(valid_to, _end)"
    updated_columns = {
        "valid_to": F.expr(end_time_sql),
        "is_current": F.expr(f"{end_time_sql} IS NULL"),
    }
    return versions.withColumns(updated_columns).drop("_end")


def _to_seconds_sql(timestamp_sql: str) -> str:
    return f"bigint({timestamp_sql} - TIMESTAMP_NTZ '0001-01-01')"


def _to_interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"
