"""Tests for superseding and withdrawing versions, checked against a brute-force reference."""

import random
from datetime import datetime, timedelta

from rowferry.operators.history import (
    open_versions,
    supersede_versions,
    withdraw_reports,
)
from tests.helpers import to_multiset, table

_ONE_SECOND = timedelta(seconds=1)


def test_closes_report_versions_with_events_microseconds_to_years_apart(spark):
    rng = random.Random(4)

    def generate_timestamp():
        offset = timedelta(microseconds=int(10 ** rng.uniform(0, 15)))
        return datetime(2023, 3, 26, 2) + rng.choice([1, -1]) * offset

    versions = [(1, generate_timestamp(), rng.randrange(4)) for _ in range(300)]
    withdrawals = [
        (1, generate_timestamp(), generate_timestamp(), rng.randrange(4))
        for _ in range(100)
    ]
    withdrawals += [(1, start, start, batch) for _, start, batch in versions[:10]]

    def get_expected_end(start, batch):
        superseded_ends = [
            other_start - _ONE_SECOND
            for _, other_start, _ in versions
            if other_start > start
        ]
        withdrawn_ends = [
            withdrawn_at - 2 * _ONE_SECOND
            for _, withdrawn_at, doc_from, doc_batch in withdrawals
            if doc_from <= start <= withdrawn_at and doc_batch <= batch
        ]
        return min(superseded_ends + withdrawn_ends, default=None)

    open_df = open_versions(
        table(spark, "k int, received_at timestamp_ntz, batch_id int", versions)
    )
    withdrawal_schema = "k int, withdrawn_at timestamp_ntz, document_from timestamp_ntz, document_batch int"
    history_df = withdraw_reports(
        supersede_versions(open_df, ["k"]),
        table(spark, withdrawal_schema, withdrawals),
        ["k"],
    )
    assert to_multiset(history_df.drop("is_current")) == to_multiset(
        (*version, get_expected_end(*version[1:])) for version in versions
    )
