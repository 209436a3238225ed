"""Test the temporary config overrides that jobs apply to a caller-provided SparkSession."""

from contextlib import ExitStack

import pytest

from rowferry.session import FORCE_SKEW_JOIN_KEY, splitting_hot_keys
from rowferry.sources.warehouse import Warehouse
from tests.helpers import session_settings


@pytest.fixture
def plain(spark):
    with session_settings(spark, {FORCE_SKEW_JOIN_KEY: "false"}):
        spark.conf.unset(FORCE_SKEW_JOIN_KEY)
        yield spark


def test_job_enables_skew_join_and_restores_session_config(plain, tmp_path):
    with pytest.raises(InterruptedError), Warehouse(plain, str(tmp_path)).transaction():
        assert plain.conf.get(FORCE_SKEW_JOIN_KEY) == "true"
        raise InterruptedError
    assert plain.conf.get(FORCE_SKEW_JOIN_KEY, None) is None


def test_skew_join_stays_enabled_until_last_overlapping_job_ends(plain):
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(splitting_hot_keys(plain))
        second_job.enter_context(splitting_hot_keys(plain))
        first_job.close()
        assert plain.conf.get(FORCE_SKEW_JOIN_KEY) == "true"
    assert plain.conf.get(FORCE_SKEW_JOIN_KEY, None) is None


def test_explicit_skew_join_config_is_not_overridden(plain):
    plain.conf.set(FORCE_SKEW_JOIN_KEY, "false")
    with splitting_hot_keys(plain):
        assert plain.conf.get(FORCE_SKEW_JOIN_KEY) == "false"
    assert plain.conf.get(FORCE_SKEW_JOIN_KEY, None) == "false"
