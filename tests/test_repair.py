"""Repairs of a store, against DuckDB and against a store that never lost anything."""

from __future__ import annotations

import os

import pytest
from chainlog.plans import reports
from chainlog.plans.views import COMMITMENT_TABLES
from tests.oracle import assert_same, duck


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_placement_equals_counted_pairs(spark, base):
    assert assert_same(reports.preconf_block_placement(spark, base), duck(base), reports.PRECONF_BLOCK_PLACEMENT_SQL) > 0
