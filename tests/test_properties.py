"""Properties of insert-if-absent: any split into in-order batches stores the same rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlog.operators.dedup import stored_rows
from chainlog.plans.ingest import ingest_batch
from chainlog.sources.store import CHUNK, Store
from tests.oracle import spark_rows

SCHEMA = "block_number long, hash string, log_index int, fetched_at timestamp, v string"
T0 = dt.datetime(2026, 2, 2)

# Made-up landed rows: few blocks and hashes so that keys repeat, some with a NULL hash.
rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(["a", "b", None]),
        st.integers(0, 2),
        st.integers(0, 5),
        st.sampled_from(["x", "y"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 12))
def test_split_ingest_equals_one_batch(spark, rows, cut):
    landed = [(b * 99_999, h, li, T0 + dt.timedelta(seconds=s), v) for b, h, li, s, v in rows]
    # In landing order: a split never puts a later fetch before an earlier one.
    landed.sort(key=lambda r: r[3])
    first, second = landed[:cut], landed[cut:]
    store = Store.fresh(spark, "prop")
    for part in (first, second, second):
        ingest_batch(store, "commitmentprocessed", spark.createDataFrame(part, SCHEMA))
    whole = stored_rows(spark.createDataFrame(landed, SCHEMA), "commitmentprocessed")
    got = {r[:2]: r for r in spark_rows(store.read("commitmentprocessed").drop(CHUNK))}
    want = {r[:2]: r for r in spark_rows(whole)}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][3] == want[k][3] and got[k][2] == want[k][2]
