"""Test iterative fits against hand-computed results, with and without broadcast joins."""

import pytest

from sluicebox.operators import iteration
from sluicebox.operators.combine import MAX_BROADCAST_BYTES_CONF, as_lookup
from sluicebox.operators.iteration import clip_outliers, rake
from sluicebox.session import session_settings
from sluicebox.sources.datasets import from_rows
from tests.compare import collect_rows


@pytest.fixture(autouse=True, params=["0", "1000000"], ids=["shuffled", "broadcast"])
def broadcast_limit(spark, request):
    with session_settings(spark, {MAX_BROADCAST_BYTES_CONF: request.param}):
        yield


def test_raking_scales_margins_sequentially(spark):
    counts = [(1, 1, 4, 1), (1, None, 2, 2), (None, 1, 2, 2), (None, None, 2, 2)]
    cells_df = from_rows(spark, counts, "a int, b int, target int, observed int")
    raked_df = rake(cells_df, ["a", "b"], "target", "observed", sweeps=1)
    weights = {row[:2]: row[-1] for row in collect_rows(raked_df)}
    expected = {(1, 1): 3, (1, None): 4 / 3, (None, 1): 3 / 2, (None, None): 2 / 3}
    assert weights == pytest.approx(expected)


def test_clipping_stops_at_max_iterations(spark):
    values = [1.0] * 50 + [1e2, 1e4, 1e6]
    df = from_rows(spark, [(None, value) for value in values], "key int, amount double")
    [row] = clip_outliers(df, ["key"], "amount", max_cuts=2).collect()
    assert (row.row_count, row.rows_kept, row.cuts) == (53, 51, 2)
    assert row.mean == pytest.approx(150 / 51)


def test_clipping_stops_when_all_keys_converge(spark, monkeypatch):
    lookup_calls = []
    monkeypatch.setattr(
        iteration, "as_lookup", lambda df: lookup_calls.append(df) or as_lookup(df)
    )
    rows = [(1, 1.0)] * 50 + [(1, 100.0), (2, 7.0)]
    clipped_df = clip_outliers(
        from_rows(spark, rows, "key int, amount double"), ["key"], "amount"
    )
    expected = [(1, 51, 50, 1, 1.0, 1.005), (2, 1, 1, 0, 7.0, 7.005)]
    assert sorted(collect_rows(clipped_df)) == [pytest.approx(row) for row in expected]
    assert len(lookup_calls) == 2
