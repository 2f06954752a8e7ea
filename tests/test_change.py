"""The pivot change between two delivery moments, on a hand-worked delivery history."""

from __future__ import annotations

import datetime as dt

import pytest

from popflow.plans import population
from popflow.schemas import MEASURES
from tests.inputs import estimate, golden_tables, uid, write_tables

UTC = dt.timezone.utc
EARLY = dt.datetime(2026, 4, 10, tzinfo=UTC)
CUT = dt.datetime(2026, 5, 1, tzinfo=UTC)
LATE = dt.datetime(2026, 6, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    tables = golden_tables()
    tables["pop_estimates"] = [
        # Settlement 1, male: revised after the cut, redelivered unchanged before it.
        estimate(1, "W1", "A", "M", 4, 10.0, EARLY),
        estimate(1, "W1", "A", "M", 4, 10.0, CUT),
        estimate(1, "W1", "A", "M", 4, 14.0, LATE),
        estimate(1, "W1", "A", "M", 9, 7.0, EARLY),
        # Settlement 1, female: two values delivered at one moment (the greater wins), unchanged later.
        estimate(1, "W1", "A", "F", 4, 3.0, EARLY),
        estimate(1, "W1", "A", "F", 4, 5.0, EARLY),
        # Settlement 2: a null value revised to a number after the cut.
        estimate(2, "W2", "A", "M", 4, None, EARLY),
        estimate(2, "W2", "A", "M", 4, 6.0, LATE),
        # Settlement 3: first delivered after the cut.
        estimate(3, "W3", "A", "M", 9, 8.0, LATE),
        # Settlement 4: a new band after the cut.
        estimate(4, "W4", "A", "F", 9, 20.0, EARLY),
        estimate(4, "W4", "A", "F", 14, 2.0, LATE),
        # Combined gender and unknown settlements never reach the pivot.
        estimate(1, "W1", "A", "MF", 4, 99.0, EARLY),
        estimate(6, "W1", "A", "M", 4, 40.0, EARLY),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("history")), tables)


def _rows(spark, location, **kw):
    df = population.pivot_change_between_deliveries(spark, location, before=CUT, **kw)
    return {(r.global_id, r.gender): r for r in df.collect()}


def test_change_since_cut(spark, history):
    rows = _rows(spark, history)
    assert set(rows) == {(uid(1), "M"), (uid(1), "F"), (uid(2), "M"), (uid(3), "M"), (uid(4), "F")}

    m = rows[(uid(1), "M")]
    assert (m.in_before, m.pop1_4_before, m.pop1_4_after, m.pop1_4_change) == (True, 10, 14, 4)
    assert (m.pop5_9_before, m.pop5_9_after, m.pop5_9_change) == (7, 7, 0)
    assert (m.pop_total_before, m.pop_total_after, m.pop_total_change, m.changed) == (17, 21, 4, True)
    assert (m.pop10_14_before, m.pop10_14_after, m.pop10_14_change) == (None, None, None)

    f = rows[(uid(1), "F")]
    assert (f.pop1_4_before, f.pop1_4_after, f.pop1_4_change, f.changed) == (5, 5, 0, False)

    n = rows[(uid(2), "M")]
    assert (n.in_before, n.pop1_4_before, n.pop1_4_after, n.pop1_4_change) == (True, None, 6, 6)
    assert (n.pop_total_before, n.pop_total_after, n.changed) == (None, 6, True)

    new = rows[(uid(3), "M")]
    assert (new.in_before, new.pop5_9_before, new.pop5_9_after, new.pop5_9_change, new.changed) == (
        False,
        None,
        8,
        8,
        True,
    )

    band = rows[(uid(4), "F")]
    assert (band.pop10_14_before, band.pop10_14_after, band.pop10_14_change) == (None, 2, 2)
    assert (band.pop_total_before, band.pop_total_after) == (20, 22)


def test_after_bounds_the_later_side(spark, history):
    rows = _rows(spark, history, after=CUT)
    assert (uid(3), "M") not in rows
    assert not any(r.changed for r in rows.values())
    assert all(r[f"{m}_change"] in (0, None) for r in rows.values() for m in MEASURES)


def test_later_before_than_after_is_refused(spark, history):
    with pytest.raises(ValueError):
        population.pivot_change_between_deliveries(spark, history, before=LATE, after=CUT)
