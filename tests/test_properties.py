"""Properties of the pivot and the roll-up on generated inputs, against brute force."""

from __future__ import annotations

import collections
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from popflow.plans import population
from popflow.schemas import AGE_BANDS
from tests.helpers import bag
from tests.inputs import LOADED, golden_tables, outline, uid, write_tables

AGES = [0, 4, 9, 14, 19, 24, 29, 34, 39, 44, 49, 54, 59, 64, 69, 74, 79, 100, None]
GENDERS = ["M", "F", "MF", "mf", None]
VALUES = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.5, 1.5, 2.5, 10.5, 7.5, -0.5]),
    st.floats(min_value=0, max_value=5000, allow_nan=False, allow_infinity=False),
)

estimate_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["W1", "W2", "W3", None]),
        st.sampled_from(["A", "B", "A "]),
        st.sampled_from(GENDERS),
        st.sampled_from(AGES),
        VALUES,
    ),
    min_size=1,
    max_size=40,
)
master_rows = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["One", "Two"])), min_size=1, max_size=8)


def half_even(x: float) -> int:
    return int(round(x))


def brute_force_pivot(estimates, masters):
    """The pivot by its definition: join every master row, then group and aggregate."""
    groups = collections.defaultdict(list)
    for gid, ward, source, gender, age, value in estimates:
        if gender is None or gender == "MF":
            continue
        for mid, name in masters:
            if mid == gid:
                groups[(uid(gid), ward, source, gender, name)].append((age, value))
    out = []
    for key, rows in groups.items():
        bands = []
        for _, lo, hi in AGE_BANDS:
            vs = [half_even(v) for a, v in rows if v is not None and a is not None and (a <= hi if lo is None else a == hi)]
            bands.append(max(vs) if vs else None)
        vs = [half_even(v) for _, v in rows if v is not None]
        out.append((*key, *bands, sum(vs) if vs else None))
    return out


def _location(spark, estimates, masters):
    tables = golden_tables()
    tables["pop_estimates"] = [(uid(g), w, s, gd, a, v, LOADED) for g, w, s, gd, a, v in estimates]
    tables["settlement_areas"] = [(uid(g), name, "W1", "Hamlet", outline(g)) for g, name in masters]
    return write_tables(spark, tempfile.mkdtemp(prefix="popflow-prop-", dir="/tmp"), tables)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(estimate_rows, master_rows)
def test_pivot_equals_brute_force(spark, estimates, masters):
    loc = _location(spark, estimates, masters)
    assert bag(population.settlement_pop(spark, loc).collect()) == bag(brute_force_pivot(estimates, masters))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(estimate_rows, master_rows, st.randoms())
def test_row_order_and_combined_rows_change_nothing(spark, estimates, masters, rnd):
    base = bag(population.zone_state_pop(spark, _location(spark, estimates, masters)).collect())
    shuffled = list(estimates) + [(1, "W1", "A", "MF", 4, 99.0)]
    rnd.shuffle(shuffled)
    assert bag(population.zone_state_pop(spark, _location(spark, shuffled, list(reversed(masters)))).collect()) == base


def test_totals_agree_at_every_level_when_the_register_is_complete(spark):
    tables = golden_tables()
    # Keep only wards whose chain is complete and unique and that lie in one zone.
    tables["pop_estimates"] = [r for r in tables["pop_estimates"] if r[1] in ("W1", "W2") and r[3] in ("M", "F")]
    loc = write_tables(spark, tempfile.mkdtemp(prefix="popflow-prop-", dir="/tmp"), tables)
    leak = {(r.zone_code, r.gender): r for r in population.rollup_leakage(spark, loc).collect()}
    for r in leak.values():
        assert r.settlement_total == r.ward_total == r.lga_total == r.state_total
        assert r.lost == 0
    assert os.path.isdir(loc)
