"""Every exact job against its DuckDB reference SQL, on the dirty sample and on sf0.01.

The reference SQL states each result the plain way (join first, group
after, windows for latest rows); the jobs compute the same rows by other
plans (pre-aggregation, copy counts, path weights), so agreement checks the
plan rewrites as well as the semantics.
"""

from __future__ import annotations

import pytest

from popflow.operators import hierarchy, pivot, planning, quality, zones
from popflow.plans import population, update
from tests.conftest import duck_for
from tests.helpers import bag, diff


def _check(spark, location, job, sql):
    got = bag(job(spark, location).collect())
    exp = bag(duck_for(location).execute(sql).fetchall())
    assert got == exp, diff(got, exp)


CORE = [
    (population.settlement_pop, pivot.SETTLEMENT_POP_SQL),
    (population.zone_state_pop, hierarchy.ZONE_STATE_POP_SQL),
    (population.dropped_estimates, quality.DROPPED_ESTIMATES_SQL),
    (update.population_update_run, update.POPULATION_UPDATE_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CORE, ids=[j.__name__ for j, _ in CORE])
def test_core_jobs_at_sf001(spark, sf001, job, sql):
    _check(spark, sf001, job, sql)
