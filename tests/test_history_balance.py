"""Periods of estimates, and estimates scaled to another source's totals."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from popflow.operators import balance, history, planning
from popflow.plans import update
from popflow.schemas import ESTIMATES
from popflow.sources.tables import read_estimates
from tests.conftest import duck_for
from tests.helpers import bag
from tests.inputs import LOADED, estimate


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_periods_equal_reference_sql(spark, request, table):
    location = request.getfixturevalue(table)
    found = update.estimate_periods(spark, location)
    plain = duck_for(location).execute(history.ESTIMATE_PERIODS_SQL).fetchall()
    stamp = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    spark_rows = found.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    micros = lambda v: round((stamp(v) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6) if isinstance(v, dt.datetime) else v
    assert bag(spark_rows) == bag([tuple(map(micros, r)) for r in plain])


def test_a_value_that_returns_starts_a_new_period(spark):
    days = [LOADED + dt.timedelta(days=i) for i in range(6)]
    rows = [estimate(1, "W1", "A", "M", 4, v, at=d) for v, d in zip((1.0, 1.0, 2.0, 1.0, 1.0), days)] + [estimate(1, "W1", " A", "m", 4, 0.5, at=days[3])]
    periods = history.estimate_periods(spark.createDataFrame(rows, ESTIMATES))
    assert [(r.value, r.deliveries) for r in periods.orderBy("valid_from").collect()] == [(1.0, 2), (2.0, 1), (1.0, 3)]
    moments = [days[0] - dt.timedelta(days=1), days[1], days[2], days[5]]
    assert [r.value for r in history.values_at(periods, moments).orderBy("moment").collect()] == [1.0, 2.0, 1.0]


def test_balanced_totals_agree(spark, sf001):
    standard = planning.standard_estimates(read_estimates(spark, sf001)).where("ward_code IS NOT NULL AND age_group_to IS NOT NULL").toPandas()
    found = update.balanced_estimates(spark, sf001).toPandas()
    assert len(found) and found.balanced.notna().all()
    for gender, own in found.groupby("gender"):
        target = standard[(standard.source == "CDC Adjusted") & (standard.gender == gender)]
        target = target[target.ward_code.isin(own.ward_code) & target.age_group_to.isin(own.age_group_to)]
        for unit in ("ward_code", "age_group_to"):
            got, want = own.groupby(unit).balanced.sum(), target.groupby(unit).value.sum()
            assert got.index.equals(want.index) and np.allclose(got, want, rtol=1e-6)


def test_totals_that_no_factors_meet_are_reported(spark):
    rows = [("M", w, a, s, v) for w, a, s, v in [("W1", 4, "A", 0.0), ("W1", 9, "A", 0.0), ("W2", 4, "A", 3.0), ("W2", 9, "A", 1.0), ("W1", 4, "B", 5.0), ("W2", 9, "B", 2.0)]]
    rows += [("F", "W1", 4, "A", 2.0), ("F", "W1", 4, "B", 5.0), ("F", "W9", 4, "A", 2.0)]
    standard = spark.createDataFrame([("g", *r) for r in rows], "global_id string, gender string, ward_code string, age_group_to int, source string, value double")
    balanced, genders = balance.balanced_estimates(standard, "A", "B")
    assert {r.gender: r.met for r in genders.collect()} == {"M": False, "F": True}
    assert [(r.ward_code, r.balanced) for r in balanced.where("gender = 'F'").collect()] == [("W1", 5.0)]
    assert balanced.where("gender = 'M' AND balanced IS NOT NULL").isEmpty()
