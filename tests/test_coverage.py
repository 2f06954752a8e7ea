"""Covered areas against point sampling, and densities against a plain search."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from popflow.operators import coverage
from popflow.plans import population
from popflow.sources.tables import read_table


def test_grid_holds_all_people(spark, odd):
    found = population.population_grid(spark, odd).toPandas()
    assert not found.duplicated(["source", "cell_x", "cell_y"]).any() and (found.people >= 0).all()
    standard = population.planning.standard_estimates(population.inputs.estimates(spark, odd))
    for source, own in found.groupby("source"):
        people = population.places.settlement_people(standard, source).toPandas().people.sum()
        assert own.people.sum() == pytest.approx(people)
        assert own.cell_x.isna().sum() == own.density.isna().sum() <= 1


def test_given_tables(spark, odd):
    found = population.unusual_settlements(spark, odd)
    assert 0 < found.count() <= read_table(spark, odd, "settlement_areas").select("global_id").distinct().count()
    assert found.where("density <= 0 OR ratio IS NULL").isEmpty()


def test_dense_places_meet_only_those_close_by(spark, monkeypatch):
    reaches, within_reach = [], coverage.within_reach
    monkeypatch.setattr(coverage, "within_reach", lambda places, km, **more: reaches.append(km) or within_reach(places, km, **more))
    places = spark.createDataFrame([(f"{i:03d}", 7 + i % 10 / 1000, 9 + i // 10 / 1000) for i in range(100)], "global_id string, lon double, lat double")
    assert coverage.nearest_others(places, 3).count() == 300 and max(reaches) < 1
