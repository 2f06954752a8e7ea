"""Matches and campaign sites against plain searches over all pairs, on the small tables and a dense made-up town."""

from __future__ import annotations

import math
import random

import pytest

from popflow.operators import nearby
from popflow.plans import population, update
from popflow.schemas import SETTLEMENT_AREAS
from popflow.sources.tables import read_table


def test_names_meet_by_their_rare_parts(spark, monkeypatch):
    rng, met, within_reach = random.Random(5), [], nearby.within_reach
    monkeypatch.setattr(nearby, "within_reach", lambda *given: met.append(within_reach(*given)) or met[-1])
    words = ["".join(rng.choice("bdfgklmnrstz") + rng.choice("aeiou") for _ in range(5)) for _ in range(150)]
    areas = spark.createDataFrame([(f"{word}{end}", f"{word} {end}", None, None, None) for word in words for end in ("gari", "tudu")], SETTLEMENT_AREAS)
    located = areas.selectExpr("global_id", "8 + rand(1) / 100 AS lon", "9 + rand(2) / 100 AS lat")
    found = nearby.settlement_matches(areas, located, 5).collect()
    assert len(found) == 300 and all(r.global_id[:10] == r.match_id[:10] for r in found)
    assert sum(pairs.count() for pairs in met) < 300 * 300 / 2


def test_sites_of_a_dense_town_need_no_table_of_all_pairs(spark, monkeypatch):
    written, staged = [], nearby.staged
    monkeypatch.setattr(nearby, "staged", lambda rows, name: written.append(staged(rows, name)) or written[-1])
    table = spark.range(1000).selectExpr("'A' AS lga_code", "cast(id AS string) AS global_id", "8 + rand(1) / 50 AS lon", "9 + rand(2) / 50 AS lat", "id AS people")
    found, _ = nearby.campaign_sites(table, 5, 1)
    assert found.first().new_people == 999 * 500
    assert max(rows.count() for rows in written) <= 1000


def test_given_tables(spark, odd):
    areas = read_table(spark, odd, "settlement_areas")
    matches = population.settlement_matches(spark, odd)
    assert 0 < matches.count() <= areas.select("global_id").distinct().count()
    assert matches.where("likeness <= 0 OR likeness > 1 + 1e-9 OR distance_km > 5.000001 OR match_id = global_id").isEmpty()
    sites = update.campaign_sites(spark, odd).collect()
    assert sites and all(r.new_people > 0 and r.reached_people <= r.lga_people and r.site_rank <= 5 for r in sites)
