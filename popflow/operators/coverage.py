"""What settlements cover on the map: people per cell, and densities that stand out.

A settlement covers every point inside any of its outlines.  Shapes are cut into
flat strips between the heights of their corners; within a strip all edges are
straight and don't cross, so the covered parts are trapezoids with exact areas.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popflow.functions.outlines import polygons
from popflow.operators.nearby import within_reach
from popflow.operators.places import EARTH_KM
from popflow.sources.staging import staged

CELLS_PER_DEGREE = 120  # about one a kilometre
LEAST_COVERED = 1e-8  # square degrees; smaller settlements cover nothing
FARTHEST_KM = EARTH_KM * math.pi
BLOCK_BYTES = 1 << 16  # outlines are cut into strips together up to about this size


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index as often as its count says, and the numbers from 0 within each."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _edges(settlements: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Edges of all outlines that aren't level, upwards: x and y of both ends in cells, and the numbers of outline and settlement."""
    rings, owners, number = [], [], 0
    for settlement, outlines in enumerate(settlements):
        for outline in outlines:
            own = [ring for polygon in polygons(outline) for ring in polygon]
            rings += own
            owners += [(number, settlement)] * len(own)
            number += 1
    if not rings:
        return np.zeros((0, 6))
    ring = np.repeat(np.arange(len(rings)), [len(r) for r in rings])
    points = np.concatenate(rings) * CELLS_PER_DEGREE
    edges = np.hstack([points[:-1], points[1:], np.array(owners)[ring[1:]]])
    edges = edges[(ring[:-1] == ring[1:]) & (edges[:, 1] != edges[:, 3])]
    falls = edges[:, 1] > edges[:, 3]
    edges[falls, :4] = edges[falls][:, [2, 3, 0, 1]]
    return edges


def _levels(settlement: np.ndarray, height: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each settlement's distinct heights, upwards, and where among them the given ones are."""
    order = np.lexsort((height, settlement))
    settlement, height = settlement[order], height[order]
    new = np.concatenate([[True], (settlement[1:] != settlement[:-1]) | (height[1:] != height[:-1])])
    place = np.empty(len(order), dtype=int)
    place[order] = np.cumsum(new) - 1
    return settlement[new], height[new], place


def _strips(edges: np.ndarray, heights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edges by strip from west to east: strip, outline, and x at its lower and upper end."""
    edge, above = _each(high - low)
    strip = low[edge] + above
    x1, y1, x2, y2, outline, _ = edges.T
    x, y, slope = x1[edge], y1[edge], ((x2 - x1) / (y2 - y1))[edge]
    lower, upper = (x + (heights[strip + k] - y) * slope for k in (0, 1))
    order = np.lexsort((lower + upper, strip))
    return strip[order], outline[edge[order]], lower[order], upper[order]


def _is_covered(strip: np.ndarray, outline: np.ndarray) -> np.ndarray:
    """Whether the places just east of each edge are inside any outline, for edges by strip from west to east."""
    order = np.lexsort((outline, strip))
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(strip[order]) != 0) | (np.diff(outline[order]) != 0)]))
    _, nth = _each(np.diff(begins, append=len(order)))
    enters = np.empty(len(order), dtype=int)
    enters[order] = np.where(nth % 2 == 0, 1, -1)
    entered = np.concatenate([[0], np.cumsum(enters)])
    return entered[1:] > entered[np.searchsorted(strip, strip)]


def _left_of(x: np.ndarray, lower: np.ndarray, upper: np.ndarray, height: np.ndarray) -> np.ndarray:
    """Area between a line from ``lower`` to ``upper`` and the vertical at ``x``, where the line is west of it."""
    most, least = np.maximum(x - lower, x - upper), np.minimum(x - lower, x - upper)
    part = np.divide(most * most, most - least, out=np.zeros_like(most), where=(most > 0) & (least < 0))
    return height * np.where(least >= 0, most + least, part) / 2


def _trapezoids(edges: np.ndarray, of: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Covered parts of strips: settlement, bottom, top, then x at both for the west and for the east side.

    Strips end at the given heights of each settlement, at corners and where edges cross.
    """
    found = []
    while len(edges):
        owner = edges[:, 5].astype(int)
        of, heights, place = _levels(np.concatenate([owner, owner, of]), np.concatenate([edges[:, 1], edges[:, 3], heights]))
        strip, outline, lower, upper = _strips(edges, heights, *np.split(place[: 2 * len(edges)], 2))
        beside = strip[1:] == strip[:-1]
        # Neighbours in the middle of a strip that are the other way round at one end cross inside it.
        gaps = lower[1:] - lower[:-1], upper[1:] - upper[:-1]
        crossing = beside & (np.minimum(*gaps) < -1e-12) & (np.maximum(*gaps) > 1e-12)
        share, crossed = gaps[0][crossing] / (gaps[0][crossing] - gaps[1][crossing]), strip[1:][crossing]
        at = heights[crossed] + share * np.diff(heights)[crossed]
        more_of, more, _ = _levels(np.concatenate([of, of[crossed]]), np.concatenate([heights, at]))
        close = more_of[1:][(np.diff(more_of) == 0) & (np.diff(more) < 1e-13)]
        count = lambda numbers: np.bincount(numbers, minlength=of[-1] + 1)
        again = (count(more_of) > count(of)) & (count(close) == 0)  # settlements to cut at more heights
        left = np.flatnonzero(_is_covered(strip, outline)[:-1] & beside & ~again[of[strip[:-1]]])
        at = strip[left]
        found.append([of[at], heights[at], heights[at + 1], lower[left], upper[left], lower[left + 1], upper[left + 1]])
        edges, of, heights = edges[again[owner]], more_of[again[more_of]], more[again[more_of]]
    return np.concatenate(found, axis=1)


def covered_cells(*settlements: Iterable[bytes]) -> pd.DataFrame:
    """``settlement, cell_x, cell_y, covered``: square degrees inside any outline of a settlement, by map cell.

    Each argument has the outlines of one settlement, which ``settlement`` numbers
    from 0.  A point is inside an outline if a line from it outwards crosses the
    outline's rings an odd number of times.
    """
    edges = _edges(settlements)
    if not len(edges):
        return pd.DataFrame({"settlement": [], "cell_x": [], "cell_y": [], "covered": []})
    owner = edges[:, 5].astype(int)
    corner, top = np.full((len(settlements), 2), np.inf), np.zeros(len(settlements))
    np.minimum.at(corner, owner, np.floor(np.minimum(edges[:, :2], edges[:, 2:4])))
    edges[:, :4] -= np.tile(corner[owner], 2)
    np.maximum.at(top, owner, np.ceil(edges[:, 3]))
    of, row = _each(np.maximum(top - 1, 0).astype(int))
    settlement, bottom, top, *sides = _trapezoids(edges, of, row + 1)
    west, east = np.floor(np.minimum(*sides[:2])), np.floor(np.maximum(*sides[2:]))
    part, step = _each((east - west).astype(int) + 1)
    column, height, sides = west[part] + step, (top - bottom)[part], [x[part] for x in sides]
    up_to = lambda x: _left_of(x, *sides[:2], height) - _left_of(x, *sides[2:], height)
    settlement, row = settlement[part].astype(int), np.floor((bottom + top) / 2)[part]
    covered = (up_to(column + 1) - up_to(column)) / CELLS_PER_DEGREE**2
    table = pd.DataFrame({"settlement": settlement, "cell_x": column + corner[settlement, 0], "cell_y": row + corner[settlement, 1], "covered": covered})
    return table[table.covered > 0].groupby(["settlement", "cell_x", "cell_y"], as_index=False).sum()


def _cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = np.cumsum([sum(map(len, outlines)) for outlines in batch["outlines"]])
        for _, block in batch.groupby(size // BLOCK_BYTES):
            cells = covered_cells(*block["outlines"]).astype({"settlement": int, "cell_x": int, "cell_y": int})
            owner = cells.pop("settlement")
            yield cells.assign(global_id=block["global_id"].to_numpy()[owner])


def settlement_cells(areas: DataFrame) -> DataFrame:
    """``global_id, cell_x, cell_y, covered, whole``: what each settlement covers of each cell, and in all.

    Settlements that cover next to nothing are left out.  Repeated register rows
    change nothing.
    """
    outlines = areas.where("geom IS NOT NULL").groupBy("global_id").agg(F.collect_set("geom").alias("outlines"))
    cells = outlines.mapInPandas(_cover, "cell_x int, cell_y int, covered double, global_id string")
    whole = F.sum("covered").over(Window.partitionBy("global_id"))
    return cells.withColumn("whole", whole).where(F.col("whole") >= LEAST_COVERED)


def population_grid(cells: DataFrame, people: DataFrame) -> DataFrame:
    """People and their density by ``source`` and map cell, from ``source, global_id, people``.

    A settlement's people are shared among its cells by the area covered in each.
    Those of settlements without any (see :func:`settlement_cells`) make a row
    without a cell, so that each source's rows add up to all its people.
    """
    shared = people.join(cells, "global_id", "left")
    share = F.col("people") * F.coalesce(F.col("covered") / F.col("whole"), F.lit(1.0))
    grid = shared.groupBy("source", "cell_x", "cell_y").agg(F.sum(share).alias("people"))
    edge = lambda row: F.sin(F.radians(row / CELLS_PER_DEGREE))
    km2 = EARTH_KM**2 * math.radians(1 / CELLS_PER_DEGREE) * (edge(F.col("cell_y") + 1) - edge(F.col("cell_y")))
    return grid.withColumn("density", F.col("people") / km2)


def nearest_others(places: DataFrame, wanted: int, first_km: float = 0.5) -> DataFrame:
    """``global_id, other, rank``: the ``wanted`` nearest other rows of ``places`` (``global_id, lon, lat, ...``), nearest first.

    ``other`` holds the neighbour's columns but for its place.  The search begins
    close by and goes on twice as far for those places only that have too few
    neighbours yet, so dense and sparse regions cost about the same.  Equal
    distances go by id.
    """
    left, reach, found = places, first_km, None
    wanted = min(wanted, places.count() - 1)
    while wanted > 0:
        near = within_reach(places, reach, others=left).where("a.global_id != b.global_id")
        order = Window.partitionBy("global_id").orderBy("distance_km", "other.global_id")
        ranked = near.select(F.col("a.global_id").alias("global_id"), F.col("b").alias("other"), "distance_km").withColumn("rank", F.row_number().over(order))
        ranked = staged(ranked.where(F.col("rank") <= wanted), "nearest")
        done = ranked.where(F.col("rank") == wanted).select("global_id")
        complete = ranked.join(done, "global_id", "left_semi").select("global_id", "other", "rank")
        found = complete if found is None else found.union(complete)
        left = staged(left.join(done, "global_id", "left_anti"), "too-few-near")
        if reach >= FARTHEST_KM or left.isEmpty():
            break
        reach = min(reach * 2, FARTHEST_KM)
    nothing = places.select("global_id", F.struct(*[c for c in places.columns if c not in ("lon", "lat")]).alias("other"), F.lit(1).alias("rank")).limit(0)
    return nothing if found is None else found


def unusual_settlements(cells: DataFrame, places: DataFrame, people: DataFrame, neighbours: int, factor: float) -> DataFrame:
    """Each settlement's people per square kilometre beside the median of its nearest ones.

    ``unusual`` marks those that are denser or emptier than that by ``factor``.
    Settlements without people, place or covered area are left out.
    """
    whole = cells.groupBy("global_id").agg(F.max("whole").alias("whole"))
    km2 = F.col("whole") * math.radians(EARTH_KM) ** 2 * F.cos(F.radians("lat"))
    dense = places.join(whole, "global_id").join(people.where("people > 0"), "global_id")
    dense = staged(dense.select("global_id", "lon", "lat", (F.col("people") / km2).alias("density")), "densities")
    nearby = nearest_others(dense, neighbours).groupBy("global_id").agg(F.percentile("other.density", 0.5).alias("nearby_density"))
    ratio = F.col("density") / F.col("nearby_density")
    unusual = F.coalesce((ratio >= factor) | (ratio <= 1 / factor), F.lit(False))
    return dense.join(nearby, "global_id", "left").select("global_id", "density", "nearby_density", ratio.alias("ratio"), unusual.alias("unusual"))
