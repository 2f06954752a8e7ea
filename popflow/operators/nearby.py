"""Settlements beside others: probable double registrations, and sites that reach the most people.

Both look at settlements within a few kilometres only.  Where very many lie
within that distance, names meet by their rare parts, and people are counted by
map cell, so that not every pair of neighbours is compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popflow.operators.places import EARTH_KM
from popflow.sources.staging import staged

FRAGMENT = 3  # letters of a fragment of a name
LIKENESSES = (0.8, 0.6, 0.4, 0.2, 0.0)  # names at least so much alike are looked for one after another
PAIRS_PER_MEMBER = 64  # pairs of settlements, for each settlement, that are compared one by one


def _point(lon: Column, lat: Column) -> Column:
    """A place as a point in space, in kilometres."""
    lon, lat = F.radians(lon), F.radians(lat)
    parts = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[(v * EARTH_KM).alias(c) for c, v in parts.items()])


def _chord(distance_km: float) -> float:
    """Straight distance in space of places so far apart."""
    return 2 * EARTH_KM * math.sin(min(distance_km / (2 * EARTH_KM), math.pi / 2))


def within_reach(places: DataFrame, distance_km: float, same: tuple[str, ...] = (), others: DataFrame | None = None) -> DataFrame:
    """``a, b, distance_km``: rows of ``places`` at most ``distance_km`` apart, each way and with themselves.

    With ``others`` (of the same columns) ``a`` comes from these instead.

    ``places`` needs ``lon, lat``, neither null; ``a`` and ``b`` hold its other
    columns.  With ``same`` only rows equal in these columns meet.  Points are
    sorted into cubes twice as wide as the reach, so each meets those of the few
    cubes that it reaches.
    """
    reach = _chord(distance_km)
    side = 2 * reach

    def in_space(rows: DataFrame, name: str, point: str) -> DataFrame:
        own = F.struct(*[c for c in places.columns if c not in ("lon", "lat")])
        return rows.select(*same, own.alias(name), _point(F.col("lon"), F.col("lat")).alias(point))

    left, right = in_space(places if others is None else others, "a", "p"), in_space(places, "b", "q")
    for c in "xyz":
        ends = [F.floor((F.col(f"p.{c}") + d * reach * (1 + 1e-9)) / side) for d in (-1, 1)]
        left = left.withColumn(f"cube_{c}", F.explode(F.sequence(*ends)))
        right = right.withColumn(f"cube_{c}", F.floor(F.col(f"q.{c}") / side))
    # Cubes that the earth's surface doesn't cross hold no places.
    near, far = (sum(F.pow(F.greatest(F.abs(F.col(f"cube_{c}") + 0.5) + d, F.lit(0.0)), F.lit(2)) for c in "xyz") for d in (-0.5, 0.5))
    left = left.where((near * side**2 <= (EARTH_KM + 1e-3) ** 2) & (far * side**2 >= (EARTH_KM - 1e-3) ** 2))
    chord = F.sqrt(sum((F.col(f"p.{c}") - F.col(f"q.{c}")) * (F.col(f"p.{c}") - F.col(f"q.{c}")) for c in "xyz"))
    near = left.join(right, [*same, *(f"cube_{c}" for c in "xyz")]).withColumn("chord", chord).where(F.col("chord") <= reach)
    return near.select("a", "b", (2 * EARTH_KM * F.asin(F.col("chord") / (2 * EARTH_KM))).alias("distance_km"))


def _fragments(name: Column) -> Column:
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(padded) - (FRAGMENT - 1)), lambda i: F.substring(padded, i, F.lit(FRAGMENT))))


def _rare_fragments(named: DataFrame, likeness: float) -> DataFrame:
    """A row for each ``fragment`` by which a name meets all those alike by ``likeness`` or more.

    ``rest`` is the weight of the fragment and of all that come after it, from
    the heaviest to the lightest.  Of the fragments that two names share, the
    first has the weight of all of them after it in both names, so it is among
    those whose ``rest`` is at least that part of the name's weight.
    """
    heaviest = F.reverse(F.array_sort(F.filter(F.arrays_zip("weights", "fragments"), lambda f: f["weights"] > 0)))
    rest = lambda f, i: F.aggregate(F.slice(F.col("heaviest"), i + 1, F.size("heaviest")), F.lit(0.0), lambda total, g: total + g["weights"])
    ranked = F.transform("heaviest", lambda f, i: F.struct(f["fragments"].alias("fragment"), rest(f, i).alias("rest")))
    rows = named.withColumn("heaviest", heaviest).select(*named.columns, F.explode(ranked).alias("f"))
    return rows.select(*named.columns, "f.*").where(F.col("rest") >= (likeness - 1e-9) * F.col("weight"))


def settlement_matches(areas: DataFrame, places: DataFrame, distance_km: float) -> DataFrame:
    """For each settlement the one within ``distance_km`` whose name is most like its own.

    Names count in lower case with single blanks.  Their likeness is the weight
    of the three-letter fragments in both by that of those in either; a fragment
    weighs more the fewer settlements have it.  Of a settlement with several
    names the one most alike counts.  Equally alike ones go by distance, then id.
    Settlements without a like neighbour have no row.

    Names much alike are looked for first, by their rarest fragments; only
    settlements without such a neighbour go on to less likeness.
    """
    name = F.btrim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    names = staged(areas.select("global_id", name.alias("name")).where("name != ''").distinct(), "names")
    parts = names.select("global_id", "name", F.explode(_fragments(F.col("name"))).alias("fragment"))
    total = names.agg(F.count_distinct("global_id").alias("total"))
    having = parts.groupBy("fragment").agg(F.count_distinct("global_id").alias("n"))
    weights = having.join(F.broadcast(total)).select("fragment", F.log(F.col("total") / F.col("n")).alias("weight"))
    weighed = parts.join(weights, "fragment").groupBy("global_id", "name").agg(F.sort_array(F.collect_list(F.struct("fragment", "weight"))).alias("fragments"))
    placed = places.where("lon IS NOT NULL").select("global_id", "lon", "lat")
    whole = F.aggregate("fragments.weight", F.lit(0.0), lambda total, w: total + w)
    columns = ["global_id", "lon", "lat", F.col("fragments.fragment").alias("fragments"), F.col("fragments.weight").alias("weights"), whole.alias("weight")]
    named = staged(placed.join(weighed, "global_id").select(columns), "named-places")

    weight = lambda f: F.get("a.weights", (F.array_position("a.fragments", f) - 1).cast("int"))
    shared = F.aggregate(F.array_intersect("a.fragments", "b.fragments"), F.lit(0.0), lambda total, f: total + weight(f))
    both = F.col("a.weight") + F.col("b.weight")
    left, found = named, None
    for least in LIKENESSES:
        pairs = within_reach(_rare_fragments(named, least), distance_km, ("fragment",), _rare_fragments(left, least)).where("a.global_id != b.global_id")
        pairs = pairs.where(F.least("a.rest", "b.rest") * (1 + least) >= (least - 1e-9) * both)
        alike = pairs.select(F.col("a.global_id").alias("global_id"), F.col("b.global_id").alias("match_id"), "distance_km", shared.alias("shared"), both.alias("both"))
        alike = alike.where("shared > 0").withColumn("likeness", F.col("shared") / (F.col("both") - F.col("shared")))
        best = alike.groupBy("global_id").agg(F.min(F.struct((-F.round("likeness", 9)).alias("unlike"), "distance_km", "match_id", "likeness")).alias("best"))
        # Less alike ones may have met by chance, while others as much alike did not.
        best = staged(best.where(F.col("best.likeness") >= (least + 1e-8 if least else 0)), "matches")
        found = best if found is None else found.union(best)
        left = staged(left.join(best, "global_id", "left_anti"), "unmatched")
    return found.select("global_id", "best.match_id", "best.likeness", "best.distance_km")


def lga_members(places: DataFrame, wards: DataFrame, people: DataFrame) -> DataFrame:
    """``lga_code, global_id, lon, lat, people``: settlements with a place, in each LGA of their wards."""
    lgas = wards.where("lga_code IS NOT NULL").select(F.col("code").alias("ward_code"), "lga_code").distinct()
    placed = places.where("lon IS NOT NULL").select("global_id", "lon", "lat", F.explode("master_wards").alias("ward_code"))
    members = placed.join(lgas, "ward_code").select("lga_code", "global_id", "lon", "lat").distinct()
    return members.join(people, "global_id", "left").select("lga_code", "global_id", "lon", "lat", F.coalesce("people", F.lit(0)).alias("people"))


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(c) / side).alias(c) for c in "xyz"])


def _boxes(points: DataFrame, name: str, side: float) -> DataFrame:
    """Cubes that hold ``points`` of an LGA: their number and people, and the ends of the box around them.

    ``name`` is the column of the cube, ``name_in`` that of the one twice as wide around it.
    """
    ends = [f(c).alias(f"{end}_{c}") for c in "xyz" for end, f in (("low", F.min), ("high", F.max))]
    box = points.groupBy("lga_code", _cube(2 * side).alias(f"{name}_in"), _cube(side).alias(name)).agg(*ends, F.count("*").alias("n"), F.sum("people").alias("people"))
    return box.select("lga_code", f"{name}_in", name, F.struct(*box.columns[3:]).alias(f"{name}_box"))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum(part * part for part in parts))


def _best_sites(spots: DataFrame, people: DataFrame, reach: float, comparable: int) -> DataFrame:
    """The spot of each LGA with the most people within ``reach``: ``lga_code, new_people, site, x, y, z``.

    Both tables hold points in space, each once for an LGA.  People are counted by cube
    where a cube lies within reach as a whole or not at all.  Only cubes that may hold the
    best spot are halved, with those on the edge of their reach, until at most
    ``comparable`` pairs of points are left to compare.
    """
    side, edge, kept = 8 * reach, None, None
    while True:
        sites, homes = _boxes(spots, "a", side), _boxes(people, "b", side)
        if edge is None:
            beside = sites
            for c in "xyz":
                beside = beside.withColumn(f"b_{c}", F.explode(F.sequence(F.col(f"a.{c}") - 1, F.col(f"a.{c}") + 1)))
            pairs = beside.withColumn("b", F.struct(*[F.col(f"b_{c}").alias(c) for c in "xyz"])).join(homes, ["lga_code", "b"])
        else:
            pairs = edge.join(sites, ["lga_code", "a_in"]).join(homes, ["lga_code", "b_in"])
        ends = {c: (F.col(f"b_box.low_{c}") - F.col(f"a_box.high_{c}"), F.col(f"a_box.low_{c}") - F.col(f"b_box.high_{c}")) for c in "xyz"}
        nearest, farthest = _length([F.greatest(*e, F.lit(0.0)) for e in ends.values()]), _length([F.least(*e) for e in ends.values()])
        work = (F.col("a_box.n") * F.col("b_box.n")).alias("work")
        pairs = staged(pairs.where(nearest <= reach).select("lga_code", "a", "b", F.col("b_box.people").alias("people"), work, (farthest <= reach).alias("whole")), "cubes")

        sums = pairs.select("lga_code", "a", F.when(F.col("whole"), F.col("people")).otherwise(0).alias("sure"), F.col("people").alias("most"))
        if kept is not None:
            sums = sums.union(kept.join(sites, ["lga_code", "a_in"]).select("lga_code", "a", "sure", F.col("sure").alias("most")))
        sums = sums.groupBy("lga_code", "a").agg(F.sum("sure").alias("sure"), F.sum("most").alias("most"))
        least = sums.groupBy("lga_code").agg(F.max("sure").alias("least"))
        kept = staged(sums.join(least, "lga_code").where("most >= least").select("lga_code", F.col("a").alias("a_in"), "sure"), "cubes")
        edge = pairs.where("NOT whole").select("lga_code", F.col("a").alias("a_in"), F.col("b").alias("b_in"), "work").join(kept, ["lga_code", "a_in"], "left_semi")
        if (edge.agg(F.sum("work")).first()[0] or 0) <= comparable:
            break
        edge, side = edge.drop("work"), side / 2

    sites = spots.select("lga_code", "site", F.struct(*"xyz").alias("p"), _cube(side).alias("a_in")).join(kept, ["lga_code", "a_in"])
    homes = people.select("lga_code", "people", F.struct(*"xyz").alias("q"), _cube(side).alias("b_in"))
    near = edge.join(sites, ["lga_code", "a_in"]).join(homes, ["lga_code", "b_in"]).where(_length([F.col(f"p.{c}") - F.col(f"q.{c}") for c in "xyz"]) <= reach)
    counts = near.select("lga_code", "site", "p", "people").union(sites.select("lga_code", "site", "p", "sure"))
    gains = counts.groupBy("lga_code", "site", "p").agg(F.sum("people").alias("new_people")).where("new_people > 0")
    best = gains.groupBy("lga_code").agg(F.min(F.struct((-F.col("new_people")).alias("fewer"), "site", "p")).alias("best"))
    return best.select("lga_code", (-F.col("best.fewer")).alias("new_people"), "best.site", "best.p.*")


def campaign_sites(members: DataFrame, distance_km: float, sites: int) -> tuple[DataFrame, DataFrame]:
    """Up to ``sites`` settlements of each LGA that reach the most people, chosen one after another.

    ``members`` comes from :func:`lga_members`.  Every LGA takes its next site in
    the same round: the settlement with the most people within ``distance_km``
    that no earlier site reaches, the least id on ties.  An LGA stops when
    nobody new can be reached.  Returns the sites, and for every member the site
    that reaches it first (null if none does).
    """
    reach = _chord(distance_km)
    points = members.select("lga_code", "global_id", "people", _point(F.col("lon"), F.col("lat")).alias("point"))
    members = staged(points.select("lga_code", "global_id", "people", "point.*", F.lit(None).cast("string").alias("site")), "members")
    spots = staged(members.groupBy("lga_code", *"xyz").agg(F.min("global_id").alias("site"), F.sum("people").alias("people")), "spots")
    everyone, comparable, all_sites = members.groupBy("lga_code").agg(F.sum("people").alias("lga_people")), PAIRS_PER_MEMBER * members.count(), None
    for rank in range(1, sites + 1):
        unreached = staged(members.where("site IS NULL AND people > 0").groupBy("lga_code", *"xyz").agg(F.sum("people").alias("people")), "unreached")
        chosen = staged(_best_sites(spots, unreached, reach, comparable).withColumn("site_rank", F.lit(rank)), "sites")
        new = chosen.select("lga_code", F.col("site").alias("new"), F.struct(*"xyz").alias("p"))
        is_near = _length([F.col(f"p.{c}") - F.col(c) for c in "xyz"]) <= reach
        members = staged(members.join(new, "lga_code", "left").withColumn("site", F.coalesce("site", F.when(is_near, F.col("new")))).drop("new", "p"), "members")
        all_sites = chosen if all_sites is None else all_sites.union(chosen)
    so_far = F.sum("new_people").over(Window.partitionBy("lga_code").orderBy("site_rank"))
    table = all_sites.withColumn("reached_people", so_far).join(everyone, "lga_code")
    return table.select("lga_code", "site_rank", F.col("site").alias("global_id"), "new_people", "reached_people", "lga_people"), members.select("lga_code", "global_id", "site")
