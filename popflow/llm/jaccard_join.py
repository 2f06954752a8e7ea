"""Join texts whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Two such sets differ in few elements.  If the hashed universe is cut into more
segments than that, some segment holds the same elements in both, so sets are
matched by the contents of their segments.  Sizes fall into bands, each with its
own number of segments; a set takes part in its own band and the one below.

What a segment may cost decides how it is used.  An empty one would match
everything and is skipped; the most common ones are skipped where a set has
enough others.  Where too many are empty, the set also offers each segment with one
element left out, which tolerates one difference more.  None of this loses a
pair: the segments left always outnumber the differences.  Candidates are
verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popflow.llm.text import mix, shingle_sets, text_blocks
from popflow.operators.components import components
from popflow.sources.staging import staged
from popflow.sources.tables import table_path

SHINGLE = 5
PERCENT = 80  # least similarity, in per cent
SKETCH = 48  # smallest shingles of a set that show whether it has any neighbour
BROADCAST_IDS = 1_000_000  # up to so many ids are sent to every executor
CELLS = 512  # shingles are counted in so many cells, for a quick look at a pair
FEW = 16  # sets with a common key that are compared row by row; more of them as matrices
CHUNK = 1024  # sets with a common key that meet those of another chunk in one task
AT_ONCE = 256  # of these, rows of a matrix

_BANDS = [1]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(_BANDS[-1] * 100 // PERCENT + 1)
_BANDS = np.array(_BANDS)


def band_of(size: int) -> int:
    """Band of a set: any two sets that can link lie in the same or neighbouring bands."""
    return int(np.searchsorted(_BANDS, size, side="right")) - 1


def differences(band: int) -> int:
    """Most elements in which a set of the band and a linked one, not smaller, differ."""
    largest = int(_BANDS[band + 1]) - 1
    return (largest + largest * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)


def segment_keys(values: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Keys under which a set is found in a band, and how many it could do without."""
    needed = differences(band) + 1
    segments = needed + needed * 2 // 5 + 1
    codes = mix(values + np.uint64(band))
    segment = (codes >> np.uint64(20)) % np.uint64(segments)
    order = np.argsort(segment, kind="stable")
    used, begin, sizes = np.unique(segment[order], return_index=True, return_counts=True)
    sums = np.add.reduceat(codes[order], begin)
    seeds = mix(used + np.uint64(band << 40))
    keys = mix(sums ^ seeds)
    spare = len(used) - needed
    if spare < 0:
        several = np.repeat(sizes > 1, sizes)
        without = (np.repeat(sums, sizes) - codes[order])[several]
        keys = np.concatenate([keys, mix(without ^ np.repeat(seeds, sizes)[several])])
        if len(used) + (sizes > 1).sum() < needed:  # nearly all elements fell together
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), used)
            keys = np.concatenate([keys, mix(mix(empty + np.uint64(band << 40)))])
    return np.unique(keys), spare


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, stop, data, offsets in text_blocks(batch.column("text")):
            sets = shingle_sets(data, offsets, SHINGLE)
            sums = [(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets]
            whole = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            sketches = [s[:SKETCH].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, stop - begin), pa.array([len(s) for s in sets]), pa.array(whole[:, 0]), pa.array(whole[:, 1]), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, stop, data, offsets in text_blocks(batch.column("text")):
            sets = shingle_sets(data, offsets, SHINGLE)
            counts = [np.minimum(np.bincount((x >> np.uint64(32)).astype(np.int64) % CELLS, minlength=CELLS), 255).astype(np.uint8).tobytes() for x in sets]
            columns = [pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())), pa.array([len(x) for x in sets]), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, stop - begin), *columns], ["doc_id", "shingles", "size", "counts"])


def _values(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column as numpy arrays."""
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy()
    return (flat[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids in range(0, len(batch), 256):
            part = batch.slice(ids, 256)
            rows = []
            for doc, values in zip(part.column("doc_id").to_pylist(), _values(part.column("shingles"))):
                band = band_of(len(values))
                for b in {band, max(band - 1, 0)}:
                    rows.append((doc, b, *segment_keys(values.view(np.uint64), b)))
            sizes = [len(r[2]) for r in rows]
            columns = [np.concatenate([r[2] for r in rows]).view(np.int64), *(np.repeat([r[i] for r in rows], sizes) for i in (0, 1, 3))] if rows else [np.zeros(0, dtype=np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "doc_id", "band", "spare"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(_values(batch.column("x")), _values(batch.column("y"))):
            both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= PERCENT * max(len(x), len(y)) else 0
            linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(linked, pa.bool_())) for c in ("a", "b")], ["a", "b"])


def _cells(column: pa.Array) -> np.ndarray:
    """Cell counts of sets as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, CELLS)


def _surplus(size: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many elements of each set its cell counts leave out, as they end at 255.

    Two sets have at most the lesser surplus in common besides what their cells show.
    """
    return size - cells.sum(axis=1, dtype=np.int64)


def _may_link(common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets whose sizes add up to ``sizes`` are similar, with at most ``common`` elements in both."""
    return 100 * common >= PERCENT * (sizes - common)


def _pairs_of_few(group, component, size, cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likely pairs of rows, and how much they have in common, from small groups that lie together."""
    found, surplus = [], _surplus(size, cells)
    for step in range(1, FEW):
        x = np.flatnonzero((group[:-step] == group[step:]) & (component[:-step] != component[step:]))
        if len(x):
            common = np.minimum(cells[x], cells[x + step]).sum(axis=1, dtype=np.int64) + np.minimum(surplus[x], surplus[x + step])
            x, common = (v[_may_link(common, size[x] + size[x + step])] for v in (x, common))
            found.append((x, x + step, common))
    return tuple(np.concatenate(v) for v in zip(*found)) if found else (group[:0],) * 3


def _pairs_of_many(component, size, cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same within one large group."""
    names, counts = np.unique(component, return_counts=True)
    outside = np.flatnonzero(component != names[counts.argmax()])  # each pair has a member outside the largest component
    found, surplus = [(outside[:0],) * 3], _surplus(size, cells)
    for begin in range(0, len(outside), AT_ONCE):
        x = outside[begin : begin + AT_ONCE]
        common = np.zeros((len(x), len(size)), dtype=np.float32)
        for least in range(1, int(cells[x].max()) + 1):
            common += (cells[x] >= least).astype(np.float32) @ (cells >= least).astype(np.float32).T
        common = common + np.minimum(surplus[x][:, None], surplus)
        a, b = np.nonzero(_may_link(common, size[x][:, None] + size) & (component[x][:, None] != component))
        found.append((x[a], b, common[a, b].astype(np.int64)))
    return tuple(np.concatenate(v) for v in zip(*found))


def _likely_pairs(nearest: bool):
    def pairs_of(rows: pa.Table) -> pa.RecordBatch:
        group, doc, component, size = (rows.column(c).to_numpy() for c in ("group", "doc_id", "component", "size"))
        cells = _cells(rows.column("counts"))
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        ends = np.append(begins[1:], len(group))
        large = ends - begins > FEW
        few = np.flatnonzero(np.repeat(~large, ends - begins))
        found = [tuple(few[v] if i < 2 else v for i, v in enumerate(_pairs_of_few(group[few], component[few], size[few], cells[few])))]
        for a, b in zip(begins[large], ends[large]):
            x, y, common = _pairs_of_many(component[a:b], size[a:b], cells[a:b])
            found.append((x + a, y + a, common))
        x, y, common = (np.concatenate(v) for v in zip(*found))
        if nearest:  # of each set with each other component
            order = np.lexsort((-common, component[y], x))
            x, y = x[order], y[order]
            first = np.concatenate([[True], (x[1:] != x[:-1]) | (component[y[1:]] != component[y[:-1]])])[: len(x)]
            x, y = x[first], y[first]
        pairs = np.unique(np.sort(np.stack([doc[x], doc[y]]), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            last = int(np.flatnonzero(np.append(True, group[1:] != group[:-1]))[-1])
            if last:  # the last group may go on in the next batch
                yield pairs_of(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif waiting and waiting[-1].column("group")[-1].as_py() != group[0]:
                yield pairs_of(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield pairs_of(pa.Table.from_batches(waiting))

    return likely_pairs


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose sets are similar enough."""
    first, second = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long")


def _with_neighbours(reps: DataFrame) -> DataFrame:
    """Ids of the sets that may have a neighbour.

    Of the 48 smallest shingles of a set, those of a similar one include four in
    five on average; a set that finds fewer than a quarter of its own elsewhere
    has no neighbour, but for a chance below one in 10**14.  Sets of up to 48
    shingles are compared in full, without such a chance.
    """
    elements = reps.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("element"))
    shared = elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 1").select("element")
    return elements.join(shared, "element").groupBy("doc_id", "size").agg(F.count("*").alias("n")).where("4 * n >= size").select("doc_id")


def _not_too_lonely(sets: DataFrame) -> DataFrame:
    """The sets of which no more than a fifth of the shingles occur in no other set.

    The others can't be similar to any.
    """
    elements = sets.select("doc_id", F.explode("shingles").alias("element"))
    single = elements.groupBy("element").agg(F.count("*").alias("n"), F.max("doc_id").alias("doc_id")).where("n = 1")
    lonely = single.groupBy("doc_id").agg(F.count("*").alias("lonely")).join(sets.select("doc_id", "size"), "doc_id")
    return sets.join(lonely.where(100 * F.col("lonely") > (100 - PERCENT) * F.col("size")), "doc_id", "left_anti")


def _candidates(sets: DataFrame) -> DataFrame:
    """Rows ``key, doc_id``: sets with a key in common may be similar, others are not.

    Similar sets have more than ``spare`` keys in common, so each can leave out
    its ``spare`` most frequent ones: the rarest that both have stays in both.
    """
    rows = staged(sets.mapInArrow(_keys, "key long, doc_id long, band long, spare long"), "keys")
    times = rows.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    place = F.row_number().over(Window.partitionBy("doc_id", "band").orderBy(F.desc("times"), "key"))
    rare = rows.join(times, "key").withColumn("place", place).where("place > spare").select("key", "doc_id")
    # Some keys have lost all sets but one.
    return staged(rare.join(rare.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key"), "candidates")


def _open_pairs(rows: DataFrame, groups: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of sets from different components that have a key in common and may be similar.

    Two sets share at most as many elements as the counts of their cells and
    what these leave out of very large sets do.
    Sets with a common key are compared by these counts inside a task, so only
    likely pairs become rows.  Those of a very common key are cut into chunks,
    and each two chunks meet in a task of their own.  With ``nearest``, a set is
    paired with the likeliest of each other component only.
    """
    placed = rows.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    mixed = keys.where("low < high").select("key", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    chunk, other = F.pmod(F.hash("doc_id"), F.col("chunks")), F.col("other")
    meeting = placed.join(mixed, "key").select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    meeting = meeting.select(F.xxhash64("key", F.least(chunk, other), F.greatest(chunk, other)).alias("group"), "doc_id", "component")
    counted = meeting.join(sets.select("doc_id", "size", "counts"), "doc_id")
    return counted.repartition("group").sortWithinPartitions("group").mapInArrow(_likely_pairs(nearest), "a long, b long").distinct()


def link_components(sets: DataFrame) -> DataFrame:
    """``node, component`` of the sets that are similar to another.

    First each set is held against the least set it shares a key with, which joins
    most groups of copies.  After that only pairs from different components
    matter: the nearest ones first, then all that are left.
    """
    rows = _candidates(sets)
    least = rows.groupBy("key").agg(F.min("doc_id").alias("b"))
    pairs = rows.join(least, "key").where("doc_id != b").groupBy(F.col("doc_id").alias("a")).agg(F.min("b").alias("b"))
    groups = staged(components(verified(pairs, sets)), "components")
    for nearest in (True, False):
        links = verified(_open_pairs(rows, groups, sets, nearest), sets)
        groups = staged(components(links.union(groups.toDF("a", "b"))), "components")
    return groups


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least id that a document reaches over links.  Null
    texts and texts without words link with nothing, equal sets always link.
    """
    spark = docs.sparkSession
    profiles = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_profiles, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"), "profiles")
    equal = ["n_shingles", "set_a", "set_b"]
    reps = profiles.where("n_shingles > 0").groupBy(equal).agg(F.min("doc_id").alias("rep"))
    members = staged(profiles.select("doc_id", *equal).join(reps, equal, "left").select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "members")
    alone = members.where("doc_id = rep AND n_shingles > 0").select("doc_id").distinct()
    near = staged(_with_neighbours(profiles.join(alone, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "near")
    wanted = F.broadcast(near) if near.count() <= BROADCAST_IDS else near
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    sets = staged(texts.mapInArrow(_sets, "doc_id long, shingles array<long>, size long, counts binary"), "sets")
    found = link_components(staged(_not_too_lonely(sets), "sharing-sets"))
    return members.join(found, F.col("rep") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(table_path(location, "documents")))
