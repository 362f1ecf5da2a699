"""Near-duplicate vectors through flat neighbour graphs on overlapping shards.

The vectors of one label and length are dealt to shards around pivots. A vector goes to the shard
of its nearest pivot, its home, and to every other one whose home vectors may lie within range,
so that all its links can be found at home. In a shard, graphs are built on small overlapping
clusters: a vector keeps near neighbours in different directions (robust pruning), and its
lists from all clusters are united. A greedy search from the medoid and from the vector's own
place finds where its neighbours lie, and expands from neighbour to neighbour for as long as
they are within range. An audit compares a part of the vectors with an exact search; where a link
was missed, the clusters overlap more the next time, and in the end all are searched exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.components import connected_components
from tourlens.llm.storage import stored
from tourlens.llm.vectors import matrix, usable

# Vectors around one pivot, and most vectors on either side of one search. A label has about
# PIVOTS pivots at most; shards that grow larger are searched in parts.
SHARD, PART, PIVOTS = 8_000, 8_000, 2_000

# Vectors around one centre of a cluster, and the nearest centres whose clusters a vector joins.
CLUSTER, OVERLAP = 250, 4
DEGREE, CONSIDERED, SPREAD = 24, 48, 1.2
BEAM, HOPS = 4, 4
AUDITED = 256
# Numbers in the vectors that a task holds at a time, beside those of one search.
NUMBERS = 5_000_000
# Numbers in the vectors that are compared at a time: few enough for a processor's cache.
STEP = 250_000


def _apart(likeness: np.ndarray) -> np.ndarray:
    """Distances of unit vectors with these cosines."""
    return np.sqrt(np.maximum(0, 2 - 2 * likeness))


def _pruned(unit: np.ndarray) -> np.ndarray:
    """Edges (from, to) to near neighbours in different directions, for every one of the unit vectors."""
    n, width = len(unit), min(CONSIDERED, len(unit) - 1)
    edges = [np.zeros((0, 2), np.int64)]
    step = max(1, STEP // (CONSIDERED * unit.shape[1]))
    for a in range(0, n if width else 0, step):
        own = np.arange(a, min(a + step, n))
        likeness = unit[own] @ unit.T
        likeness[np.arange(len(own)), own] = -2
        near = np.argpartition(-likeness, width - 1, 1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), 1), 1)
        far = _apart(np.take_along_axis(likeness, near, 1))
        there = unit.take(near, 0)
        between = there @ there.transpose(0, 2, 1)
        open_, row = np.ones_like(near, bool), np.arange(len(own))
        for _ in range(DEGREE):
            pick = open_.argmax(1)
            live = open_[row, pick]
            if not live.any():
                break
            edges.append(np.stack([own[live], near[row, pick][live]], 1))
            # A neighbour that is much nearer to the picked one is reached through it.
            open_ &= SPREAD * _apart(between[row, pick]) > far
            open_[row, pick] = False
    return np.concatenate(edges)


def neighbour_graph(unit: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (starts, members) of unit vectors: the pruned edges of all clusters, in both directions."""
    n = len(unit)
    centres = unit[::CLUSTER]
    joined = np.argsort(-(unit @ centres.T), 1, kind="stable")[:, :overlap]
    clusters = [np.flatnonzero((joined == c).any(1)) for c in range(len(centres))] if overlap < len(centres) else [np.arange(n)]
    edges = np.concatenate([rows[_pruned(unit[rows])] for rows in clusters])
    edges = np.sort(np.concatenate([edges[:, 0] * n + edges[:, 1], edges[:, 1] * n + edges[:, 0]]))
    edges = edges[np.diff(edges, prepend=-1) > 0]
    return np.searchsorted(edges, np.arange(n + 1) * n), edges % n


def _neighbours(graph: tuple[np.ndarray, np.ndarray], nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``nodes`` and the members of their lists."""
    starts, members = graph
    n = starts[nodes + 1] - starts[nodes]
    own = np.repeat(np.arange(len(nodes)), n)
    return own, members[np.arange(len(own)) + np.repeat(starts[nodes] - (np.cumsum(n) - n), n)]


def _nearest(q: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Marks the ``most`` greatest likenesses of every number in the sorted ``q``; of equal ones, the first."""
    starts = np.flatnonzero(np.diff(q, prepend=-1))
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(q)))
    left, marked = likeness.copy(), np.zeros(len(q), bool)
    for _ in range(most):
        best = np.flatnonzero(left == np.maximum.reduceat(left, starts)[run])
        best = best[np.diff(run[best], prepend=-1) > 0]
        marked[best], left[best] = True, -np.inf
    return marked


def range_search(unit: np.ndarray, graph: tuple[np.ndarray, np.ndarray], least: float, asked: np.ndarray):
    """Pairs (x, y), x of ``asked``, whose cosine is at least ``least``, as found through the graph; some x at a time."""
    medoid = int((unit @ unit.mean(0)).argmax())
    size = max(1, min(256, NUMBERS // (4 * len(unit))))
    slices = lambda n, most: (slice(i, i + most) for i in range(0, n, most))  # many places are looked at in turn
    for a in range(0, len(asked), size):
        own = asked[a:a + size]
        seen = np.zeros((len(own), len(unit)), bool)
        row = np.arange(len(own))
        q, at = np.repeat(row, 2), np.stack([np.full(len(own), medoid), own], 1).ravel()
        seen[q, at] = True
        hits = []
        for hop in range(len(unit)):
            likeness = np.concatenate([np.einsum("nd,nd->n", unit.take(own[q[s]], 0), unit.take(at[s], 0))
                                       for s in slices(len(q), max(1, STEP // unit.shape[1]))])
            within = likeness >= least
            hits.append(np.stack([own[q[within]], at[within]], 1))
            # The nearest few lead on, at first; whatever is in range always does.
            lead = within | _nearest(q, likeness, BEAM if hop < 2 else 1) if hop < HOPS else within
            q, at = q[lead], at[lead]
            new = np.zeros_like(seen)
            for s in slices(len(q), NUMBERS // 100):
                from_, to = _neighbours(graph, at[s])
                new[q[s][from_], to] = True
            new &= ~seen
            seen |= new
            q, at = np.divmod(np.flatnonzero(new), len(unit))
            if not len(q):
                break
        pairs = np.concatenate(hits)
        yield pairs[pairs[:, 0] != pairs[:, 1]]


def exact_search(unit: np.ndarray, least: float, asked: np.ndarray):
    """The same pairs by comparing everything."""
    size = max(1, NUMBERS // len(unit))
    for a in range(0, len(asked), size):
        x, y = np.nonzero(unit[asked[a:a + size]] @ unit.T >= least)
        pairs = np.stack([asked[a + x], y], 1)
        yield pairs[pairs[:, 0] != pairs[:, 1]]


def audited_search(unit: np.ndarray, least: float, asked: np.ndarray):
    """Pairs by a graph that missed none of those of an audited part of ``asked``."""
    part = asked[::max(1, len(asked) // AUDITED)]
    want = sum(map(len, exact_search(unit, least, part)))
    overlap = OVERLAP
    while True:
        graph = neighbour_graph(unit, overlap)
        if sum(map(len, range_search(unit, graph, least, part))) == want:
            return range_search(unit, graph, least, asked)
        if overlap * CLUSTER >= len(unit):
            return exact_search(unit, least, asked)
        overlap *= 4


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The least row that each row reaches over the pairs, which come in both directions."""
    root = np.arange(n)
    while True:
        now = root.copy()
        np.minimum.at(now, pairs[:, 0], root[pairs[:, 1]])
        now = now[now]
        if (now == root).all():
            return root
        root = now


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    unit = matrix(column)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def shards_within(unit: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot, and which pivots' nearest vectors may reach a cosine of ``least`` with it.

    Vectors nearer to another pivot lie beyond the plane halfway to it. The angle between a
    vector and that plane is the least angle to any of them.
    """
    likeness = unit @ pivots.T
    home = likeness.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots[home] @ pivots.T))
    reach = np.sqrt(1 - least ** 2) if least > 0 else 1
    return home, likeness.max(1, keepdims=True) - likeness <= reach * apart + 1e-7


def _place(least: float):
    def run(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        ids, homes, shards = rows["id"].to_numpy(), [], []
        if len(rows) and len(pivots):
            centres = _unit(pivots.sort_by("id")["vector"])
            size = max(1, NUMBERS // max(len(centres), centres.shape[1]))
            for a in range(0, len(rows), size):
                home, near = shards_within(_unit(rows["vector"][a:a + size]), centres, least)
                homes += home.tolist()
                shards += [np.flatnonzero(n) for n in near]
        else:  # a label with a single shard
            homes, shards = [0] * len(ids), [[0]] * len(ids)
        return pa.table({"id": ids, "home": pa.array(homes, pa.int32()), "shards": pa.array(shards, pa.list_(pa.int32()))})
    return run


def _link(least: float):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id").combine_chunks()
        ids, copies, asks, offers = (cell[c].to_numpy(zero_copy_only=False) for c in ("id", "copies", "asks", "offers"))
        unit, n = _unit(cell["vector"]), len(ids)
        links, root = np.zeros(n), np.arange(n)
        # Pairs are used up step by step, so that memory stays bounded where nearly all are linked.
        for pairs in audited_search(unit, least, np.flatnonzero(asks)) if asks.any() else ():
            x, y = pairs[offers[pairs[:, 1]]].T
            links += np.bincount(x, copies[y], n)
            x, y = np.divmod(np.unique(root[x] * n + root[y]), n)
            if (x != y).any():
                root = _roots(n, np.stack([np.append(x, y), np.append(y, x)], 1))[root]
        linked = np.bincount(root, minlength=n)[root] > 1
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return run


def _cells(distinct: DataFrame, least: float) -> DataFrame:
    """The vectors of every search: those that ``asks`` for their links, and those that ``offers`` marks as partners."""
    group = ["label", "width"]
    sized = distinct.select("id", "copies", "vector", "label", F.size("vector").alias("width"))
    dealt = lambda parts, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), parts).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts).cast("int") - 1)

    # Spark knows the size of stored counts before it plans a join, and moves no vectors to join a few rows.
    labels = stored(sized.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, "n", F.ceil(F.col("n") * F.col("width") / NUMBERS).alias("tasks")), "labels")
    known = sized.join(labels, group)
    pivots = stored(known.where((F.col("n") > SHARD) & (dealt(F.greatest(F.lit(SHARD), F.ceil(F.col("n") / PIVOTS)), 1) == 0))
                    .select("id", "vector", *group, "tasks"), "pivots").withColumn("task", F.explode(every("tasks")))
    placed = stored(known.select("id", "vector", *group, dealt(F.col("tasks"), 2).alias("task")).groupBy(*group, "task")
                    .cogroup(pivots.groupBy(*group, "task"))
                    .applyInArrow(_place(least), "id long, home int, shards array<int>"), "shards")

    members = sized.join(placed, "id").withColumn("shard", F.explode("shards")).withColumn("at_home", F.expr("shard = home"))
    shard = [*group, "shard"]
    most = F.least(F.lit(PART), F.ceil(F.lit(NUMBERS) / F.col("width")))
    parts = stored(members.groupBy(*shard).agg(F.count_if("at_home").alias("asking"), F.count("*").alias("offering")).where("asking > 0")
                   .select(*shard, F.ceil(F.col("asking") / most).alias("asking"), F.ceil(F.col("offering") / most).alias("offering")), "parts")
    # A vector meets all askers of its shard as a partner and, at home, all partners as an asker.
    as_partner = F.transform(every("asking"), lambda a: F.struct(a.alias("one"), F.col("offer").alias("two")))
    as_asker = F.transform(every("offering"), lambda b: F.struct(F.col("ask").alias("one"), b.alias("two")))
    cells = F.when(F.col("at_home"), F.array_union(as_partner, as_asker)).otherwise(as_partner)
    return (members.join(parts, shard).withColumn("ask", dealt(F.col("asking"), 3)).withColumn("offer", dealt(F.col("offering"), 4))
            .select("*", F.explode(cells).alias("cell"))
            .select("id", "copies", "vector", *shard, "cell.*", (F.col("at_home") & (F.col("ask") == F.col("cell.one"))).alias("asks"),
                    (F.col("offer") == F.col("cell.two")).alias("offers")))


def vector_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Rows of ``vec_id, embedding, label`` are linked when their labels are equal and their cosine, in
    double precision, is at least ``least``. ``n_links`` counts the rows linked directly,
    ``component_id`` is the least vec_id reachable, and ``kept`` marks the row that bears it.

    Every row of a repeated vec_id counts for itself. Rows with a null label, or a null, zero or non-finite vector, are linked with nothing. Equal
    vectors are folded into one before the search and count as many links as they are.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    keyed = rows.withColumn("able", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).withColumns(
        {"key_a": F.xxhash64(F.lit(1), "vector", "label"), "key_b": F.xxhash64(F.lit(2), "label", "vector")})
    distinct = stored(keyed.where("able").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")),
        "vectors")

    # Without an exchange of their own, all searches of a shard would stay in one task.
    search = ["label", "width", "shard", "one", "two"]
    found = stored(_cells(distinct, least).repartition(*search).groupBy(*search).applyInArrow(_link(least), "id long, links long, root long"), "links")
    parts = connected_components(found.select("id", "root"))

    linked = (distinct.select("key_a", "key_b", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(parts, "id", "left").select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                                                F.coalesce("component", "id").alias("component")))
    same = (keyed["key_a"] == linked["key_a"]) & (keyed["key_b"] == linked["key_b"]) & keyed["able"]
    return (keyed.join(linked, same, "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
