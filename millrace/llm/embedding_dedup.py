"""Near-duplicate embeddings by sorted projection passes.

A pass hashes each vector to 64 bits, the sides of random planes it lies on, and
sorts the vectors of a label by them. Close vectors agree on many leading bits, so
they stand near each other; every vector is compared with its neighbours in the
order. Other planes give other neighbours, and pairs found in any pass are joined
into components. Trial passes measure how crowded each label is, that is how many bits
its vectors share with others beyond their neighbours; the number of passes follows.
Where so many would be needed that comparing all pairs is less work, that is done.
 Within a component all vectors are then compared, in blocks, so
that each one's links are counted in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.work import components, running_totals, saved

#: Neighbours compared on either side, at least.
WINDOW = 64
#: Vectors in one group of one task; a multiple of ``WINDOW``.
BLOCK = 1024
#: Passes that measure how crowded the labels are.
TRIALS = 3


def passes(shared: np.ndarray, cosine: float, missed: float = 0.001) -> int:
    """Passes after which pairs exactly at ``cosine`` are missed this seldom on average.
    ``shared`` has, for vectors of a label, the leading bits shared beyond the neighbours:
    a pass finds a pair if it agrees on one bit more."""
    depth, n = np.unique(shared, return_counts=True)
    fails = 1 - (1 - math.acos(cosine) / math.pi) ** (depth + 1.0)
    low, high = 1, 2
    while n @ fails ** high > missed * n.sum():
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if n @ fails ** middle > missed * n.sum() else (low, middle)
    return high


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size, without nulls, scaled to length 1."""
    vectors = np.asarray(pc.list_flatten(column)).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _ties(row: np.ndarray, near: np.ndarray) -> pa.Table:
    """Links that tie all rows which ``near`` connects."""
    group, links = np.arange(len(row)), []
    for i in np.flatnonzero(near.any(axis=1)):
        for g in np.unique(group[near[i]]):
            if g != group[i]:
                links.append((row[i], row[np.flatnonzero(near[i] & (group == g))[0]]))
                group[group == g] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare_neighbours(cosine: float):
    """Links within a stretch ``row, rank, v`` of an order: each window of it is compared
    with itself and the next one."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        row, window, v = table.column("row").to_numpy(), table.column("rank").to_numpy() // WINDOW, _units(table.column("v"))
        near = np.zeros((len(row), len(row)), bool)
        for w in np.unique(window):
            start, end, last = np.searchsorted(window, [w, w + 1, w + 2])
            near[start:end, start:last] = v[start:end] @ v[start:last].T >= cosine
        np.fill_diagonal(near, False)
        return _ties(row, near)
    return run


def _compare(cosine: float, count: bool):
    """Within a group of rows ``row, v, side``: links that tie all linked rows, or how
    many links each row has. Rows of side 1 are compared with those of side 0 only."""
    def run(table: pa.Table) -> pa.Table:
        row, side, v = table.column("row").to_numpy(), table.column("side").to_numpy(), _units(table.column("v"))
        near = v @ v.T >= cosine
        np.fill_diagonal(near, False)
        if count:
            if side.any():
                near &= side[:, None] != side
            return pa.table({"a": row, "b": near.sum(axis=1)})
        near &= (side == 0)[:, None]
        return _ties(row, near)
    return run


def _all_pairs(rows: DataFrame, group: str):
    """``rows`` (``row, v, blocks``) of each ``group``, dealt so that any two meet once."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("row"), "blocks")).select("row", "v", group, "block", other.alias("o"))
        .select("row", "v", group, F.least("o", "block").alias("i"), F.greatest("o", "block").alias("j"), (F.col("block") > F.col("o")).cast("int").alias("side"))
        .groupBy(group, "i", "j")
    )


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding, label``): ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id reached over links) and ``kept`` (it is its own).

    Only vectors of equal, non-null label and length are compared. Vectors that are null,
    zero, or hold null or non-finite numbers link with nothing. Repeated rows are vectors
    of their own, linked with each other. Other columns are ignored.
    """
    finite = "forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)"
    rows = saved(
        vectors.select("vec_id", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string")).alias("kind"),
                       F.expr(f"label IS NOT NULL AND coalesce({finite.replace('(v,', '(embedding,')}, false)").alias("sound"),
                       F.col("embedding").cast("array<double>").alias("v")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    sound = rows.where("sound")

    def hashed(batches):
        for b in batches:
            sizes = pc.list_value_length(b.column("v"))
            for size in sorted(sizes.unique().to_pylist()):
                some = b.filter(pc.equal(sizes, size))
                v, turns = _units(some.column("v")), some.column("turns").to_numpy()
                for turn in range(turns.max()):
                    use = turns > turn
                    planes = np.random.default_rng([seed, turn, size]).normal(size=(size, 64))
                    order = np.packbits(v[use] @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                    kind = [f"{turn}:{k}" for k in some.column("kind").filter(pa.array(use)).to_pylist()]
                    yield pa.record_batch([some.column("row").filter(pa.array(use)), pa.array(kind), pa.array((order ^ np.uint64(1 << 63)).view(np.int64)), pa.array(np.ones(use.sum(), np.int64))], names=["row", "turn", "order", "one"])

    def ordered(some: DataFrame) -> DataFrame:
        return some.select("row", "kind", "v", "turns").mapInArrow(hashed, "row long, turn string, order long, one long")

    def needed(table: pa.Table) -> pa.Table:
        return pa.table({"kind": table.column("kind").slice(0, 1), "turns": pa.array([passes(np.repeat(table.column("shared").to_numpy(), table.column("n").to_numpy()), cosine)], pa.int64())})

    # Copies share all bits and are linked, so only different hashes count as a crowd.
    trial = ordered(sound.withColumn("turns", F.lit(TRIALS))).select("turn", "order", "one").distinct()
    trial = running_totals(trial, "turn", ["order"], "one", "rank")
    beyond = trial.select("turn", (F.col("rank") - WINDOW).alias("rank"), F.col("order").alias("far"))
    shared = trial.join(beyond, ["turn", "rank"]).groupBy(F.expr("substring(turn, instr(turn, ':') + 1)").alias("kind"), F.expr("64L - length(bin(order ^ far))").alias("shared")).agg(F.count("*").alias("n"))
    turns = shared.groupBy("kind").applyInArrow(needed, "kind string, turns long")
    kinds = saved(
        sound.groupBy("kind").agg(F.count("*").alias("size")).join(turns, "kind", "left")
        .select("kind", F.coalesce("turns", F.lit(2)).alias("turns"), F.ceil(F.col("size") / BLOCK).alias("blocks"), (F.col("turns") * 2 * WINDOW >= F.col("size")).alias("whole")), "kinds")
    dealt = sound.join(kinds, "kind")
    ranked = running_totals(ordered(dealt.where("NOT coalesce(whole, false)")), "turn", ["order", "row"], "one", "rank")
    # The first window of a stretch also ends the stretch before, so that each meets the next one.
    stretch = F.explode(F.array_distinct(F.array(F.expr(f"rank div {BLOCK}"), F.expr(f"greatest(rank - {WINDOW}, 0) div {BLOCK}"))))
    spread = ranked.select("row", "turn", "rank", stretch.alias("i")).join(sound.select("row", "v"), "row")
    links = spread.groupBy("turn", "i").applyInArrow(_compare_neighbours(cosine), "a long, b long")
    links = links.union(_all_pairs(dealt.where("whole"), "kind").applyInArrow(_compare(cosine, False), "a long, b long"))
    groups = saved(components(links).join(sound.select("row", "vec_id", "v"), F.col("node") == F.col("row")), "groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("vec_id").alias("component_id"))
    members = groups.join(sizes, "component")
    counted = (
        _all_pairs(members, "component").applyInArrow(_compare(cosine, True), "a long, b long")
        .groupBy("a").agg(F.sum("b").alias("n_links"))
    )
    known = members.select(F.col("row").alias("a"), "component_id").join(counted, "a")
    return (
        rows.join(known, F.col("row") == F.col("a"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
