"""Similarity join on word shingles by PartEnum signatures.

Two shingle sets with intersection over union at or above a threshold differ in at most a known
number of shingles, given their sizes. Shingles are dealt by hash into more
parts than half that number, each part into two halves. Some part then differs in
at most one shingle, so one of its halves agrees: its content is a signature that
both sets share. Sets meet only inside bands of similar size. Sets that reach each
other over shared signatures form a family.

Within a family, sets are first compared by parity sketches: each shingle flips one
bit, so two sketches differ in no more bits than the sets in shingles, and a pair
whose sketches differ too much cannot link. Every link is decided on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import mix, portions, shingle_sets
from millrace.llm.work import components, keep_rows, saved

#: Sketches compared with each other in one group of one task.
BLOCK = 2048
#: Up to so many keys (8 bytes each, and their overhead) are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Shingles in a half that alone make too common a signature.
FEW = 3


def _bands(largest: int, percent: int) -> np.ndarray:
    """Upper bounds of the size bands: sets that link lie in one band or in neighbours."""
    tops = [0]
    while tops[-1] < largest:
        low = tops[-1] + 1
        tops.append(max(low, low * 100 // percent))
    return np.array(tops[1:], np.int64)


def _set_keys(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash per set; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(0xA5A5A5A5)))])
    n = np.diff(at)
    return np.where(n > 0, mix(sums[at[1:]] - sums[at[:-1]] + n.astype(np.uint64)) | np.uint64(1), np.uint64(0))


def signatures(h: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the given sets, and the set of each.

    A signature of no shingle or one would be shared by sets with next to nothing in common,
    and tie most of a large table into one family. So a set takes its parts in order, until so
    many are well filled that one of these must differ in at most one shingle from any set it
    can link with, and leaves out signatures of less than two shingles. Sets without enough
    such parts use all parts and also exchange signatures of one shingle, and the very few for
    which parts of two shingles don't suffice either exchange those of none.

    A half of few shingles may hold only ones from a passage that many texts share. It
    gets two signatures, each with one of the two least hashes of the other half: where
    that differs in at most one shingle, one of the two is the same.
    """
    n = np.diff(at)
    tops = _bands(int(n.max(initial=0)) * 100 // percent + 2, percent)
    band = np.searchsorted(tops, n)
    set_of = np.repeat(np.arange(len(n)), n)
    found, owner = [], []
    for up in (0, 1):
        top = tops[np.minimum(band + up, len(tops) - 1)]
        differ = (2 * top * (100 - percent)) // (100 + percent)
        parts = np.where((n > 0) & (differ > 0), differ // 2 + 1 + (differ > 8) + differ // 16, 0)
        # How much a set of this size can differ from one that it links with.
        own = (n + np.minimum(top, n * 100 // percent)) * (100 - percent) // (100 + percent)
        need = np.where(own > 0, own // 2 + 1, 0)
        base = np.concatenate([[0], np.cumsum(parts * 2)])
        use = parts[set_of] > 0
        s, e = set_of[use], mix(h[use] + np.uint64(77))
        cell = base[s] + ((e >> np.uint64(32)) % parts[s].astype(np.uint64)).astype(np.int64) * 2
        cell += (e & np.uint64(1)).astype(np.int64)
        e = mix(e)
        total = base[-1]
        count = np.bincount(cell, minlength=total).reshape(-1, 2)
        low = np.bincount(cell, (e & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
        high = np.bincount(cell, (e >> np.uint64(32)).astype(float), total).astype(np.uint64)
        content = mix(low + mix(high)).reshape(-1, 2)
        part_set = np.repeat(np.arange(len(n)), parts)
        part_no = np.arange(len(part_set)) - (base // 2)[:-1][part_set]
        inside = count.sum(axis=1)
        held = np.concatenate([[0], np.cumsum((count > 0).all(axis=1) & (inside > FEW))])
        sure = (np.diff(held[base // 2]) >= need)[part_set]
        enough = held[:-1] - held[base[:-1] // 2][part_set] >= need[part_set]
        bare = np.repeat((np.bincount(part_set, inside > 1, len(n)) < need)[part_set], 2)
        salt = mix((band + up)[part_set].astype(np.uint64) * np.uint64(1 << 32) + part_no.astype(np.uint64))
        sig = mix(content + (salt[:, None] + np.arange(2, dtype=np.uint64))).ravel()
        # The part of the other set may lack one shingle, but not in the half that agrees.
        kept = np.where(sure[:, None], (count > 0) & (inside >= FEW)[:, None] & ~enough[:, None], True).ravel()
        few = kept & (count.ravel() <= FEW)
        # The other half, in order of hash, for halves of few shingles.
        beside = np.flatnonzero(few[cell ^ 1])
        beside = beside[np.lexsort((e[beside], cell[beside]))]
        c, v = cell[beside], e[beside]
        first = np.flatnonzero(np.concatenate([c[:1] == c[:1], c[1:] != c[:-1]]))
        second = first[first + 1 < len(c)]
        second = second[c[second] == c[second + 1]]
        least = np.zeros((2, total), np.uint64)
        least[0, c[first] ^ 1], least[1, c[second] ^ 1] = v[first], v[second + 1]
        part_set = np.repeat(part_set, 2)
        found.append(sig[kept & ~few])
        owner.append(part_set[kept & ~few])
        for beside in least:
            some = few & ((count.ravel() > 0) | (beside > 0) | bare)
            found.append(mix(sig[some] + beside[some]))
            owner.append(part_set[some])
    return np.concatenate(found), np.concatenate(owner)


def _chain(sig: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by signature and key: which rows start a signature, and the order."""
    order = np.lexsort((key, sig))
    first = np.ones(len(order), bool)
    first[1:] = sig[order][1:] != sig[order][:-1]
    return order, first, key[order]


_SIGNED = pa.schema([("sig", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.view(np.int64)) for c in columns], schema=_SIGNED)


def _sign(width: int, percent: int):
    """Texts to rows ``sig, a, b``: b = 0 asks who else has the signature; sets that
    share one within a batch are tied here (b is a set's key), so that a signature
    costs one row per batch however many sets have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, n in portions(whole.column(0)):
                h, at = shingle_sets(whole.column(0).slice(start, n), width)
                keys = _set_keys(h, at)
                _, once = np.unique(keys, return_index=True)
                again = np.ones(len(keys), bool)
                again[once] = False
                keep = ~np.repeat(again, np.diff(at))
                size = np.where(again, 0, np.diff(at))
                sig, owner = signatures(h[keep], np.concatenate([[0], np.cumsum(size)]), percent)
                order, first, key = _chain(sig, keys[owner])
                sig = sig[order]
                tied = np.flatnonzero(~first)
                tied = tied[key[tied] != key[tied - 1]]
                pairs = np.unique(np.stack([key[tied - 1], key[tied]]), axis=1)
                yield _rows(sig[first], key[first], np.zeros(first.sum(), np.uint64))
                if pairs.size:
                    yield _rows(mix(pairs[0]), np.ascontiguousarray(pairs[0]), np.ascontiguousarray(pairs[1]))
    return run


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``b, sig`` to links between sets that follow each other under one signature."""
    last_sig, last_key = None, None
    for rows in batches:
        if not rows.num_rows:
            continue
        sig, a, b = (rows.column(i).to_numpy() for i in range(3))
        ready = b != 0
        out = [np.stack([a[ready], b[ready]])]
        sig, a = sig[~ready], a[~ready]
        if len(sig):
            if last_sig == sig[0]:
                out.append(np.array([[last_key], [a[0]]]))
            same = np.flatnonzero(sig[1:] == sig[:-1])
            out.append(np.stack([a[same], a[same + 1]]))
            last_sig, last_key = sig[-1], a[-1]
        pairs = np.unique(np.concatenate(out, axis=1), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def sketches(h: np.ndarray, at: np.ndarray) -> pa.Array:
    """Per set, the parity of its shingles over at least two bits for each; widths are powers of two."""
    n = np.diff(at)
    bits = 1 << np.ceil(np.log2(np.maximum(2 * n, 64))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bits)])
    set_of = np.repeat(np.arange(len(n)), n)
    place = base[set_of] + (mix(h + np.uint64(991)) & (bits[set_of] - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits((np.bincount(place, minlength=base[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(data)])


def _sets(width: int):
    """Each text's size of set, set key and sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, n in portions(whole.column(1)):
                part = whole.slice(start, n)
                h, at = shingle_sets(part.column(1), width)
                columns = [part.column(0), part.column(2), pa.array(np.diff(at)), pa.array(_set_keys(h, at).view(np.int64)), sketches(h, at)]
                yield pa.record_batch(columns, names=["doc_id", "mark", "n_shingles", "key", "sketch"])
    return run


def _near(percent: int, every: bool):
    """Pairs of one group that may link: those between different components so far,
    or only enough of them, the closest ones first, to tie all that they reach."""
    def run(table: pa.Table) -> pa.Table:
        key, n, side, tied = (table.column(c).to_numpy() for c in ("key", "n_shingles", "side", "component"))
        rows = [np.frombuffer(x, np.uint64) for x in table.column("sketch").to_pylist()]
        words = np.array([len(r) for r in rows])
        group, a, b = np.unique(tied, return_inverse=True)[1], [], []
        for w in np.unique(words):  # pairs whose narrower sketch has this width
            here = np.flatnonzero((words == w) | (words == 2 * w))
            m = np.stack([rows[i] if words[i] == w else rows[i][:w] ^ rows[i][w:] for i in here]).T.copy()
            narrow = np.flatnonzero(words[here] == w)
            for k in range(0, len(narrow), 32):
                some = narrow[k:k + 32]
                apart = np.zeros((len(some), len(here)), np.int32)
                for word in m:
                    apart += np.bitwise_count(word[some, None] ^ word)
                both = n[here] + n[here[some], None]
                near = apart * (100 + percent) <= (100 - percent) * both
                near &= group[here] != group[here[some], None]
                if side.any():
                    near &= side[here] != side[here[some], None]
                for x in np.flatnonzero(near.any(axis=1)):
                    i = here[some[x]]
                    found = np.flatnonzero(near[x] & (group[here] != group[i]))
                    if not every:
                        found = found[np.argsort(apart[x, found] / both[x, found], kind="stable")]
                        found = found[np.unique(group[here[found]], return_index=True)[1]]
                        group[np.isin(group, group[here[found]])] = group[i]
                    a.append(np.full(len(found), key[i]))
                    b.append(key[here[found]])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _link(width: int, percent: int):
    """Keeps the pairs of texts that link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, n in portions(whole.column("text_a"), whole.column("text_b")):
                part = whole.slice(start, n)
                (g, at), (h, to) = (shingle_sets(part.column(c), width) for c in ("text_a", "text_b"))
                both = np.array([len(np.intersect1d(g[at[i]:at[i + 1]], h[to[i]:to[i + 1]], True)) for i in range(part.num_rows)], np.int64)
                keep = 100 * both >= percent * (np.diff(at) + np.diff(to) - both)
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, ``component_id``, the
    smallest key that it reaches over links, and ``mark``, a hash of its text. Two texts link when their sets of
    ``width``-word shingles share at least ``percent`` hundredths of their union.

    A text shorter than ``width`` words has one shingle, a null or empty text none,
    and the latter links with nothing: its component is its own key. Equal sets are
    compared once. Other columns are ignored; rows with equal keys stay separate rows.
    """
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    sets = saved(named.mapInArrow(_sets(width), "doc_id long, mark long, n_shingles long, key long, sketch binary"), "sets")
    candidates = (
        docs.select(F.col(text).alias("text")).mapInArrow(_sign(width, percent), "sig long, a long, b long")
        .repartition("sig").sortWithinPartitions("sig", "a")
        .mapInArrow(_tie, "a long, b long")
    )
    families = saved(components(candidates), "families")

    one_each = sets.where("n_shingles > 0").groupBy("key").agg(F.min(F.struct("mark", "doc_id", "n_shingles", "sketch")).alias("one"))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = saved(
        families.join(sizes, "component").join(one_each, F.col("node") == F.col("key"))
        .select("key", "one.*", F.col("component").alias("family"), "blocks", F.pmod(F.xxhash64("key"), "blocks").alias("block")),
        "members",
    )

    def near(tied: DataFrame, every: bool) -> DataFrame:
        """Pairs of keys that may link, over all pairs of blocks of each family."""
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        return (
            tied.select("*", other.alias("o"))
            .select("key", "n_shingles", "sketch", "component", "family", F.least("o", "block").alias("i"),
                    F.greatest("o", "block").alias("j"), (F.col("block") > F.col("o")).cast("int").alias("side"))
            .groupBy("family", "i", "j").applyInArrow(_near(percent, every), "a long, b long").distinct()
        )

    tried = saved(near(members.withColumn("component", F.col("key")), False), "near")
    wanted = tried.select("a").union(tried.select("b")).distinct().withColumnRenamed("a", "key")
    wanted = saved(members.join(wanted, "key").select("key", F.col("mark").alias("m"), F.col("doc_id").alias("d")), "wanted")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = named.join(wanted, (F.col("mark") == F.col("m")) & F.col("doc_id").eqNullSafe(F.col("d")))
    texts = saved(texts.select("key", "text"), "texts").dropDuplicates(["key"])

    def link(pairs: DataFrame) -> DataFrame:
        first = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
        second = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(first, "a").join(second, "b").mapInArrow(_link(width, percent), "a long, b long")

    links = saved(link(tried), "links")
    # Where a pair tried did not link, another between the same components may.
    tied = members.join(components(links), F.col("key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "key"))
    rest = saved(near(tied, True).join(tried, ["a", "b"], "left_anti"), "near")
    linked = components(links.union(link(rest)))
    grouped = sets.where("n_shingles > 0").join(linked, F.col("key") == F.col("node"), "left")
    grouped = grouped.select("doc_id", "mark", "n_shingles", F.coalesce("component", "key").alias("g"))
    first = grouped.groupBy("g").agg(F.min("doc_id").alias("component_id"))
    return (
        grouped.join(first, "g").select("doc_id", "n_shingles", "component_id", "mark")
        .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id", "mark"))
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of linked texts, the one with the smallest
    key; rows that link with nothing stay, and so do all columns."""
    found = similar_groups(docs, width, percent, text, key).select(
        "doc_id", "mark", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    return keep_rows(docs, key, F.xxhash64(text), found)
