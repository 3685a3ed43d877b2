"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context, the last one to ``DEPTH`` words. A context becomes a
state if the words that follow it differ, by a likelihood-ratio test, from those that
follow its shorter suffix. Each word is scored in the longest suffix that is a state,
with counts smoothed towards the next shorter one.

Every sequence of words that occurs ``LEAST`` times is counted, so the tree grows with
the corpus. In a state, the words that follow it less often are one class, shared out as
in the shorter context. The score is then a sum: a sequence adds what its last word gains
after the others, and what its being a context changes for that class. So texts are
scored by looking up their sequences. The commonest go to every task; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import mix, utf8, word_hashes
from millrace.llm.work import saved

DEPTH = 3
#: Times that a sequence of words occurs, at least, to be counted on its own.
LEAST = 20
#: Weight, in tokens, of the shorter context's distribution.
PRIOR = 50.0
#: Commonest words and sequences that go to every task (32 bytes each); the others are joined.
COMMON = 500_000
#: Remainders, as a power of two, by which tasks rule out hashes that a table doesn't hold.
BITS = 26
#: Part of the texts, one in so many, that is searched first for what a sequence consists of.
SHARE = 8
#: Hashes in one list, at most, so that a long text doesn't make a large row.
LIST = 1000
END = np.uint64(1)
BATCH = 500


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where each text starts."""
    words, at = word_hashes(*utf8(texts))
    at = np.asarray(at)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _before(x: np.ndarray) -> np.ndarray:
    """What ``x`` has for the token before."""
    return np.concatenate([np.zeros(1, x.dtype), x[:-1]])


def _sequences(tokens: np.ndarray, starts: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hash of the sequence that ends at every token, and whether the
    text has one there. Without its last word it is the shorter one of the token before."""
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    found = [(tokens, place >= 0)]
    while len(found) < longest:
        found.append((mix(_before(found[-1][0]) * np.uint64(0x9E3779B97F4A7C15) + tokens), place >= len(found)))
    return found


def _marks(table: DataFrame) -> np.ndarray:
    """A bit for each remainder of the hashes ``h``. Its size is fixed; in a large table
    more bits are set, and fewer other hashes are ruled out early."""
    low = F.col("h").bitwiseAND(F.lit((1 << BITS) - 1).cast("long"))
    parts = table.groupBy(F.shiftright(low, 15).alias("part")).agg(F.bitmap_construct_agg(low % 32768).alias("bits")).toArrow()
    marks = np.zeros((1 << BITS - 15, 4096), np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _marked(marks: np.ndarray, h: np.ndarray) -> np.ndarray:
    low = h & np.uint64((1 << BITS) - 1)
    return (marks[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _parts(texts: DataFrame, marks: list[np.ndarray]) -> DataFrame:
    """``level, h, context, suffix``: the marked sequences of the texts, without their last
    word and without their first. ``marks`` has those of two words, of three and so on."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            some: list[list[np.ndarray]] = [[] for _ in marks]
            for k in range(0, b.num_rows, BATCH):
                found = _sequences(*_tokens(b.column(0).slice(k, BATCH)), len(marks) + 1)
                for i, known in enumerate(marks):
                    (short, _), (h, whole) = found[i], found[i + 1]
                    use = whole & _marked(known, h)
                    h, at = np.unique(h[use], return_index=True)
                    some[i].append(np.stack([h, _before(short)[use][at], short[use][at]]))
            for i, those in enumerate(some):
                if those:
                    rows = np.concatenate(those, axis=1)
                    rows = rows[:, np.unique(rows[0], return_index=True)[1]].view(np.int64)
                    yield pa.record_batch([pa.array(np.full(rows.shape[1], i)), *map(pa.array, rows)], names=["level", "h", "context", "suffix"])

    return texts.mapInArrow(parts, "level long, h long, context long, suffix long")


def _split(train: DataFrame, levels: list[DataFrame], marks: list[np.ndarray]) -> DataFrame:
    """``level, h, context, suffix`` of every sequence in ``levels``.

    One text that holds a sequence tells its parts. Most frequent sequences are in a share
    of the texts; only those missing there are searched for in all texts."""
    first = saved(_parts(train.where(F.pmod(F.xxhash64("text"), F.lit(SHARE)) == 0), marks), "parts")
    missing = [_marks(level.join(first.where(F.col("level") == i), "h", "left_anti")) for i, level in enumerate(levels)]
    both = first.union(_parts(train, missing))
    return saved(both.groupBy("level", "h").agg(F.min("context").alias("context"), F.min("suffix").alias("suffix")), "parts")


def _grow(train: DataFrame, counts: DataFrame, total: int, size: int) -> DataFrame:
    """``h, n, gain`` of the sequences that change a score, log10; a sequence can have two rows."""
    shorter = counts.where(F.col("n") >= LEAST).select(F.col("w").alias("h"), "n", ((F.col("n") + 1) / (total + size + 1)).alias("q"))
    levels, marks = [], [_marks(shorter)]
    for length in range(2, DEPTH + 2):
        # A frequent sequence is frequent without its first and without its last word.
        def count(batches: Iterator[pa.RecordBatch], length: int = length, known: np.ndarray = marks[-1]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                some = [np.zeros(0, np.uint64)]
                for k in range(0, b.num_rows, BATCH):
                    *_, (short, there), (h, whole) = _sequences(*_tokens(b.column(0).slice(k, BATCH)), length)
                    there = there & _marked(known, short)
                    some.append(h[whole & there & _before(there)])
                h, n = np.unique(np.concatenate(some), return_counts=True)
                yield pa.record_batch([pa.array(h.view(np.int64)), pa.array(n)], names=["h", "n"])

        levels.append(saved(train.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST), "sequences"))
        marks.append(_marks(levels[-1]))

    split = _split(train, levels, marks[1:])
    gains = None
    for i, level in enumerate(levels):
        named = (
            level.join(split.where(F.col("level") == i).drop("level"), "h")
            .join(shorter.select(F.col("h").alias("suffix"), F.col("q").alias("short")), "suffix")
            .join(shorter.select(F.col("h").alias("context"), F.col("n").alias("times")), "context")
        )
        other, left = F.col("times") - F.col("named"), F.greatest(1 - F.col("short"), F.lit(1e-12))
        ratio = 2 * (F.col("ratio") + F.when(other > 0, other * F.log(other / F.col("times") / left)).otherwise(0))
        free = F.greatest(F.col("words") - F.when(other > 0, 0).otherwise(1), F.lit(1))
        states = saved(
            named.groupBy("context", "times").agg(
                F.sum("n").alias("named"), F.sum("short").alias("short"), F.count("*").alias("words"),
                F.sum(F.col("n") * F.log(F.col("n") / F.col("times") / F.col("short"))).alias("ratio"))
            .where(ratio > free + 3 * F.sqrt(2 * free))
            .select("context", "times", F.log10((other + PRIOR * left) / (F.col("times") + PRIOR) / left).alias("rest")), "states")
        q = F.when(F.col("rest").isNull(), F.col("short")).otherwise((F.col("n") + PRIOR * F.col("short")) / (F.col("times") + PRIOR))
        shorter = saved(
            named.join(states.drop("times"), "context", "left")
            .select("h", "n", q.alias("q"), (F.log10(q / F.col("short")) - F.col("rest")).alias("gain")), "level")
        new = shorter.where("gain IS NOT NULL").select("h", "n", "gain").union(states.select("context", "times", "rest"))
        gains = new if gains is None else gains.union(new)
    return gains


def scores(docs: DataFrame, held_out: str = "held_out", text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` and ``score``, log10 of
    the text's probability by single words and by the tree.

    Learns from rows where ``held_out`` isn't true. A null or empty text is its end alone.
    With nothing to learn from, no word is known. Other columns are ignored.
    """
    train = docs.where(~F.coalesce(F.col(held_out), F.lit(False))).select(F.col(text).alias("text"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            some = [np.unique(_tokens(b.column(0).slice(k, BATCH))[0], return_counts=True) for k in range(0, b.num_rows, BATCH)]
            w, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in some)]), return_inverse=True)
            n = np.bincount(at, np.concatenate([np.zeros(0), *(x for _, x in some)]), len(w)).astype(np.int64)
            yield pa.record_batch([pa.array(w.view(np.int64)), pa.array(n)], names=["w", "n"])

    counts = saved(train.mapInArrow(tally, "w long, n long").groupBy("w").agg(F.sum("n").alias("n")), "counts")
    total, size = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    entries = counts.select(F.col("w").alias("h"), "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"), F.lit(0.0).alias("gain"))
    longer = np.zeros(1 << BITS - 3, np.uint8)
    if total:
        gains = _grow(train, counts, total, size)
        entries = saved(
            entries.union(gains.select("h", "n", F.lit(0), F.lit(0.0), "gain"))
            .groupBy("h").agg(F.max("n").alias("n"), F.sum("known").alias("known"), F.sum("logs").alias("logs"), F.sum("gain").alias("gain")), "entries")
        longer = _marks(entries.where("known = 0"))
    common = entries.orderBy(F.desc("n"), "h").limit(COMMON).toArrow()
    held = np.ascontiguousarray(common.column("h").to_numpy()).view(np.uint64)
    order = np.argsort(held)
    held = np.append(held[order], np.uint64(2**64 - 1))
    values = [np.append(common.column(c).to_numpy()[order], 0) for c in ("known", "logs", "gain")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what is known here, and lists of its other words and sequences."""
        row = TaskContext.get().partitionId() << 33
        for b in batches:
            for k in range(0, b.num_rows, BATCH):
                part = b.slice(k, BATCH)
                tokens, starts = _tokens(part.column(2))
                rows = row + np.arange(part.num_rows)
                row += part.num_rows
                text_of = np.repeat(rows, np.diff(starts))
                sums, others = [np.zeros(part.num_rows) for _ in values], []
                for length, (h, use) in enumerate(_sequences(tokens, starts, DEPTH + 1)):
                    if length:
                        use = use & _marked(longer, h)
                    h, text = h[use], text_of[use]
                    at = np.searchsorted(held[:-1], h)
                    here = held[at] == h
                    for sum_, value in zip(sums, values):
                        sum_ += np.bincount(text[here] - rows[0], value[at[here]], part.num_rows)
                    others.append((text[~here], h[~here]))
                text, h = map(np.concatenate, zip(*others))
                order = np.argsort(text, kind="stable")
                text, h = text[order], h[order].view(np.int64)
                begin = np.flatnonzero((np.arange(len(text)) - np.searchsorted(text, text)) % LIST == 0)
                names = ["row", "doc_id", "held_out", "n", "known", "logs", "gain", "others"]
                yield pa.record_batch([pa.array(rows), part.column(0), part.column(1), pa.array(np.diff(starts)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]), pa.nulls(len(rows), pa.list_(pa.int64()))], names=names)
                none = [pa.nulls(len(begin), t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.record_batch([pa.array(text[begin]), *none, pa.ListArray.from_arrays(np.append(begin, len(h)).astype(np.int32), h)], names=names)

    parts = saved(docs.select(F.col(key).cast("long"), F.col(held_out).cast("boolean"), F.col(text)).mapInArrow(
        read, "row long, doc_id long, held_out boolean, n long, known long, logs double, gain double, others array<long>"), "parts")
    rare = (
        parts.select("row", F.explode("others").alias("h")).join(entries.drop("n"), "h")
        .groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "logs", "gain")])
    )
    known, logs, gain = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "logs", "gain"))
    base = logs - F.col("n") * float(np.log10(total + size + 1))
    return parts.where("others IS NULL").join(rare, "row", "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain).alias("score"))
