"""Scanning texts for secrets through a trigram index.

Each rule's expression says which trigrams a match must hold. Texts are indexed by
the trigrams that any rule asks for; a rule reads only the texts that its postings
leave. A rule without mandatory trigrams reads all texts. All of it runs as SQL
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = True


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    # A run of at least 24: runs are found whole, so this drops the same ones as measuring them.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", base=False),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold to match: one alternative of every entry, that is all of
    its lower-case trigrams. No entry: any text may match."""
    found: list[set[str]] = []

    def walk(items, heads: set[str]) -> set[str]:
        """Strings that the match holds up to here; what can't be listed starts anew."""
        for kind, value in items:
            if kind is op.LITERAL:
                tails = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                heads = walk(value[3], heads)
                continue
            elif kind is op.BRANCH:
                outer = len(found)
                heads = {h + t for h in heads for b in value[1] for t in walk(b, {""})} if all(
                    k is op.LITERAL or k is op.MAX_REPEAT and v[1] == 1 for b in value[1] for k, v in b) else None
                del found[outer:]
                if heads is None:
                    heads = {""}
                continue
            elif kind is op.MAX_REPEAT and value[1] == 1 and all(k is op.LITERAL for k, _ in value[2]):
                tails = {"", "".join(chr(v).lower() for _, v in value[2])}
            else:
                found.append(heads)
                heads = {""}
                continue
            heads = {h + t for h in heads for t in tails}
        return heads

    found.append(walk(parser.parse(pattern), {""}))
    query = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)] for strings in found]
    return [alternatives for alternatives in query if all(alternatives)]


def _spans(text: Column, rule: Rule) -> Column:
    """All matches of a rule as ``start, end, kind``, in code points. The text between
    matches tells where each one starts.

    Lists grow by copying, so n matches are placed in about sqrt(n) parts of that many."""
    regex = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    part = F.regexp_extract_all(text, regex, F.lit(rule.group))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    rows = F.arrays_zip(between.alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(part, F.length).alias("part"))
    empty = F.expr("cast(array() AS array<struct<start: int, end: int, kind: string>>)")

    def step(acc: Column, row: Column) -> Column:
        start = acc["at"] + row["gap"]
        span = F.struct(start.alias("start"), (start + row["size"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            (start + F.coalesce(row["size"], F.lit(0))).alias("at"),
            F.when(row["part"] >= rule.least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    def length(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, row: n + row["gap"] + F.coalesce(row["size"], F.lit(0)))

    def cut(rows: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(rows))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(rows), width), lambda i: F.slice(rows, i, width))

    def placed(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + length(part))))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), lambda part, at: F.aggregate(
            part, F.struct(at.alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])))

    # A lambda's argument is computed once, an expression inside it for every element.
    return F.transform(F.transform(F.array(rows), cut), placed)[0]


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: the secrets in each text, by start, then in the order of
    ``rules``. Spans of different rules may overlap, those of one don't. A null or empty
    text has none. All rows and columns stay."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({g for q in queries.values() for alternatives in q for s in alternatives for g in s})
    named = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_mark"), F.lower(text).alias("_low"))
    postings = named.select("_id", "_mark", F.explode(F.filter(F.array(*map(F.lit, wanted)), lambda g: F.contains(F.col("_low"), g))).alias("gram"))
    held = postings.groupBy("_id", "_mark").agg(F.collect_set("gram").alias("grams"))

    def met(query: list[list[frozenset[str]]]) -> Column:
        every = F.lit(True)
        for alternatives in query:
            some = F.lit(False)
            for grams in alternatives:
                some |= F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(grams))))) == len(grams)
            every &= some
        return every

    candidates = held.select("_id", "_mark", *[met(q).alias(f"_has_{k}") for k, q in queries.items()]).where(" OR ".join(f"_has_{k}" for k in queries))
    # Columns are named by their table, since ``docs`` may have some of the same name.
    joined = docs.join(candidates, docs[key].eqNullSafe(candidates["_id"]) & (F.xxhash64(docs[text]) == candidates["_mark"]), "left")
    order = F.array(*[F.lit(r.kind) for r in rules])
    none = F.expr("cast(array() AS array<struct<start: int, end: int, kind: string>>)")
    found = [F.when(candidates[f"_has_{r.kind}"] if r.kind in queries else docs[text].rlike(r.pattern), _spans(docs[text], r)).otherwise(none) for r in rules]
    ranked = F.array_sort(F.transform(F.concat(*found), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return joined.select(*[docs[c] for c in docs.columns if c != "spans"], F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
