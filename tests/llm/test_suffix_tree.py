"""Single-word scores against the formula, and what the tree gains on held-out texts."""

import math
import random
from collections import Counter

import pyarrow as pa

from millrace.llm import suffix_tree


def test_scores(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}
    texts = [None, "", " \t"]
    for i in range(300):
        w, out = "a", []
        for _ in range(rng.choice([1, 20, 90])):
            w = rng.choice(follow[w])
            out.append(w.upper() if rng.random() < 0.2 else w if rng.random() < 0.95 else f"rare{rng.randrange(400)}")
        texts.append(" ".join(out))
    rows = [(i % 290, t, i % 5 == 0, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n int").repartition(4)
    tokens = [(t or "").lower().split() + [""] for _, t, *_ in rows]
    c = Counter(w for t, r in zip(tokens, rows) if not r[2] for w in t)
    total = sum(c.values())
    want = sorted((r[0], r[2], len(t), sum(c[w] > 0 for w in t), total, round(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in t), 6)) for t, r in zip(tokens, rows))
    for common in (suffix_tree.COMMON, 8):
        suffix_tree.COMMON, held = common, suffix_tree.COMMON
        got = suffix_tree.scores(docs).collect()
        suffix_tree.COMMON = held
        assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    assert suffix_tree.scores(docs.where("held_out")).where("n_known > 0").count() == 0
    assert suffix_tree.scores(docs.where("false")).count() == 0


def test_repeated_phrases_of_rare_words_are_learned(spark):
    rng = random.Random(4)
    phrases = [[f"p{i}x{k}" for k in range(5)] for i in range(8)]
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(1000)) for _ in range(80)]
    texts += [" ".join(p) for p in phrases for _ in range(40)]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(-1 - i, " ".join(p), True) for i, p in enumerate(phrases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(4)
    got = [r for r in suffix_tree.scores(docs).collect() if r.held_out]
    assert len(got) == 8 and all(r.score > r.base_score + 8 for r in got)


def test_scores_match_a_plain_tree(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        out = ["a"]
        for _ in range(rng.choice([0, 5, 40])):
            out.append(rng.choice("abcd" if out[-2:] == ["b", "a"] else "aef" if out[-1] == "a" else "abcdefgh"))
        texts.append(" ".join(out))
    tokens = [[*t.split(), ""] for t in texts]
    n = Counter(tuple(t[i:i + k]) for t in tokens for k in range(1, suffix_tree.DEPTH + 2) for i in range(len(t) - k + 1))
    words = [w for w, in (g for g in n if len(g) == 1)]
    total = sum(map(len, tokens))
    tree = {(): {w: (n[w,] + 1) / (total + len(words) + 1) for w in words}}

    def spread(context):
        while context not in tree:
            context = context[1:]
        return tree[context]

    for size in range(1, suffix_tree.DEPTH + 1):
        for c in [g for g in n if len(g) == size and g[-1] and n[g] >= suffix_tree.LEAST]:
            short, own = spread(c[1:]), {w: n[*c, w] for w in words if n[*c, w] >= suffix_tree.LEAST}
            left, other = 1 - sum(short[w] for w in own), n[c] - sum(own.values())
            ratio = 2 * (sum(k * math.log(k / n[c] / short[w]) for w, k in own.items()) + (other * math.log(other / n[c] / left) if other else 0))
            free = max(1, len(own) - (not other))
            if own and ratio > free + 3 * math.sqrt(2 * free):
                rest = (other + suffix_tree.PRIOR * left) / (n[c] + suffix_tree.PRIOR) / left
                tree[c] = {w: (own[w] + suffix_tree.PRIOR * p) / (n[c] + suffix_tree.PRIOR) if w in own else p * rest for w, p in short.items()}
    assert {len(c) for c in tree} >= {0, 1, 2}
    want = [sum(math.log10(spread(tuple(t[max(0, i - suffix_tree.DEPTH):i]))[w]) for i, w in enumerate(t)) for t in tokens]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean").repartition(4)
    for common, most in (suffix_tree.COMMON, suffix_tree.LIST), (5, 7):
        monkeypatch.setattr(suffix_tree, "COMMON", common)
        monkeypatch.setattr(suffix_tree, "LIST", most)
        got = sorted((r.doc_id, r.score) for r in suffix_tree.scores(docs).collect())
        assert all(abs(s - want[i]) < 1e-6 for i, s in got) and len(got) == len(want)


def test_parts_of_common_sequences_and_of_those_in_one_text(spark):
    texts = ["every text says this", None, ""] * 200 + [" ".join([f"only{i} here{i} twice{i}"] * 30) for i in range(30)]
    tokens, starts = suffix_tree._tokens(pa.array(texts))
    found = [(h.view("int64"), whole) for h, whole in suffix_tree._sequences(tokens, starts, suffix_tree.DEPTH + 1)]
    want, levels = set(), []
    for level, ((short, _), (h, whole)) in enumerate(zip(found, found[1:])):
        want |= {(level, int(h[i]), int(short[i - 1]), int(short[i])) for i in whole.nonzero()[0]}
        levels.append(spark.createDataFrame([(int(x),) for x in {*h[whole]}], "h long"))
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    got = suffix_tree._split(train, levels, [suffix_tree._marks(level) for level in levels]).collect()
    assert sorted(map(tuple, got)) == sorted(want)
