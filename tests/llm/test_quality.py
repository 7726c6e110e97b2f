"""The quality classifier's model against a plain one, and what it tells apart."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from wattline.llm import perplexity

TEXTS = "doc_id long, text string, lang string"


def plain_losses(trusted: list[str], texts: list[str]) -> list[float]:
    """-log p by interpolated modified Kneser-Ney, with every count in one dictionary per order."""
    grams = lambda text, n: [(b"\0" * (n - 1) + text.encode())[i:i + n] for i in range(len(text.encode()))]
    orders = {perplexity.ORDER: Counter(g for t in trusted for g in grams(t, perplexity.ORDER))}
    for n in range(perplexity.ORDER - 1, 0, -1):
        orders[n] = Counter(g[1:] for g in orders[n + 1])
    off = {n: perplexity._discounts(np.array([sum(c == k for c in counts.values()) for k in range(1, 5)])) for n, counts in orders.items()}
    after = {n: defaultdict(list) for n in orders}
    for n, counts in orders.items():
        for g, c in counts.items():
            after[n][g[:-1]].append(c)

    def p(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        n, seen = len(gram), after[len(gram)].get(gram[:-1])
        if not seen:
            return p(gram[1:])
        take = lambda c: off[n][min(c, 3)]
        own = orders[n].get(gram, 0)
        return (own - take(own) + sum(map(take, seen)) * p(gram[1:])) / sum(seen)

    return [-sum(math.log(p(g)) for g in grams(t, perplexity.ORDER)) for t in texts]


def test_sharded_model_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    trusted, others = ([" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(n)] for n in (30, 20))
    others += ["", "zzzz ß語", "a"]
    rows = [(i, t, None, i < 30) for i, t in enumerate(trusted + others)] + [(99, None, None, False)]
    monkeypatch.setattr(perplexity, "GROUP_BYTES", 1000)
    monkeypatch.setattr(perplexity, "SHARD_BYTES", 900)
    got = {r.doc_id: r for r in perplexity.losses(spark.createDataFrame(rows, TEXTS + ", trusted boolean")).collect()}
    assert len(got) == len(rows) and got[99].loss == got[99].length == 0
    for i, expected in enumerate(plain_losses(trusted, others), 30):
        assert abs(got[i].loss - expected) <= perplexity.LOG_STEP / 2 * got[i].length + 1e-9, i
        assert got[i].length == len(others[i - 30].encode())


def prose(rng: random.Random, sentences: int = 20) -> str:
    subjects, verbs, objects = ["the old miller", "a young doctor", "our neighbour", "the captain"], ["carried", "sold", "painted"], [
        "two heavy boxes", "the red boat", "a bag of flour", "his best coat"]
    return " ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(objects)}.".capitalize() for _ in range(sentences))


def test_shuffled_words_repeated_words_and_foreign_junk_are_rejected(spark):
    rng = random.Random(6)
    good = [prose(rng) for _ in range(80)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[60:]]      # made up
    junk = ["".join(rng.choice("語文字漢書") for _ in range(200)) for _ in range(5)]      # made up
    rows = [(i, t, "en") for i, t in enumerate([*good, *shuffled, *junk, "the " * 300])]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.keep for r in perplexity.judge_quality(spark.createDataFrame(rows, TEXTS), labels).collect()}
    assert sum(kept[i] for i in range(60, 80)) >= 18
    assert not any(kept[i] for i in range(80, len(rows)))
