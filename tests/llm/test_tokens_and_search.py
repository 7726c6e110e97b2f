"""Fill-in-the-middle, tokenizer alignment and neighbour search against plain versions, odd rows among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import alignment, bpe, fill_middle, nearest

SCHEMA = "lang string, doc_id long, text string, n int, key string, copies int, links int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    parts = ["the", "Wort", " ", "  ", "\n", "\r\n", ");\r", "\x1c", "\xa0", "é", "日本", "😀", "12", "'s", "<|endoftext|>", "<s>", "\0"]
    some = ["".join(rng.choice(parts) + rng.choice(" .") for _ in range(rng.randint(1, 40))) for _ in range(40)]
    odd = [None, "", " ", "x", "<P>", "a <S> b", "a▁b", "ab1 " * 30_000, "z" * 20_000, " " * 3000]
    return [(i, t) for i, t in enumerate(odd + some + some[:5] * 3)] + [(12, some[7]), (12, some[7]), (12, "other")]


def frame(spark, rows):
    return spark.createDataFrame([("x", i, t, 1, "k", 7, None) for i, t in rows], SCHEMA)


def middle_filled(i: int, text: str | None) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    n, digest = len(units), sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, n, "plain", None, None, text or ""
    return (i, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else (i, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_middles_are_moved_and_restored(spark, texts):
    def hashed(text):
        return sha256(text.encode()).hexdigest()
    docs = frame(spark, texts)
    expected = [middle_filled(i, t) for i, t in texts]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_middle.rearranged(docs).collect())) == Counter(expected)
    assert Counter(map(tuple, fill_middle.round_trips(docs).collect())) == Counter(
        (*row[:5], hashed(row[5]), hashed(text or "")) for row, (_, text) in zip(expected, texts))


def test_documents_without_id_stay_plain(spark):
    assert [tuple(r) for r in fill_middle.rearranged(frame(spark, [(None, "some text")])).collect()] == [
        (None, 3, "plain", None, None, "some text")]
    assert fill_middle.round_trips(frame(spark, [])).count() == 0


def aligned(texts: list[str | None]) -> list[tuple]:
    """Every pair of tokens compared by their byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    label = bpe._visible_bytes()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, read):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(read(i))))
        return out
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = lambda i: bytes(label[c] for c in first.id_to_token(i))
        if not text or b"".join(map(piece, b)) != (" " + text).encode() or b"".join(map(a_bytes, a)) != (" " + text).encode():
            found.append(None)
            continue
        a, b = spans(a, a_bytes), spans(b, piece)
        links, k = [], 0
        for i, start, end in a:
            while b[k][2] <= start:
                k += 1
            links += [(i, j) for j, s, _ in b[k:k + end - start + 1] if s < end]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)] if len(a) < 3000 else None
        found.append((len(a), len(b), len(cuts), links, groups))
    count = Counter(pair for one in found if one for pair in set(one[3]))
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if one is None else
            (*one[:3], len(one[3]), sum(count[p] == best[p[0]] for p in one[3]), sum(count[p] for p in one[3]),
             one[4] and sha256(";".join("|".join(map(",".join, g)) for g in one[4]).encode()).hexdigest()) for one in found]


@pytest.mark.parametrize("known", [alignment.KNOWN_PAIRS, 1])
def test_alignment_equals_all_pairs_of_tokens(spark, texts, known):
    expected = aligned([t for _, t in texts])
    got = [tuple(r) for r in alignment.align_documents(frame(spark, texts), known_pairs=known).collect()]
    short = {i for (i, _), row in zip(texts, expected) if row[6] is not None}

    def kept(i, row):
        return (i, *row) if i in short else (i, *row[:6])
    assert Counter(kept(r[0], r[1:]) for r in got) == Counter(kept(i, row) for (i, _), row in zip(texts, expected))
    assert sum(row[0] == 0 for row in expected) == 3       # null, empty, and one with the piece model's own space sign


def test_alignment_of_no_documents(spark):
    assert alignment.align_documents(frame(spark, [])).count() == 0


def test_waiting_pairs_are_added_up_in_parts(spark, texts, monkeypatch):
    whole = alignment.align_documents(frame(spark, texts)).collect()
    monkeypatch.setattr(alignment, "WAITING_PAIRS", 50)
    assert sorted(alignment.align_documents(frame(spark, texts)).collect()) == sorted(whole)


VECTORS = "label string, vec_id long, embedding array<float>, key string, score double, ids string"


def vectors(spark, rows):
    return spark.createDataFrame([("x", i, v, "k", 1.0, None) for i, v in rows], VECTORS)


def test_neighbours_equal_a_full_scan(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    table = [(i, (base[i % 40] + 0.4 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    same = table[5][1]
    table += [(i, same) for i in range(3000, 3600)]        # a large group of copies
    sound = np.array([v for _, v in table], float)
    sound /= np.linalg.norm(sound, axis=1, keepdims=True)
    odd = [(4000, None), (4050, [0.0] * 16), (4100, [None, 1.0]), (4150, [float("nan")] * 16), (4200, [1.0, 2.0]), (4201, [2.0, 1.0]), (None, same)]
    found = nearest.nearest_vectors(vectors(spark, table + odd), F.col("vec_id") % 50 == 0, shard_vectors=1000).toPandas()
    near = {q: g.sort_values("rank") for q, g in found.groupby("query_id")}
    assert set(near) == {*range(0, 3600, 50), 4200}
    assert near[4200]["vec_id"].tolist() == [4201]         # only vectors of its own length are near
    hits = 0
    for q in range(0, 3600, 50):
        score = sound @ sound[q]
        score[q] = -2
        top = np.lexsort((np.arange(3600), -np.round(score, 12)))[:5]
        assert near[q]["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(near[q]["score"], score[near[q]["vec_id"]], atol=1e-12)
        hits += len(set(top) & set(near[q]["vec_id"]))
        if q >= 3000:
            assert near[q]["vec_id"].tolist() == [i for i in (5, *range(3000, 3007)) if i != q][:5]
    assert hits >= 0.95 * 5 * 72


def test_search_without_queries_or_vectors(spark):
    assert nearest.nearest_vectors(vectors(spark, []), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest.nearest_vectors(vectors(spark, [(1, [1.0])]), F.col("vec_id") % 50 == 0).count() == 0
    one = vectors(spark, [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1.0, 1.0])])        # a repeated row is no neighbour
    assert [(r.query_id, r.vec_id) for r in nearest.nearest_vectors(one, F.col("vec_id") == 0).collect()] == [(0, 3)]


def test_control_characters_are_no_white_space(spark):
    texts = ["a!\x1c b", "x\x1d\x1e\x1f", " \x85\xa0 \x1c", "\x1c\x1c end\n\n\x1f"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    got = {r.doc_id: r.ids for r in bpe.encode(frame(spark, list(enumerate(texts)))).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
