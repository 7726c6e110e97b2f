"""Finds secrets: well-known forms by pattern, others by a linear-chain conditional random field.

The field tags every token as begin, inside or outside of a secret from its shape, the words before
it and what the file looks like; Viterbi decoding finds the best tags.  A text falls into chains at
line ends and marks; chains in which no token can outweigh being outside need no decoding.  From the
weights follows up to which length an ordinary word can't do so: such words are skipped unseen.
Training takes the pattern matches of a bounded sample of documents as labels.  A secret need not
hold digits, so each match is also shown with letters in their place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import read_table

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

TOKEN = re.compile(r"[^\s\"'`<>(),;]+")
BREAK = re.compile(r"[^\S \t]|[`<>(),;]")         # ends a chain
LETTER, SMALL = "A-Za-zÀ-ÖØ-öø-ÿ", "a-zß-öø-ÿ"
WORDS = "(?i:pass|pwd|secret|token|key|auth|bearer|credential|private)"
LEADING_WORD = re.compile(WORDS)
LEADING = re.compile(WORDS + r"[^\s]{0,12}[\s\"'`:=(]{0,6}$")
NAMED = re.compile(WORDS + r"[^\s:=]{0,12}[:=].")
LETTERS = str.maketrans("0123456789", "QzXkVwJyKq")
PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "ghs_", "sk_", "sk-", "pk_", "rk_", "xoxb-", "xoxp-", "AIza", "eyJ", "glpat-", "SG.")
OUTSIDE, BEGIN, INSIDE = range(3)
LONGEST_CHAIN = 4096         # longer chains are decoded in parts of so many tokens
SAMPLED_DOCUMENTS = 4000     # about so many documents train the field
SAMPLED_CHAINS = 20_000      # and at most so many pieces of their chains
PIECE = 8                    # tokens in such a piece
PLAIN_PIECES = 16            # one in so many pieces without digits, secrets or leading words is taken
CACHED_TOKENS = 1 << 16
STEPS, RATE, DECAY = 150, 0.2, 1e-3


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the well-known forms."""
    low, out = text.lower(), []
    if any(w in low for w in KEYWORDS):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(*KINDS, 'tagged')[k]}:{s}:{e}" for s, k, e in spans)


def _shape(token: str) -> list[float]:
    """What the field sees in a token itself."""
    named, token = (":" in token or "=" in token) and bool(NAMED.search(token)), token.strip(".:=")
    n = max(1, len(token))
    entropy = -sum(c / n * math.log2(c / n) for c in map(token.count, set(token)))
    upper = lower = digit = switches = rises = 0
    if not (token.isalpha() and token[1:].islower()):        # ordinary words have none of these
        upper, lower, digit = (sum(map(f, token)) for f in (str.isupper, str.islower, str.isdigit))
        kinds = ["d" if c.isdigit() else "a" if c.isalpha() else "." for c in token]
        switches = sum(a != b for a, b in zip(kinds, kinds[1:])) / n
        rises = sum(a.islower() and b.isupper() for a, b in zip(token, token[1:]))
    return [1, n >= 12, n >= 20, n >= 32, n > 200, entropy / 5, entropy > 3.2, switches, digit == n, digit / n > 0.5, digit > 0,
            bool(upper and lower and digit), rises > 1, rises / n, all(c in "0123456789abcdefABCDEF" for c in token),
            token.startswith(PREFIXES), "@" in token or "://" in token, token.count(".") > 1, not token.isascii(), named]


SHAPES = len(_shape(""))     # features of the token; three more tell what stands around it


def chains(text: str, first: int = 0, last: int | None = None) -> Iterator[tuple[list[tuple[int, int]], list[tuple[bool, bool]]]]:
    """Tokens that follow each other between two places of a text, each with whether a leading word and
    whether a quotation mark stands before it."""
    last = len(text) if last is None else last
    leading, at, end = [m.start() for m in LEADING_WORD.finditer(text, max(0, first - 64), last)], 0, 0
    spans: list[tuple[int, int]] = []
    before: list[tuple[bool, bool]] = []
    for m in TOKEN.finditer(text, first, last):
        start = m.start()
        if spans and (text[end:start] != " " and text[end:start].strip(" \t\"'") or len(spans) >= LONGEST_CHAIN):
            yield spans, before
            spans, before = [], []
        while at < len(leading) and leading[at] < start:
            at += 1
        led = at > 0 and leading[at - 1] > start - 48 and LEADING.search(text[max(0, start - 32):start]) is not None
        end = m.end()
        spans.append((start, end))
        before.append((led, start > 0 and text[start - 1] in "\"'"))
    if spans:
        yield spans, before


def _code(text: str) -> float:
    """How much the text looks like code or settings, up to 1."""
    return min(1, 50 * sum(map(text.count, "=;{}")) / max(1, len(text)))


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Best tags of a chain; it stands between outside tokens."""
    best, back = scores[0] + moves[OUTSIDE], []
    for row in scores[1:]:
        total = best[:, None] + moves
        back.append(total.argmax(0))
        best = total.max(0) + row
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _allowed(moves: np.ndarray) -> np.ndarray:
    """Inside follows only begin or inside."""
    moves = moves.copy()
    moves[OUTSIDE, INSIDE] = -1e4
    return moves


def train(examples: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights [feature, tag] and moves [tag, tag] of greatest likelihood, by gradient ascent."""
    width = examples[0][0].shape[1] if examples else SHAPES + 3
    weights, moves = np.zeros((width, 3)), np.zeros((3, 3))
    weights[0, OUTSIDE] = 2.0
    by_length: dict[int, list] = {}
    for x, y in examples:
        by_length.setdefault(len(y), []).append((x, y))
    groups = [(np.stack([x for x, _ in g]), np.stack([y for _, y in g])) for g in by_length.values()]
    speed = [np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)]
    for _ in range(STEPS if examples else 0):
        slope = [-DECAY * len(examples) * weights, -DECAY * len(examples) * moves]
        step = _allowed(moves)
        for x, y in groups:
            n, length = y.shape
            scores = x @ weights
            forward, backward = [scores[:, 0] + step[OUTSIDE]], [np.tile(step[:, OUTSIDE], (n, 1))]
            for t in range(1, length):
                forward.append(_lse(forward[-1][:, :, None] + step, 1) + scores[:, t])
                backward.append(_lse(step[None] + (backward[-1] + scores[:, length - t])[:, None, :], 2))
            backward.reverse()
            total = _lse(forward[-1] + backward[-1], 1)
            padded = np.pad(y, ((0, 0), (1, 1)))
            np.add.at(slope[1], (padded[:, :-1], padded[:, 1:]), 1)
            for t in range(length):
                tags = np.exp(forward[t] + backward[t] - total[:, None])
                slope[0] += x[:, t].T @ (np.eye(3)[y[:, t]] - tags)
                if t:
                    pair = forward[t - 1][:, :, None] + step + (scores[:, t] + backward[t])[:, None, :]
                    slope[1] -= np.exp(pair - total[:, None, None]).sum(0)
                else:
                    slope[1][OUTSIDE] -= tags.sum(0)
            slope[1][:, OUTSIDE] -= tags.sum(0)
        for value, g, s in zip((weights, moves), slope, speed):
            s += g * g
            value += RATE * g / np.sqrt(s)
    return weights, _allowed(moves)


def _pieces(text: str) -> Iterator[tuple[list[list[float]], list[int]]]:
    """Features and tags of the parts of a text that train the field."""
    secret, code = [(s, e) for s, _, e in find_patterns(text)], _code(text)
    for spans, before in chains(text):
        hit = [any(s < e2 and s2 < e for s2, e2 in secret) for s, e in spans]
        for i in range(0, len(spans), PIECE):
            tokens, tags, around = [text[s:e] for s, e in spans[i:i + PIECE]], hit[i:i + PIECE], before[i:i + PIECE]
            plain = not any(tags) and not any(led for led, _ in around) and not re.search("[0-9]", "".join(tokens))
            if plain and crc32(" ".join(tokens).encode("utf-8", "replace")) % PLAIN_PIECES:
                continue
            y = [OUTSIDE if not t else INSIDE if k and tags[k - 1] else BEGIN for k, t in enumerate(tags)]
            yield [[*_shape(t), *b, code] for t, b in zip(tokens, around)], y
            lettered = [t.translate(LETTERS) if secret else t for t, secret in zip(tokens, tags)]
            if lettered != tokens:
                yield [[*_shape(t), *b, code] for t, b in zip(lettered, around)], y


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = [(np.array(x, float).ravel(), y) for text in batch["text"] for x, y in _pieces(text.as_py())]
        yield pa.RecordBatch.from_arrays([pa.array([crc32(x.tobytes()) for x, _ in pieces], pa.int64()),
                                          pa.array([x for x, _ in pieces], pa.list_(pa.float64())),
                                          pa.array([y for _, y in pieces], pa.list_(pa.int64()))], ["draw", "x", "y"])


def ordinary_words(weights: np.ndarray, rest: float) -> tuple[int, np.ndarray]:
    """Up to how many letters a word of small letters speaks against every secret, and how much it at most
    speaks for beginning one and for lying inside one.

    This holds for words with a letter beyond f; ``rest`` is what their surroundings can at most add.
    """
    over, known = weights[:SHAPES, 1:] - weights[:SHAPES, [OUTSIDE]], np.full(2, -np.inf)
    for n in range(1, 64):
        shape, most = np.zeros((2, SHAPES))
        shape[:4] = 1, n >= 12, n >= 20, n >= 32
        most[[5, 6, 18]] = np.log2(n) / 5, np.log2(n) > 3.2, 1               # entropy, not ASCII
        top = shape @ over + most @ np.maximum(over, 0) + rest
        if top.max() >= 0:
            return n - 1, known
        known = np.maximum(known, top)
    return 63, known


def finder(model: tuple[np.ndarray, np.ndarray]) -> Callable[[str], tuple[list, list]]:
    """A function that gives the spans (start, kind, end) of the patterns in a text, and those of the
    field that reach beyond each of them."""
    weights, moves = model
    over = weights[:, 1:].max(1) - weights[:, OUTSIDE]       # what a feature can at most speak for a secret
    bonus = 2 * max(0.0, float(moves.max() - moves[OUTSIDE, OUTSIDE]))
    length, (word_begins, word_inside) = ordinary_words(weights, bonus + max(0.0, over[-1]))
    token = TOKEN.pattern[:-1]
    # All tokens but ordinary words, which may end with a full stop and follow no quotation mark.
    ordinary = rf"(?!(?<![\"'])(?![A-Fa-f]+\.?(?!{token}))[{LETTER}][{SMALL}]{{0,{length - 1}}}\.?(?!{token}))" if length else ""
    unusual = re.compile(rf"(?<!{token}){ordinary}{token}+")

    @lru_cache(CACHED_TOKENS)
    def score(token: str) -> tuple[float, ...]:
        tags = np.array(_shape(token), float) @ weights[:SHAPES]
        return *(tags[1:] - tags[OUTSIDE]).tolist(), *tags.tolist()

    def doubtful(text: str, rest: float) -> list[int]:
        """Places in all chains that may hold a secret: where the tokens up to there can outweigh being outside,
        and behind leading words."""
        places, run, end = [], -math.inf, 0
        for m in unusual.finditer(text):
            begins, inside = score(m[0])[:2]
            start = m.start()
            between = text[end:start]
            if between != " ":
                run = -math.inf if BREAK.search(between) else run
                if TOKEN.search(between):                    # ordinary words, at least one
                    run = max(run + word_inside, word_begins)
            run = max(begins, run + inside) + rest + (start > 0 and text[start - 1] in "\"'") * max(0.0, over[SHAPES + 1])
            end = m.end()
            if run >= 0:
                places.append(start)
        for m in LEADING_WORD.finditer(text):
            places += [t.start() for t in TOKEN.finditer(text, m.end(), min(len(text), m.start() + 48))
                       if LEADING.search(text[max(0, t.start() - 32):t.start()])]
        return sorted(places)

    def parts(text: str, rest: float) -> Iterator[tuple[int, int]]:
        """The stretches between two breaks that hold a doubtful place."""
        done = 0
        for place in doubtful(text, rest):
            if place >= done:
                first = max((m.end() for m in BREAK.finditer(text, done, place)), default=done)
                after = BREAK.search(text, place)
                done = after.start() if after else len(text)
                yield first, done

    def find(text: str) -> tuple[list, list]:
        found, more, code = find_patterns(text), [], _code(text)
        rest = bonus + code * over[-1]
        for spans, before in (chain for part in parts(text, rest) for chain in chains(text, *part)):
            scores = [score(text[s:e]) for s, e in spans]
            if all(max(x[:2]) + rest + led * over[SHAPES] + quoted * over[SHAPES + 1] < 0 for x, (led, quoted) in zip(scores, before)):
                continue
            start = end = None
            table = np.array(scores)[:, 2:] + np.array(before, float) @ weights[SHAPES:-1] + code * weights[-1]
            for (s, e), tag in zip([*spans, (0, 0)], [*viterbi(table, moves), OUTSIDE]):
                if start is not None and tag != INSIDE:
                    more.append((start, 3, end))
                    start = None
                if tag != OUTSIDE:
                    start, end = s if start is None else start, e
        return found, [t for t in more if not any(s <= t[0] and t[2] <= e for s, _, e in found)]
    return find


def _scan(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(model)
        for batch in batches:
            counts, base, spans = [], [], []
            for text in batch["text"]:
                found, more = find(text.as_py() or "")
                counts.append([sum(k == kind for _, k, _ in found) for kind in range(len(KINDS))])
                base.append(_joined(found))
                spans.append(_joined(sorted(found + more)))
            table = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(table[:, k]) for k in range(len(KINDS))), pa.array(base, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])
    return run


def _drawn(texts: DataFrame, count: int) -> DataFrame:
    """About ``count`` texts, drawn by their hash: the same ones in every run, wherever they lie."""
    draw = F.xxhash64("text")
    last = texts.select(draw.alias("draw")).orderBy("draw").limit(count).agg(F.max("draw")).first()[0]
    return texts.where(draw <= F.lit(last))


def fit(texts: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on about ``sampled`` documents, three in four of them with something like a secret."""
    likely = F.col("text").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}") | F.col("text").contains("=")
    short = texts.where(F.length("text") < 50_000).select("text")
    sample = _drawn(short.where(likely), sampled - sampled // 4).union(_drawn(short.where(~likely), sampled // 4))
    rows = (sample.distinct().mapInArrow(_examples, "draw long, x array<double>, y array<long>")
            .orderBy("draw", "y", "x").limit(SAMPLED_CHAINS).toPandas())
    return train([(np.reshape(x, (len(y), -1)), np.array(y)) for x, y in zip(rows.x, rows.y)])


def secret_spans(docs: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every document.

    ``spans`` lists kind:start:end in code points in the order of their places; what the field
    found is ``tagged``, and may overlap a pattern that covers only a part of it.  A null text counts as
    empty; repeated rows are each returned; other columns are ignored.  About ``sampled`` documents train the field.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return (texts.mapInArrow(_scan(fit(texts, sampled)), "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"))


def redacted(docs: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """The documents with every secret in ``text`` replaced; a null text stays null, other columns stay as they are."""
    model = fit(docs.select("text"), sampled)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder(model)
        for texts in batches:
            yield texts.map(lambda t: redact(t, _joined(sum(find(t), []))), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def redact(text: str | None, spans: str) -> str:
    """The text with every secret replaced by ``[SECRET]``."""
    text, out, at = text or "", [], 0
    for start, end in sorted((int(s), int(e)) for _, s, e in (x.split(":") for x in spans.split(",") if x)):
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(read_table(spark, sf_dir, "documents"))
