"""Finds personal data, and the terms that give it away, by what the whole corpus tells about them.

Addresses and numbers (the protected entities) are found by their form.  A term that keeps turning
up beside one entity, and hardly anywhere else, reveals it even when the entity itself is removed.
How much it reveals is the pointwise mutual information of term and entity as a share of the
entity's own information content: 1 means that the term identifies the entity.  Terms above the
disclosure threshold are generalised, and removed where they reveal nearly everything.  All counts
are of different texts, and a term must stand beside the entity in several different contexts, so a
copied document neither gives anything away by being copied nor hides what others give away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import BROADCAST_ROWS, join_by_size, read_table
from wattline.llm.text import chunks, word_hashes

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

WORD = re.compile(r"[^ \t-\r]+")

CONTEXT_WORDS = 8            # on either side of an entity
LEAST_CONTEXTS = 3           # different contexts in which a term must stand beside an entity
GENERALISE, REMOVE = 0.85, 0.97


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain, in time proportional to the text."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data in the order of kinds, then places."""
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _joined(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[k]}:{s}:{e}" for k, s, e in spans)


def _inside_word(text: str, at: int) -> bool:
    """Whether a word goes on across this place."""
    return 0 < at < len(text) and WORD.fullmatch(text[at - 1:at + 1]) is not None


def _contexts(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Each entity with the words around it, entities and numbers left out."""
    reach, out = 40 * CONTEXT_WORDS, []
    for _, start, end in spans:
        first, last = max(0, start - reach), end + reach
        before, after = WORD.findall(text[first:start].translate(FOLD)), WORD.findall(text[end:last].translate(FOLD))
        before, after = before[_inside_word(text, first):], after[:len(after) - _inside_word(text, last)]
        words = sorted({w for w in before[-CONTEXT_WORDS:] + after[:CONTEXT_WORDS] if len(w) > 2 and not re.search(r"[0-9@]", w)})
        out.append({"entity": text[start:end].translate(FOLD), "terms": words})
    return out


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, spans, contexts = [], [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            found = find_entities(text)
            counts.append([sum(k == kind for k, _, _ in found) for kind in range(len(KINDS))])
            spans.append(_joined(found, KINDS))
            contexts.append(_contexts(text, found))
        table = np.array(counts, np.int64).reshape(-1, len(KINDS))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["same"], *(pa.array(table[:, k]) for k in range(len(KINDS))), pa.array(spans, pa.string()),
             pa.array(contexts, pa.list_(pa.struct([("entity", pa.string()), ("terms", pa.list_(pa.string()))])))],
            ["doc_id", "same", *(f"n_{k}" for k in KINDS), "base", "contexts"])


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in chunks(batch["term"]):
            _, words = word_hashes(data, offsets)
            yield pa.RecordBatch.from_arrays([batch["term"].slice(row, len(words)), pa.array(words.view(np.int64))], ["term", "word"])


def _count_words(wanted):
    """The weight of the texts in which each word stands; only the wanted ones where their list is short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch["weight"].to_numpy()
            for row, data, offsets in chunks(batch["text"]):
                owner, words = word_hashes(data, offsets)
                if wanted is not None:
                    mine = np.isin(words, wanted.value)
                    owner, words = owner[mine], words[mine]
                order = np.lexsort((owner, words))
                owner, words = owner[order], words[order]
                new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])])[:len(words)]
                found, place = np.unique(words[new], return_inverse=True)
                n = np.bincount(place, weight[row + owner[new]], len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.float64())], ["word", "n"])
    return run


def disclosing_terms(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of terms that reveal an entity; disclosure runs up to 1.

    Both tables name equal texts by equal values of ``same``; each of n copies weighs 1/n.
    """
    places = (contexts.select("same", F.explode("contexts").alias("c")).select("same", "c.entity", "c.terms", F.xxhash64("c.terms").alias("context"))
              .groupBy("entity", "context", "same").agg(F.first("terms").alias("terms")))
    together = (places.select("entity", "context", "same", F.explode("terms").alias("term")).groupBy("entity", "term")
                .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("same").alias("together"))
                .where(F.col("contexts") >= LEAST_CONTEXTS).checkpoint())
    words = together.select("term").distinct().mapInArrow(_hash_terms, "term string, word long").checkpoint()
    few = words.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    wanted = texts.sparkSession.sparkContext.broadcast(
        np.array([r.word for r in words.collect()], np.int64).view(np.uint64)) if few else None
    copies = contexts.groupBy("same").agg(F.count("*").alias("n")).where("n > 1").select("same", (1 / F.col("n")).alias("weight")).checkpoint()
    weighted = join_by_size(texts, copies, "same", "left").select("text", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    seen = weighted.mapInArrow(_count_words(wanted), "word long, n double").groupBy("word").agg(F.round(F.sum("n")).alias("everywhere"))
    entities = places.groupBy("entity").agg(F.countDistinct("same").alias("alone"))
    documents = contexts.select("same").distinct().count()
    information = -F.log2(F.least("alone", F.lit(documents)) / F.lit(documents + 1))
    share = F.least(F.col("together") / F.col("everywhere"), F.lit(1.0))
    return (together.join(words, "term").join(seen, "word").join(entities, "entity")
            .select("entity", "term", (1 + F.log2(share) / information).alias("disclosure")).where(F.col("disclosure") >= GENERALISE))


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the disclosing terms of a document stand; kind 4 is generalised, kind 5 removed."""
    for batch in batches:
        out = []
        for text, terms in zip(batch["text"], batch["terms"].to_pylist()):
            level = {t["term"]: 5 if t["disclosure"] >= REMOVE else 4 for t in terms}
            found = [(level[w], *m.span()) for m in WORD.finditer(text.as_py() or "") if (w := m[0].translate(FOLD)) in level]
            out.append(_joined(sorted(found), (*KINDS, "generalise", "remove")))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.string())], ["doc_id", "more"])


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    ``spans`` lists kind:start:end in code points: the entities by kind and place, then terms to
    generalise, then terms to remove.  A null text counts as empty; rows without a doc_id get their
    entities only; repeated rows are each returned.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("same"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = texts.mapInArrow(_find, f"doc_id long, same long, {counts}, base string, contexts array<struct<entity: string, terms: array<string>>>").checkpoint()
    terms = disclosing_terms(texts, found)
    marked = (found.where("doc_id is not null").select("doc_id", F.explode("contexts.entity").alias("entity")).distinct().join(terms, "entity")
              .groupBy("doc_id", "term").agg(F.max("disclosure").alias("disclosure"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("term", "disclosure")).alias("terms")).checkpoint())
    more = (join_by_size(texts, marked, "doc_id", "inner").select("doc_id", "text", "terms")
            .mapInArrow(_locate, "doc_id long, more string").dropDuplicates(["doc_id"]).checkpoint())
    return (join_by_size(found.drop("contexts"), more, "doc_id", "left")
            .select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"),
                    F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.col("more") != "", F.col("more"))).alias("spans")))


def sanitise(text: str | None, spans: str) -> str:
    """The text without what ``spans`` marks: removed terms go, everything else is replaced by its kind."""
    text, out, at = text or "", [], 0
    for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)):
        if start >= at:
            out += [text[at:start], "" if kind == "remove" else "[TERM]" if kind == "generalise" else f"[{kind.upper()}]"]
            at = end
    return "".join([*out, text[at:]])


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that would reveal it."""
    return personal_spans(read_table(spark, sf_dir, "documents"))
