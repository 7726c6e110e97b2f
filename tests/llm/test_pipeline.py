"""The corpus pipeline over a small folder of made-up documents with odd rows among them."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from tests.llm.test_quality import prose
from wattline.llm.frames import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder(spark, path: str, rows: list[tuple], bad=()) -> str:
    texts = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
    spark.createDataFrame(texts, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i, t, *_ in rows if t and i is not None and i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(40)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = [(i, t, "en", "web") for i, t in enumerate(prose)]
    rows += [(100, prose[0], "en", "web"), (101, prose[1] + " more", "en", None),                    # copies
             (102, f"{prose[2][:300]} {passage}", "en", "web"), (103, f"{prose[3][:300]} {passage}", None, "web"),
             (104, prose[4] + " password = kX81vQmR7tYp", "en", "web"),                             # made up
             (105, None, None, None), (106, "", "en", "web"), (107, " \n", "en", "web"), (108, "z" * 600_000, "de", "web"),
             (109, "two words", "en", "web"), (109, "two words", "en", "web")]
    path = folder(spark, str(tmp_path / "corpus"), rows)
    docs, kept = read_table(spark, path, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, path).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == spark.createDataFrame([], DOCUMENTS).dtypes, name
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good, single, cut, clean = kept.values()
    assert len(set(good) & set(range(40))) >= 36                      # clean prose stays
    assert not {100, 101} & set(single) and {0, 1} & set(good) <= set(single)
    if {102, 103} <= set(cut):
        assert passage in cut[102] and passage not in cut[103]
    assert all("kX81vQmR7tYp" not in (t or "") for t in clean.values())
    packed = corpus_pipeline.run(spark, path).toPandas()
    assert set(packed.doc_id) == set(clean)
    lengths = packed.groupby("sequence_id").length.sum()
    assert lengths.max() <= 1024 and (packed.groupby(["doc_id"]).piece.min() == 0).all()


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, str(tmp_path / "none"), [])).count() == 0


def test_first_stage_drops_shuffled_and_repeated_words(spark, tmp_path):
    rng = random.Random(6)
    good = [prose(rng) for _ in range(80)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[:10]]      # made up
    rows = [(i, t, "en", "web") for i, t in enumerate(good)] + [(100 + 2 * i, t, "en", "web") for i, t in enumerate([*shuffled, "the " * 300])]
    path = folder(spark, str(tmp_path / "corpus"), rows)
    kept = {r.doc_id for r in corpus_pipeline.keep_good_text(spark, read_table(spark, path, "documents"), path).collect()}
    assert len(kept & set(range(80))) >= 75 and max(kept) < 100


def test_first_stage_learns_from_good_and_bad_labels(spark, tmp_path):
    rng = random.Random(7)
    good = [prose(rng) for _ in range(80)]
    bad = [re.sub("(^|(?<=[.] ))(The old miller|A young doctor|Our neighbour)", "The captain", prose(rng)) for _ in range(40)]
    rows = [(i, t, "en", "web") for i, t in enumerate([*good, *bad, None, " "])]      # made up: the bad ones' phrases are usual in good text
    path = folder(spark, str(tmp_path / "corpus"), rows, bad=range(80, 120))
    kept = {r.doc_id for r in corpus_pipeline.keep_good_text(spark, read_table(spark, path, "documents"), path).collect()}
    assert len(kept & set(range(80))) >= 75 and not kept & set(range(80, 120)) and {120, 121} <= kept
