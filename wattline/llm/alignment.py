"""How the tokens of two tokenizers line up over a corpus.

Copies are found first: documents are shuffled by their full text, and each different text is
tokenized once by both tokenizers.  Token widths in bytes then give every token's end.  Where ends of
both sides meet, the text falls into groups; two tokens are linked where their bytes overlap.  A pair
of ids counts the documents that hold it linked, so a text's pairs weigh as much as it has copies.
The measures of each text are joined to the ids of all documents that have it.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.bpe import SPACES, WORDS, read_vocabulary, token_labels
from wattline.llm.frames import read_table, small_batches
from wattline.session import shared_dir

PIECE_MODEL = "piece_bpe_32k.model"
TEXTS_AT_ONCE = 500
KNOWN_PAIRS = 4_000_000      # pairs held in each task at most; beyond it they are joined
WAITING_PAIRS = 4_000_000    # counted pairs that a task holds before it adds them up
KNOWN_WORDS = 400_000        # tokenized words that a task remembers,
KNOWN_LENGTH = 100           # if they are no longer than this
PAIR = 1 << 24               # above all ids: a pair is one number, first id times this plus second id
MEASURES = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_best": "long", "count_sum": "long",
            "groups_sha256": "string"}


class Tokenizers(dict):
    """Both tokenizers; as a dictionary, it holds the ids of words met lately.

    A word begins with each space that follows a visible character.  No token of either side holds such
    a place, so words are tokenized alone.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        super().__init__()
        self.a = token_labels(vocabulary)[0]
        self.encoding = tiktoken.Encoding("first", pat_str=WORDS, special_tokens={}, mergeable_ranks={t: i for i, t in self.a.items()})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = [bytes([int(t[1:-1], 16)]) if self.pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.a_width, self.b_width = np.zeros(max(self.a) + 1, np.int64), np.array([len(t) for t in self.b])
        self.a_width[list(self.a)] = [len(t) for t in self.a.values()]
        across = any(re.search(f"[^{SPACES}▁]▁", t) for t in texts)
        seen, other = f"[^{SPACES}]", f"[{SPACES.replace(' ', '')}]"
        self.words = re.compile("(?s:.+)" if across else f"[{SPACES}]*{seen}+(?:{other}[{SPACES}]*{seen}*)*|[{SPACES}]+")

    def learn(self, words: list[str]) -> None:
        """Keep each word's ids by both as 32-bit integers, or nothing if a byte is lost or changed."""
        # The piece model puts a space before what it is given, but not before nothing.
        pieces = self.pieces.encode([word[1:] for word in words], num_threads=1)
        for word, b in zip(words, pieces):
            a, b = self.encoding.encode_ordinary(word), b or [self.pieces.piece_to_id("▁")]
            # The first one's tokens are bytes cut from the text, so only the pieces can differ from it.
            same = word.encode() == b"".join(map(self.b.__getitem__, b))
            self[word] = (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The ids of each text with one space before it."""
        words = [self.words.findall(" " + text) for text in texts]
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = list(set().union(*words).difference(self))
        self.learn(new)
        ids = [list(map(self.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self[word]
        return [None if None in text else (b"".join([a for a, _ in text]), b"".join([b for _, b in text])) for text in ids]


_loaded: dict[int, Tokenizers] = {}


def _tokenizers(files) -> Tokenizers:
    """Set up once in each Python process."""
    key = hash(files.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizers(*files.value)
    return _loaded[key]


def _lists(rows: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def _tokenize(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(files)
        for batch in batches:
            ids = both.encode(batch["text"].to_pylist())
            sound = pa.array([x is not None for x in ids], pa.bool_())
            ids = [x for x in ids if x is not None]
            yield pa.RecordBatch.from_arrays([batch["key"].filter(sound), batch["copies"].filter(sound),
                                              _lists([a for a, _ in ids]), _lists([b for _, b in ids])], ["key", "copies", "a", "b"])
    return run


class Alignment:
    """The tokens of a run of texts laid side by side, as if the texts were one.

    All texts end on both sides at once, so no group or link crosses from one to the next.
    """

    def __init__(self, batch: pa.RecordBatch, both: Tokenizers):
        (self.a, self.a_bounds), (self.b, self.b_bounds) = self._ids(batch["a"]), self._ids(batch["b"])
        a_end, b_end = np.cumsum(both.a_width[self.a]), np.cumsum(both.b_width[self.b])
        a_ends, b_ends = np.zeros((2, int(a_end[-1]) + 1 if len(a_end) else 1), bool)
        a_ends[a_end], b_ends[b_end] = True, True
        cuts = np.flatnonzero(a_ends | b_ends)
        of_a, of_b = a_ends[cuts], b_ends[cuts]
        # Between two cuts lie bytes of exactly one token on each side: one link.
        a_seen, b_seen = np.cumsum(of_a), np.cumsum(of_b)
        self.pairs = self.a[a_seen - of_a].astype(np.int64) * PAIR + self.b[b_seen - of_b]
        self.link_bounds = np.searchsorted(cuts, np.concatenate([[0], a_end])[self.a_bounds], "right")
        shared = of_a & of_b
        self.a_upto, self.b_upto = a_seen[shared], b_seen[shared]     # tokens up to the end of each group
        self.group_bounds = np.searchsorted(self.a_upto, self.a_bounds, "right")

    @staticmethod
    def _ids(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        bounds = column.offsets.to_numpy()
        return column.flatten().to_numpy(), bounds - bounds[0]

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links) of every different pair of each text, in this order."""
        text = np.repeat(np.arange(len(self.link_bounds) - 1), np.diff(self.link_bounds))
        key = np.sort(text * PAIR * PAIR + self.pairs)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        return *np.divmod(key[first], PAIR * PAIR), np.diff(np.append(first, len(key)))

    def digests(self, numbers: list[str], most: int) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``.

        ``numbers`` holds every id below ``most`` with a comma, then with a bar, then with a semicolon behind it.
        """
        groups = np.arange(len(self.a_upto))
        a_group = np.repeat(groups, np.diff(self.a_upto, prepend=0))
        b_group = np.repeat(groups, np.diff(self.b_upto, prepend=0))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        a, b = np.arange(len(self.a)), np.arange(len(self.b))
        order[a + np.concatenate([[0], self.b_upto])[a_group]] = self.a + most * (a + 1 == self.a_upto[a_group])
        order[b + self.a_upto[b_group]] = self.b + 2 * most * (b + 1 == self.b_upto[b_group])
        bounds = self.a_bounds + self.b_bounds
        return [sha256("".join(map(numbers.__getitem__, order[i:k].tolist()))[:-1].encode()).hexdigest()
                for i, k in zip(bounds[:-1], bounds[1:])]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _add_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = np.concatenate(pairs), np.concatenate(counts)
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count_pairs(files):
    """Documents that hold each pair, added up in the task before they are shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, pairs, counts = _tokenizers(files), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            text, pair, _ = Alignment(batch, both).counted()
            pairs.append(pair)
            counts.append(batch["copies"].to_numpy()[text])
            if sum(map(len, pairs)) > WAITING_PAIRS:
                total = _add_up(pairs, counts)
                pairs, counts = [total[0]], [total[1]]
                if len(total[0]) > WAITING_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(total[0]), pa.array(total[1])], ["pair", "n"])
                    pairs, counts = [total[0][:0]], [total[1][:0]]
        total = _add_up(pairs, counts)
        yield pa.RecordBatch.from_arrays([pa.array(total[0]), pa.array(total[1])], ["pair", "n"])
    return run


def _measure(files, known):
    """The measures of each text; those that need the pairs' counts stay 0 where ``known`` is missing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(files)
        most = max(len(both.a_width), len(both.b_width))
        numbers = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        for batch in batches:
            texts = Alignment(batch, both)
            best, total = np.zeros((2, len(batch)), np.int64)
            if known is not None:
                pairs, counts, highest = known.value
                at = np.searchsorted(pairs, texts.pairs)
                best, total = _sums(highest[at], texts.link_bounds), _sums(counts[at], texts.link_bounds)
            columns = [*map(np.diff, (texts.a_bounds, texts.b_bounds, texts.group_bounds, texts.link_bounds)), best, total]
            yield pa.RecordBatch.from_arrays([batch["key"], *(pa.array(c, pa.int64()) for c in columns),
                                              pa.array(texts.digests(numbers, most), pa.string())], ["key", *MEASURES])
    return run


def _text_pairs(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, pair, links = Alignment(batch, _tokenizers(files)).counted()
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(text)), pa.array(pair), pa.array(links)], ["key", "pair", "links"])
    return run


def read_tokenizers(spark: SparkSession, vocabulary: str | None = None, pieces: str | None = None):
    """Broadcast both tokenizers' files (a fixed few megabytes); default: those in $TOKENIZER_DIR."""
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return spark.sparkContext.broadcast((read_vocabulary(spark, vocabulary).value, file.read()))


def _text_key():
    return F.sha2(F.col("text").cast("binary"), 256)


def tokenized_texts(docs: DataFrame, files) -> DataFrame:
    """(key, copies, a, b): each different text once, with its ids by both tokenizers, stored in the shared folder."""
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(_text_key().alias("key"), "copies", "text")
    path = f"{shared_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    with small_batches(docs.sparkSession, TEXTS_AT_ONCE):
        (texts.mapInArrow(_tokenize(files), "key string, copies long, a array<int>, b array<int>")
         .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def token_pairs(tokens: DataFrame, files) -> DataFrame:
    """(pair, n, highest): documents that hold each linked pair, and whether no pair of its first id has more."""
    with small_batches(tokens.sparkSession, TEXTS_AT_ONCE):
        pairs = tokens.mapInArrow(_count_pairs(files), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    first = F.floor(F.col("pair") / PAIR)
    top = pairs.groupBy(first.alias("first")).agg(F.max("n").alias("top"))     # at most one row per id of the vocabulary
    return (pairs.withColumn("first", first).join(F.broadcast(top), "first")
            .select("pair", "n", (F.col("n") == F.col("top")).alias("highest")))


def align_documents(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None,
                    known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Per document: its tokens by both tokenizers, their groups and links, and how common the links are.

    A byte-level vocabulary (a) meets a piece model (b); both see the text with one space before it.
    ``n_best`` counts the links that no other link of the same first id surpasses in documents, and
    ``count_sum`` adds up the documents of all links.  One row per input row; repeated rows are copies.
    A text that is null, empty or not kept byte for byte by both has no tokens: zeros and an empty
    digest.  Long texts are worked on whole.  Other columns are ignored.
    """
    spark, files = docs.sparkSession, read_tokenizers(docs.sparkSession, vocabulary, pieces)
    tokens = tokenized_texts(docs.select("text"), files)
    pairs = token_pairs(tokens, files)
    schema = "key string, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    with small_batches(spark, TEXTS_AT_ONCE):
        if pairs.limit(known_pairs + 1).count() <= known_pairs:
            table = pairs.orderBy("pair").toArrow()
            known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table.column_names))
            measures = tokens.mapInArrow(_measure(files, known), schema).checkpoint()
        else:
            common = (tokens.mapInArrow(_text_pairs(files), "key string, pair long, links long").join(pairs, "pair").groupBy("key")
                      .agg(F.sum(F.when(F.col("highest"), F.col("links")).otherwise(0)).alias("n_best"),
                           F.sum(F.col("links") * F.col("n")).alias("count_sum")))
            measures = (tokens.mapInArrow(_measure(files, None), schema).drop("n_best", "count_sum").join(common, "key")
                        .checkpoint())
    none = {"long": F.lit(0), "string": F.lit("")}
    return (docs.select(F.col("doc_id").cast("long"), _text_key().alias("key")).join(measures, "key", "left")
            .select("doc_id", *(F.coalesce(name, none[kind]).alias(name) for name, kind in MEASURES.items())))


def compare_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of both tokenizers over all documents."""
    return align_documents(read_table(spark, sf_dir, "documents"))
