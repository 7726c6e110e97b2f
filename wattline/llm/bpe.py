"""Byte-pair tokenization by an automaton compiled from the merge list.

The automaton runs over tokens: it accepts exactly the token sequences that merging gives.
It starts with one state and an arc for every byte.  Each merge (u, v) -> x adds a gadget:
a state for x with the arcs that v's state has, an arc x beside every arc u, and no arc v
after u any more.  A state is thus named by the token that leads to it, and the gadgets are
kept as tables of when and from which tokens each token was made, so that an arc is looked
up instead of stored for every pair of tokens.

A word is encoded from left to right: at each byte exactly one token ends that continues the
accepted sequence before it.  Made deterministic over bytes, a state is the set of tokens begun
and the token before each; transitions are tabled when first met.  Decoding emits the labels (bytes) of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import read_table

#: The split pattern, and the same for texts of Latin characters only, spelled out for a faster engine.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"      # Python's own \\s takes U+001C to U+001F too
LATIN_WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|"
                         rf"[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
NOT_LATIN = re.compile("[^\0-ɏ]")
KNOWN_WORDS = 400_000        # encoded words that a task remembers
KNOWN_TRANSITIONS = 600_000
VOCABULARY = "byte_bpe_50k.json"


def _visible_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_labels(vocabulary: str) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes of every ordinary token, and the ids of the special ones."""
    file, byte = json.loads(vocabulary), _visible_bytes()
    special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    return {i: bytes(byte[c] for c in token) for token, i in file["model"]["vocab"].items() if token not in special}, special


class Automaton(dict):
    """Encodes words; as a dictionary, it holds the ids of words met lately."""

    def __init__(self, vocabulary: str):
        super().__init__()
        file = json.loads(vocabulary)
        ids = file["model"]["vocab"]
        self.labels, self.special = token_labels(vocabulary)
        self.born = dict.fromkeys(self.labels, 0)
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for step, pair in enumerate(file["model"]["merges"], 1):
            u, v = pair if isinstance(pair, list) else pair.split(" ")
            self.add_gadget(step, ids[u], ids[v], ids[u + v])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(WORDS)
        self.width = {i: len(label) for i, label in self.labels.items()}
        self.trie: dict[int, int] = {}
        self.node_token: dict[int, int] = {}
        for i, label in self.labels.items():
            node = 0
            for b in label:
                node = self.trie.setdefault(node << 8 | b, len(self.trie) + 1)
            self.node_token[node] = i
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self.start()

    def add_gadget(self, step: int, u: int, v: int, x: int) -> None:
        self.cut[u, v] = step
        if x not in self.parts:
            self.born[x], self.parts[x] = step, (u, v)

    def has_arc(self, state: int, token: int, step: int) -> bool:
        """Whether ``token`` may follow ``state`` after the first ``step`` merges."""
        while True:
            if self.cut.get((state, token), step + 1) <= step:
                return False
            made, into = self.born[state], self.born[token]
            if made > into:
                state, step = self.parts[state][1], made - 1
            elif into:
                token, step = self.parts[token][0], into
            else:
                return True

    def follows(self, state: int, token: int) -> bool:
        arc = self.arcs.get((state, token))
        if arc is None:
            arc = self.arcs[state, token] = self.has_arc(state, token, len(self.cut) + 1)
        return arc

    def start(self) -> None:
        """Forget all transitions but the start; more are added as bytes ask for them."""
        self.arcs: dict[tuple[int, int], bool] = {}
        self.states = {((0, -1),): 0}
        self.open = [((0, -1),)]     # per state: the tokens begun (trie node) and the token before each
        self.ended = [-1]            # per state: the token that ends here
        self.next: dict[int, int] = {}

    def transition(self, state: int, byte: int) -> int:
        """The state after one more byte; its tokens begun earlier grow, and one of them ends."""
        begun, ended = [], -1
        for node, before in self.open[state]:
            child = self.trie.get(node << 8 | byte)
            if child is not None:
                begun.append((child, before))
                token = self.node_token.get(child)
                if ended < 0 and token is not None and (before < 0 or self.follows(before, token)):
                    ended = token
        begun.append((0, ended))
        key = tuple(begun)
        to = self.states.setdefault(key, len(self.open))
        if to == len(self.open):
            self.open.append(key)
            self.ended.append(ended)
        self.next[state << 8 | byte] = to
        return to

    def encode_word(self, word: bytes) -> list[int]:
        if len(self.next) > KNOWN_TRANSITIONS:
            self.start()
        state, path, get = 0, [0], self.next.get
        for byte in word:
            to = get(state << 8 | byte)
            state = self.transition(state, byte) if to is None else to
            path.append(state)
        out, end = [], len(word)
        while end:
            token = self.ended[path[end]]
            out.append(token)
            end -= self.width[token]
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = b"".join(i.to_bytes(4, "little") for i in self.encode_word(word.encode()))
        if len(word) < 100:
            self[word] = ids
        return ids

    def find_words(self, text: str) -> list[str]:
        return (self.words if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens in the text keep their id."""
        text = text or ""
        if not self.special or not any(s in text for s in self.special):
            return b"".join(map(self.__getitem__, self.find_words(text)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else b"".join(map(self.__getitem__, self.find_words(part)))
                        for part in self.split_special.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


_compiled: dict[int, Automaton] = {}


def compiled(vocabulary: str) -> Automaton:
    """The automaton of a vocabulary, compiled once in each Python process."""
    key = hash(vocabulary)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Automaton(vocabulary)
    return _compiled[key]


def read_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary file (a fixed few megabytes); default: the one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _tokenize(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(vocabulary.value)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch["text"]:
                ids = automaton.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_hash.append(sha256(ids).hexdigest())
                text_hash.append(sha256(automaton.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                                              pa.array(text_hash, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _encode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(vocabulary.value)
        for batch in batches:
            ids = [memoryview(automaton.encode(text.as_py())).cast("I").tolist() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def _decode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = compiled(vocabulary.value).labels
        for batch in batches:
            texts = [b"".join(labels[i] for i in ids.as_py() or ()).decode("utf-8", "replace") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])
    return run


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) of each document; a null text gives an empty list."""
    vocabulary = read_vocabulary(docs.sparkSession, path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(vocabulary), "doc_id long, ids array<int>")


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) of each list of ids; null gives an empty text."""
    vocabulary = read_vocabulary(tokens.sparkSession, path)
    return tokens.select("doc_id", "ids").mapInArrow(_decode(vocabulary), "doc_id long, text string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the text decoded from them.

    One row per input row; a null text counts as empty.  Other columns are ignored.
    """
    vocabulary = read_vocabulary(docs.sparkSession, path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenize(vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, to check a corpus's tokens end to end."""
    return token_digests(read_table(spark, sf_dir, "documents"))
