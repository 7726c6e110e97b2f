"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut at two places into prefix, middle and suffix, which are then put in another order with
a marker before each.  No text is rearranged in memory: pieces of whole units are keyed by document
and place in the output, and rows are repartitioned by document and sorted within partitions by that
key, so that each output is written or hashed as its pieces stream by.  Sorting the same partitions
again, by the places that the markers tell, restores the original text without another shuffle.

A unit is a run of the letters A-Z and a-z, or any other single character.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import read_table

MARKERS = PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PLAIN_PERCENT, SPM_PERCENT = 10, 20
PIECE_UNITS = 8192
FACTS, PIECES, DIGEST = range(3)

#: A document's facts come first, then its pieces by place, then the digest of its output.
KEY = ["doc_id", "number", "kind", "place"]
FACT = "n long, form string, prefix_chars long, middle_chars long"
RECORD = f"doc_id long, number long, kind int, place long, data binary, {FACT}"
OUTPUT = f"doc_id long, {FACT}, output string"
DIGESTS = f"doc_id long, {FACT}, output_sha256 string, restored_sha256 string"

NO_FACTS = (None,) * 4
RECORD_KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
RECORD_NAMES = [*KEY, "data", "n", "form", "prefix_chars", "middle_chars"]
BATCH_BYTES = 4 << 20


def _letters(data: np.ndarray) -> np.ndarray:
    folded = data | 32
    return (folded >= 97) & (folded <= 122)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 text begin, and where it ends."""
    letter = _letters(data)
    inside = (data & 0xC0) == 0x80                # later bytes of a character
    inside[1:] |= letter[1:] & letter[:-1]
    return np.append(np.flatnonzero(~inside), len(data))


def choices(doc_id: int, n: int) -> tuple[int, int, str]:
    """Units before the middle, units before the suffix, and the form: the same whenever they are drawn."""
    digest = sha256(f"1:{doc_id}".encode()).digest()
    a, b, kept, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    first, last = sorted((a % (n + 1), b % (n + 1)))
    form = "plain" if kept % 100 >= 100 - PLAIN_PERCENT else "spm" if order % 100 < SPM_PERCENT else "psm"
    return first, last, form


def arrange(doc_id: int | None, text: str) -> tuple[tuple, Iterator[bytes]]:
    """A document's facts (n, form, prefix_chars, middle_chars), and the pieces of its output in order."""
    data = text.encode()
    starts = unit_starts(np.frombuffer(data, np.uint8))
    n = len(starts) - 1

    def cut(first: int, last: int) -> Iterator[bytes]:
        for unit in range(first, last, PIECE_UNITS):
            yield data[starts[unit]:starts[min(unit + PIECE_UNITS, last)]]

    first, last, form = choices(doc_id, n) if doc_id is not None else (0, 0, "plain")
    if not data or form == "plain" or any(marker in data for marker in MARKERS):
        return (n, "plain", None, None), cut(0, n)
    spans = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, n)}
    chars = [len(data[starts[a]:starts[b]].decode()) for a, b in (spans[PREFIX], spans[MIDDLE])]

    def pieces() -> Iterator[bytes]:
        for marker in ORDERS[form]:
            yield marker
            yield from cut(*spans[marker])
    return (n, form, *chars), pieces()


def _batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], data: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes; column ``data`` holds what is long."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[data] or "") + 64
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        task = TaskContext.get().partitionId()
        for number, (doc_id, text) in enumerate(_rows(batches)):
            document = doc_id, task << 40 | number       # rows may repeat an id: the number keeps their pieces apart
            facts, pieces = arrange(doc_id, text or "")
            yield *document, FACTS, 0, None, *facts
            for place, piece in enumerate(pieces):
                yield *document, PIECES, place, piece, *NO_FACTS
    return _batches(records(), RECORD_NAMES, RECORD_KINDS, 4)


def output_pieces(docs: DataFrame) -> DataFrame:
    """Every document's facts, followed by its pieces in the order of its output."""
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut, RECORD)
    return pieces.repartition(F.coalesce("doc_id", "number")).sortWithinPartitions(*KEY)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple, Iterator[tuple]]]:
    """(document, facts, (kind, place, data) of what follows) of each document in turn."""
    for document, own in groupby(_rows(batches), lambda row: row[:2]):
        facts = next(own)[5:]
        yield document, facts, (row[2:5] for row in own)


def _hash_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each output as its pieces come by, and key them by their place in the original text."""
    def records() -> Iterator[tuple]:
        for document, facts, pieces in _documents(batches):
            digest, section = sha256(), 0
            yield *document, FACTS, 0, None, *facts
            for _, place, piece in pieces:
                digest.update(piece)
                if facts[1] != "plain" and piece in ORIGINAL:
                    section = ORIGINAL[piece]
                else:
                    yield *document, PIECES, section << 40 | place, piece, *NO_FACTS
            yield *document, DIGEST, 0, digest.digest(), *NO_FACTS
    return _batches(records(), RECORD_NAMES, RECORD_KINDS, 4)


def _hash_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (doc_id, _), facts, pieces in _documents(batches):
            digest, output = sha256(), b""
            for kind, _, piece in pieces:
                if kind == PIECES:
                    digest.update(piece)
                else:
                    output = piece
            yield doc_id, *facts, output.hex(), digest.hexdigest()
    return _batches(rows(), ["doc_id", *RECORD_NAMES[5:], "output_sha256", "restored_sha256"],
                    [pa.int64(), *RECORD_KINDS[5:], pa.string(), pa.string()], 5)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((doc_id, *facts, b"".join(piece for *_, piece in pieces).decode())
            for (doc_id, _), facts, pieces in _documents(batches))
    return _batches(rows, ["doc_id", *RECORD_NAMES[5:], "output"], [pa.int64(), *RECORD_KINDS[5:], pa.string()], 5)


def rearranged(docs: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): the training text of every document.

    ``n`` counts its units.  Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    and ``plain``, the text as it is.  Form and cuts follow from the doc_id alone, so another run
    gives the same.  Texts that are null (taken as empty), empty or hold a marker stay plain, as do
    those without doc_id.  Repeated rows are rearranged each; other columns are ignored.  Long texts
    move in pieces.
    """
    return output_pieces(docs).mapInArrow(_write, OUTPUT)


def round_trips(docs: DataFrame) -> DataFrame:
    """As ``rearranged``, with SHA-256 of the output and of the text restored from it in place of the output."""
    # Pieces stay in the partition of their document, which is only sorted again.
    return output_pieces(docs).mapInArrow(_hash_output, RECORD).sortWithinPartitions(*KEY).mapInArrow(_hash_restored, DIGESTS)


def fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents, hashed, and checked by restoring them."""
    return round_trips(read_table(spark, sf_dir, "documents"))
