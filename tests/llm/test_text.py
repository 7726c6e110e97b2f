"""Memory that hashing whole texts takes."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from wattline.llm.repeated_text import _contexts
from wattline.llm.text import chunks


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([f"{i} the old miller sold the boat " * 60 for i in range(2000)])
    list(_contexts(data, offsets) for _, data, offsets in chunks(texts.slice(0, 100)))        # tables of powers are made once
    tracemalloc.start()
    rows = sum(len(_contexts(data, offsets)[0]) for _, data, offsets in chunks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 2000 and peak < 12 << 20
