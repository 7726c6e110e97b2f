"""The meter service's replies: typed records, overlapping ranges and failed tries."""

from __future__ import annotations

import json
import os
from wattline.plans import meter
from wattline.sources.remote import read_payloads, request_outcomes

REPLY = "reply_id long, node_id string, range_from long, range_to long, body string"


def test_records_are_read_by_type(spark):
    # Made-up records with wrong types among them.
    good = {"node_id": "n", "stamp": 60, "pc": 1.5, "f1": 50, "more": [1]}
    odd = [7, None, [good], {**good, "node_id": 5}, {**good, "stamp": "60"}, {**good, "stamp": 60.5}, {"node_id": "n"}]
    rows = [(3, "n", 0, 9, json.dumps([*odd, good, {**good, "pc": "1.5", "f1": True}])),
            (2, "n", 0, 9, json.dumps({"query_result": [good]})), (1, "n", 0, 9, json.dumps({"query_result": [good], "error": None})),
            (4, "n", 0, 9, json.dumps([good])[:-3]), (5, "n", 0, 9, None), (6, "n", 0, 9, "[]"), (7, "m", 0, 9, "<html>")]
    replies = spark.createDataFrame(rows, REPLY)
    got = [tuple(r) for r in read_payloads(replies, ["pc", "f1"]).orderBy("seq").collect()]
    assert [r[1:] for r in got] == [("n", 60, 1.5, 50.0), ("n", 60, 1.5, 50.0), ("n", 60, None, None)]
    outcomes = {r.node_id: (r.attempts, r.ok, r.reply_id) for r in request_outcomes(replies).collect()}
    assert outcomes == {"n": (2, True, 2), "m": (1, False, None)}


def test_reply_ids_may_be_any_long(spark):
    # Made-up records: the larger id came later.
    rows = [(i, "n", 0, 9, json.dumps([{"node_id": "n", "stamp": 60, "pc": pc}])) for i, pc in ((2**63 - 1, 2.0), (2**62, 1.0))]
    got = read_payloads(spark.createDataFrame(rows, REPLY), ["pc"]).orderBy("seq").collect()
    assert [(int(r.seq), r.pc) for r in got] == [(2**62 << 24, 1.0), ((2**63 - 1) << 24, 2.0)]
