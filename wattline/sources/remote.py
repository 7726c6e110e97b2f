"""Pulling meter payloads from a remote service, and reading them.

``fetch_intervals`` spreads (node, interval) requests over the cluster and
calls a caller-supplied ``fetch`` inside ``mapInPandas``, retrying failures a
bounded number of times.  Failures become rows (with status and attempts),
never exceptions, so one bad node cannot fail the job.  ``read_payloads``
turns response bodies into wide readings; a body is either a bare JSON array
of records or an object holding the array under ``query_result``.
``request_outcomes`` reports how requests went from a log of all tries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import json as typed

FETCH_SCHEMA = ("node_id string, start timestamp, end timestamp, attempts int, status int, "
                "ok boolean, body string")

RECORDS_PER_REPLY = 1 << 24      # above the number of records that one body can hold

Fetch = Callable[[str, pd.Timestamp, pd.Timestamp], tuple[int, str | None]]


def payload_is_data(status: int, body: str | None) -> bool:
    """A response holds data: status 200 and a JSON array, or an object with
    a ``query_result`` array and no ``error`` key."""
    if status != 200 or body is None:
        return False
    try:
        parsed = json.loads(body)
    except ValueError:
        return False
    if isinstance(parsed, list):
        return True
    return (isinstance(parsed, dict) and "error" not in parsed
            and isinstance(parsed.get("query_result"), list))


def fetch_intervals(requests: DataFrame, fetch: Fetch, tries: int = 10,
                    partitions: int | None = None) -> DataFrame:
    """One row per (node_id, start, end) request with the final response.

    ``fetch(node_id, start, end)`` returns ``(http_status, body)`` and may
    raise; it is retried up to ``tries`` times while the response is not data.
    """
    def pull(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                status, body, attempts = 0, None, 0
                while attempts < tries:
                    attempts += 1
                    try:
                        status, body = fetch(r.node_id, r.start, r.end)
                    except Exception as exc:  # a failed call is recorded, then retried
                        status, body = -1, str(exc)
                    if payload_is_data(status, body):
                        break
                out.append((r.node_id, r.start, r.end, attempts, status,
                            payload_is_data(status, body), body))
            yield pd.DataFrame(out, columns=["node_id", "start", "end", "attempts", "status",
                                             "ok", "body"])

    spread = requests.select("node_id", "start", "end")
    spread = spread.repartition(partitions) if partitions else spread.repartition("node_id", "start")
    return spread.mapInPandas(pull, FETCH_SCHEMA)


def payload_records(body: Column) -> Column:
    """The records of a response body as a list; null when the body is no data."""
    parsed = F.try_parse_json(body)
    wrapped = F.when(typed.item(parsed, "$.error").isNull(),
                     F.try_variant_get(parsed, "$.query_result", "array<variant>"))
    return F.coalesce(F.try_variant_get(parsed, "$", "array<variant>"), wrapped)


def read_payloads(replies: DataFrame, channels: Sequence[str], order: str = "reply_id") -> DataFrame:
    """Wide readings from reply bodies, one row per record, in order of arrival.

    ``seq`` follows ``order`` (a whole number per reply), then the record's
    position, so partial records merge as they came in.  A record is an object
    with a text ``node_id`` and a whole ``stamp``; other elements give no row.
    A channel that is missing or holds no JSON number is null.  ``seq`` is a
    decimal, which has room for every long ``order``.  Bodies are dealt out
    before they are parsed, since many of them fit into one small file.
    """
    spread = replies.select(order, "body").repartition(4 * replies.sparkSession.sparkContext.defaultParallelism)
    records = spread.select(F.col(order).alias("_order"),
                             F.posexplode(payload_records(F.col("body"))).alias("_at", "_record"))
    rows = records.select(
        (F.col("_order").cast("decimal(19,0)") * RECORDS_PER_REPLY + F.col("_at")).alias("seq"),
        typed.text(typed.item(F.col("_record"), "$.node_id")).alias("node_id"),
        typed.integer(typed.item(F.col("_record"), "$.stamp")).alias("stamp"),
        *[typed.number(typed.item(F.col("_record"), f"$.{c}")).alias(c) for c in channels])
    return rows.where("node_id is not null and stamp is not null")


def request_outcomes(replies: DataFrame) -> DataFrame:
    """One row per request (node and range) of a log of tries, whatever their number.

    ``attempts`` counts the tries up to the first that gave data, or all of
    them; ``reply_id`` is that reply, null when every try failed.
    """
    request = ["node_id", "range_from", "range_to"]
    tries = replies.select(*request, "reply_id", payload_records(F.col("body")).isNotNull().alias("_data"))
    first = tries.where("_data").groupBy(*request).agg(F.min("reply_id").alias("_first"))
    return (tries.join(first, request, "left").groupBy(*request)
            .agg(F.count_if(F.col("_first").isNull() | (F.col("reply_id") <= F.col("_first"))).alias("attempts"),
                 F.first("_first").alias("reply_id"))
            .select("node_id", F.timestamp_seconds("range_from").alias("start"),
                    F.timestamp_seconds("range_to").alias("end"), "attempts",
                    F.col("reply_id").isNotNull().alias("ok"), "reply_id"))
