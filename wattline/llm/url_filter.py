"""Accepts or rejects pages by their address: host rules first, then a weighted vocabulary.

Terms are found in one pass of an Aho-Corasick automaton and count only between boundaries
(no letter or digit beside them), so that names that merely contain a term pass.  One strict
term rejects a page; soft terms reject it when several different ones occur.  The whole address
is searched, but terms of one letter do not count in queries and fragments, where such names abound.
"""

from __future__ import annotations

import re
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import read_table

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen", "malware", "phishing", "casino")
SOFT_TERMS = ("sex", "nude", "adult", "x", "poker", "bet", "bets", "betting", "jackpot", "win", "free", "cheap", "viagra",
              "pills", "torrent", "crack", "serial", "hack", "dating", "loan", "payday", "spam", "farm", "ads", "track")
SOFT_HITS = 2
PLACE = re.compile(r"[^?#]*")


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def _inside_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and text[at].isalnum()


def vocabulary_hits(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Number of different strict and of different soft terms in an address."""
    place = PLACE.match(url or "")[0]
    text, found = unquote(place).lower(), (set(), set())
    query = len(text)
    text += unquote((url or "")[len(place):]).lower()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text) if strict or soft else ():
        if (len(term) > 1 or end < query) and not _inside_word(text, end - len(term)) and not _inside_word(text, end + 1):
            found[0 if is_strict else 1].add(term)
    return len(found[0]), len(found[1])


def _host_rule(rules: tuple[tuple[str, str, str], ...], value: int) -> Column:
    """Text (value 1) or verdict (value 0) of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.lit((verdict, host + path)[value])).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) of every page.

    The longest rule that fits the host (or a parent domain) and the start of the path decides;
    without one, the vocabulary does.  A null address, or one without ``://``, has an empty host
    and path, so only the vocabulary judges it.  Terms are sought in the whole address, percent
    signs decoded.  Repeated rows give repeated results.
    """
    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary_hits(u, strict, soft) for u in urls], columns=["strict_hits", "soft_hits"], dtype="int32")

    url = F.coalesce("url", F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.select("page_id", "url").withColumn("rest", after)
            .withColumn("authority", F.regexp_extract("rest", r"^[^/?#]*", 0))
            .withColumn("host", F.translate("authority", upper, upper.lower()))
            .withColumn("path", F.regexp_extract(F.expr("substring(rest, length(authority) + 1)"), r"^[^?#]*", 0))
            .withColumn("hits", hits(url))
            .select("page_id", "host", "path", _host_rule(rules, 1).alias("rule"),
                    F.coalesce(_host_rule(rules, 0),
                               F.when((F.col("hits.strict_hits") > 0) | (F.col("hits.soft_hits") >= soft_hits), "block")
                               .otherwise("allow")).alias("verdict"),
                    "hits.strict_hits", "hits.soft_hits"))


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
