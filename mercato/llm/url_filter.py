"""URL filtering by rules and by a weighted vocabulary.

Rules name a host and a path prefix; the longest that fits decides.  Other
URLs are searched for the terms of a vocabulary in one pass of an Aho-Corasick
automaton.  A term counts where no letter or digit touches it, so ``sussex``
holds no term; in a joined name it counts if the whole name is made of terms, as in
``freeporn``.  One strict term, or several different soft ones, reject a URL.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms of adult, gambling, spam, piracy and malware addresses.
STRICT_TERMS = (
    "adult", "baccarat", "bdsm", "betting", "blackjack", "blowjob", "bookmaker", "boobs", "botnet", "brothel", "camgirl",
    "camgirls", "casino", "casinos", "cialis", "cumshot", "erotic", "erotica", "escort", "escorts", "fetish", "gambling",
    "gangbang", "hardcore", "hentai", "hookup", "hookups", "jackpot", "keylogger", "levitra", "malware", "milf", "milfs",
    "naked", "nude", "nudes", "nudity", "orgasm", "phishing", "poker", "porn", "porno", "pornos", "ransomware", "roulette",
    "sex", "sexcam", "slots", "spam", "spyware", "steroids", "striptease", "swingers", "torrents", "trojan", "upskirt",
    "viagra", "warez", "xxx",
)
# Terms that ordinary URLs may hold once.
SOFT_TERMS = (
    "ad", "ads", "affiliate", "babes", "bet", "bets", "bingo", "bonus", "buy", "cam", "cams", "cash", "cheap", "click",
    "clicks", "coupon", "coupons", "crack", "cracked", "credit", "crypto", "dating", "deals", "debt", "diet", "discount",
    "download", "earn", "farm", "followers", "forex", "free", "girls", "giveaway", "hack", "hacks", "hot", "keygen",
    "likes", "loan", "loans", "lottery", "lotto", "money", "odds", "payday", "pharmacy", "pill", "pills", "pirate", "popup",
    "prize", "prizes", "promo", "replica", "rich", "serial", "sexy", "singles", "spin", "teens", "torrent", "track",
    "tracker", "traffic", "voucher", "wager", "win", "winner", "winners",
)
MOST_TERMS = 1_000_000
SOFT_HITS = 2


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """The query string with its ``?``, up to ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))


@functools.lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def vocabulary(terms: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The strict and the soft terms of a table ``(term string, strict boolean)``, for ``judge_urls``.

    Terms are lower-cased; null and empty ones are ignored, and one that is listed as both
    is strict.  Every task holds the vocabulary, so more than ``MOST_TERMS`` are refused.
    """
    term = F.lower(F.trim("term"))
    known = terms.where(F.length(term) > 0).groupBy(term.alias("term")).agg(F.coalesce(F.max("strict"), F.lit(False)).alias("strict"))
    rows = known.limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"the vocabulary has more than {MOST_TERMS} terms")
    strict, soft = (tuple(sorted(r.term for r in rows if r.strict == x)) for x in (True, False))
    return strict, soft


def term_hits(text: str, automaton: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The different strict and soft terms of lower-case ``text``.

    A term counts if it and the terms beside it fill a run of letters and digits.
    """
    found = [(end + 1 - len(term), end + 1, term, is_strict) for end, (term, is_strict) in automaton.iter(text)]
    strict: set[str] = set()
    soft: set[str] = set()
    # Places up to which terms fill a run from its start, and from which they fill it to its end.
    filled = {s for s, *_ in found if s == 0 or not text[s - 1].isalnum()}
    for start, end, *_ in sorted(found):
        if start in filled:
            filled.add(end)
    fills = {e for _, e, *_ in found if e == len(text) or not text[e].isalnum()}
    for start, end, *_ in sorted(found, key=lambda h: -h[1]):
        if end in fills:
            fills.add(start)
    for start, end, term, is_strict in found:
        if start in filled and end in fills:
            (strict if is_strict else soft).add(term)
    return strict, soft


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Judge the ``url`` of every row.

    Gives every row of ``pages`` as ``row`` (all its columns, whatever their
    names) with ``host``, ``path``, ``rule`` (text of the rule that decided, or
    null), ``strict_terms``, ``soft_terms`` (hits in host, path and query string) and
    ``verdict``, ``allow`` or ``block``.  A null URL, or one without ``://``,
    has an empty host and path, which no rule fits and no term occurs in, so it
    is allowed.  Rows are judged alone: repeated ones alike, none from none.
    """

    @F.arrow_udf("struct<strict_terms array<string>, soft_terms array<string>>")
    def hits(address: pa.Array) -> pa.Array:
        automaton = _automaton(strict, soft)
        found = [[sorted(x) for x in term_hits(a.lower(), automaton)] for a in address.to_pylist()]
        kind = pa.list_(pa.string())
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], kind)], ["strict_terms", "soft_terms"]
        )

    rows = pages.select(F.struct("*").alias("row")).select(
        "row", url_host(F.col("row.url")).alias("host"), url_path(F.col("row.url")).alias("path")
    )
    fitting = F.lit(None).cast("struct<text string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is asked first
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host) & F.col("path").startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    judged = rows.select("row", "host", "path", fitting.alias("fitting"), hits(F.concat("host", "path", url_query(F.col("row.url")))).alias("hits"))
    rejected = (F.size("hits.strict_terms") > 0) | (F.size("hits.soft_terms") >= soft_hits)
    return judged.select(
        "row", "host", "path", F.col("fitting.text").alias("rule"), "hits.strict_terms", "hits.soft_terms",
        F.coalesce("fitting.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
    )
