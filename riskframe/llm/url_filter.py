"""Judge page addresses by host rules and by a weighted vocabulary of terms.

A rule of the list decides wherever one fits.  Elsewhere an Aho-Corasick
automaton finds the vocabulary's terms: one strict term blocks an address, soft
ones do so when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that alone mark an unwanted address.
STRICT_TERMS = (
    "casino", "cheap-pills", "escort", "free-bets", "hardcore", "malware", "payday-loan", "phishing", "poker", "porn",
    "slots", "spam", "viagra", "warez", "xxx",
)
#: Terms that mark one when `MIN_SOFT` different ones occur.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deal", "deals", "earn", "free",
    "jackpot", "loan", "lottery", "pills", "prize", "replica", "torrent", "track", "win", "winner",
)
MIN_SOFT = 2


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths below `path`."""

    verdict: str
    host: str
    path: str


class Terms(NamedTuple):
    """Different terms found in one address."""

    strict: int
    soft: int


@lru_cache(maxsize=4)
def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """The automaton of a vocabulary, built once in each Python worker."""
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        automaton.add_word(term.lower(), (term.lower(), True))
    automaton.make_automaton()
    return automaton


def find_terms(url: str, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> Terms:
    """Count the different terms that stand in `url` with no letter or digit beside them."""
    text = url.lower()
    found = {True: set(), False: set()}
    for last, (term, is_strict) in term_automaton(strict, soft).iter(text) if strict or soft else ():
        before, after = text[last - len(term) : last - len(term) + 1] if last >= len(term) else "", text[last + 1 : last + 2]
        if not before.isalnum() and not after.isalnum():
            found[is_strict].add(term)
    return Terms(len(found[True]), len(found[False]))


def lower_ascii(column: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of an address; both are empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: Iterable[Rule], result: str) -> Column:
    """`result` ("rule" or "verdict") of the longest rule that fits; null if none does."""
    ordered = sorted(rules, key=lambda rule: len(rule.host + rule.path))

    def choose(shorter: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        return F.when(fits, F.lit(rule.verdict if result == "verdict" else rule.host + rule.path)).otherwise(shorter)

    return reduce(choose, ordered, F.lit(None).cast("string"))


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    min_soft: int = MIN_SOFT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict, strict_terms, soft_terms` for each row.

    `verdict` is "allow" or "block": that of the longest fitting rule, else the
    vocabulary's.  A null or empty address has no host, path or terms and is
    allowed.  Repeated rows are judged each.
    """
    rules = list(rules)

    @F.pandas_udf("strict int, soft int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_terms(url or "", strict, soft) for url in urls], columns=Terms._fields, dtype="int32")

    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    split = source.select("page_id", host.alias("host"), path.alias("path"), terms("url").alias("terms"))
    listed = matching_rule(F.col("host"), F.col("path"), rules, "verdict")
    judged = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= min_soft), "block").otherwise("allow")
    return split.select(
        "page_id",
        "host",
        "path",
        matching_rule(F.col("host"), F.col("path"), rules, "rule").alias("rule"),
        F.coalesce(listed, judged).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
    )
