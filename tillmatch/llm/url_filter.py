"""Filter pages by URL: host and path rules first, then a weighted vocabulary.

A rule decides for a host with all its subdomains.  Where no rule fits, an Aho-Corasick automaton finds the terms of
a vocabulary in the address.  A strict term rejects a page on its own, soft terms only if several different ones meet.
Terms count between word boundaries only, so a page about Sussex holds no ``sex``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmatch.llm.documents import share
from tillmatch.session import ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Verdict by host and start of path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# A page goes when the weights of its different terms reach 1: strict terms have that weight, soft ones less.
TERMS = {
    "adult": 1.0, "bets": 1.0, "casino": 1.0, "escort": 1.0, "hentai": 1.0, "malware": 1.0, "phishing": 1.0, "porn": 1.0,
    "spam": 1.0, "sportsbook": 1.0, "warez": 1.0, "xxx": 1.0,
    "ads": 0.5, "bet": 0.5, "cheap": 0.5, "crack": 0.5, "dating": 0.5, "jackpot": 0.5, "loans": 0.5, "nude": 0.5,
    "pills": 0.5, "poker": 0.5, "sex": 0.5, "slots": 0.5, "torrent": 0.5, "track": 0.5,
    "bonus": 0.34, "click": 0.34, "deals": 0.34, "free": 0.34, "promo": 0.34, "win": 0.34,
}
SCHEMA = ("page_id long, host string, path string, rule string, verdict string, strict_terms array<string>, "
          "soft_terms array<string>")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and the path of a URL; both are empty without ``://``."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def fitting_rule(host: str, path: str, rules: Mapping[str, Mapping[str, str]]) -> str | None:
    """The longest rule for the host or a domain above it; of equally long ones, that with the longer host."""
    best = None
    while True:
        for start, rule in rules.get(host, {}).items():
            if path.startswith(start) and (best is None or len(rule) > len(best)):
                best = rule
        if "." not in host:
            return best
        host = host.partition(".")[2]


def terms_in(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Different terms of an address that no letter or digit precedes or follows."""
    text = unquote(url).lower()
    return {term for end, term in automaton.iter(text)
            if not text[end + 1:end + 2].isalnum() and not text[:end - len(term) + 1][-1:].isalnum()}


def judge(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, terms = pickle.loads(shared.value)
        by_host: dict[str, dict[str, str]] = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            by_host.setdefault(host, {})[slash + path] = rule
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for page, url in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist()):
                host, path = host_and_path(url)
                rule = fitting_rule(host, path, by_host)
                found = terms_in(url, automaton) if url and terms else set()
                blocked = sum(terms[t] for t in found) >= 1
                rows.append((page, host, path, rule, rules[rule] if rule else "block" if blocked else "allow",
                             sorted(t for t in found if terms[t] >= 1), sorted(t for t in found if terms[t] < 1)))
            names = ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
            types = [pa.int64(), *[pa.string()] * 4, *[pa.list_(pa.string())] * 2]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, terms: Mapping[str, float] = TERMS) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    ``rules`` maps a host followed by the start of a path to a verdict.  ``terms`` maps lower-case terms to weights.
    Returns page_id, host, path, the rule that decided or null, verdict, and the strict and soft terms found.  Null
    and empty addresses are allowed; repeated rows get one answer each.
    """
    shared = share(pages.sparkSession, (dict(rules), dict(terms)))
    return pages.select("page_id", "url").mapInArrow(judge(shared), SCHEMA)


def filter_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, base_dir, "pages"))
