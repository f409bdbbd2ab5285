"""URL filtering by pattern rules that are looked up by their rarest literal token.

A rule is a regular expression over `host + path`. Each rule names the
literal tokens that any URL it fits must contain; it is filed under the one
that the fewest URLs of the table carry. A URL's tokens fetch the rules filed
under them, and only those regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[0-9A-Za-z]+"

# Words that mark hosts of advertising, spam, adult and gambling sites.
UNWANTED_HOST_WORDS = (
    "ads", "adserver", "adult", "affiliate", "banner", "betting", "casino", "clickbait", "doubleclick", "escort",
    "gambling", "jackpot", "lottery", "malware", "pills", "poker", "popunder", "porn", "sex", "slots", "spam",
    "spyware", "torrent", "tracker", "viagra", "warez", "webcams", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """`pattern` is matched at the start of host + path; `name` is reported; the highest `priority` wins."""

    name: str | None
    pattern: str
    literals: tuple[str, ...]
    verdict: str
    priority: int


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for `host` and its subdomains whose URLs' paths start with `path` (which starts with '/').

    Longer rules win over shorter ones. The last token of `path` may go on
    in a URL, so only complete tokens are literals.
    """
    whole = [*re.findall(TOKEN, host), *re.findall(f"{TOKEN}(?![0-9A-Za-z]|$)", path)]
    return Rule(host + path, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(whole), verdict, 1 + len(host + path))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A nameless rule, below all host rules, for hosts that hold `word` between dots, hyphens or their ends."""
    return Rule(None, rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.\-/:]|$)", (word,), verdict, 0)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `rule` is the name of the winning host rule, null where none fits; where
    no rule fits at all the verdict is `default`. A null or malformed URL has
    an empty host and path. Columns of those four names are replaced.
    """
    host, path = split_url(F.col(url))
    split = pages.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else pages
    split = split.withColumns({"host": host, "path": path})
    literals = sorted({word for rule in rules for word in rule.literals})
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN})"), 1))
    carried = (
        split.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, literals)))).alias("token")).groupBy("token").count()
        if literals else None
    )
    frequency = {row["token"]: row["count"] for row in carried.collect()} if carried is not None else {}
    filed: dict[str | None, list[Rule]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: -r.priority):
        filed[min(rule.literals, key=lambda w: frequency.get(w, 0), default=None)].append(rule)

    @F.pandas_udf("struct<rule: string, verdict: string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ready = {token: [(re.compile(r.pattern), r) for r in own] for token, own in filed.items()}
        find = re.compile(TOKEN).findall
        for addresses in batches:
            found = []
            for address in addresses:
                fits = [
                    next((rule for pattern, rule in ready[token] if pattern.match(address)), None)
                    for token in {None, *find(address)} if token in ready
                ]
                best = max((rule for rule in fits if rule), key=lambda r: (r.priority, r.verdict == "block"), default=None)
                found.append((best.name, best.verdict) if best else (None, default))
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    return split.withColumn("judged", judge(F.concat("host", "path"))).select("*", "judged.*").drop("judged")
