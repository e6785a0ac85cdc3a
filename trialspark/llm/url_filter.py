"""URL filter with pattern rules indexed by their rarest literal token.

A rule names a host with an optional path, or a pattern that may stand anywhere
in a URL.  Each rule is filed under the one of its literal tokens that the
fewest URLs of the table contain.  The tokens of a URL fetch the rules filed
under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.columns import free_names

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``text`` with its verdict.

    As a site rule, ``text`` is a host and a path: it fits that host and its
    subdomains where the URL's path starts with the rule's.  Otherwise it fits
    where it stands between separators anywhere in host and path; ``*`` stands
    for any characters.
    """

    text: str
    verdict: str
    site: bool = True

    def regex(self) -> re.Pattern:
        if self.site:
            return re.compile(rf"(?:[^/]*\.)?{re.escape(self.text)}")
        body = ".*".join(map(re.escape, self.text.split("*")))
        return re.compile(rf".*(?<![A-Za-z0-9]){body}(?![A-Za-z0-9])", re.DOTALL | re.IGNORECASE)

    def tokens(self) -> list[str]:
        """Tokens that every URL which fits contains whole."""
        text = self.text.lower()
        open_end = self.site and "/" in text
        found = TOKEN.finditer(text)
        return [m[0] for m in found if "*" not in text[max(0, m.start() - 1) : m.end() + 1] and not (open_end and m.end() == len(text))]


#: Hosts and path parts of advertising and tracking services.
TRACKING_RULES = tuple(UrlRule(text, BLOCK, site=False) for text in ("ads", "ads-track", "adserver", "banner*click", "tracker", "telemetry", "pixel.gif"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty where the URL is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def token_counts(locations: DataFrame, column: str, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many rows of ``column`` contain each token of the rules."""
    wanted = sorted({t for rule in rules for t in rule.tokens()})
    tokens = F.array_distinct(F.split(F.lower(column), "[^a-z0-9]+"))
    found = locations.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, wanted)))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()} if wanted else {}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", fallback: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for every row.

    The longest site rule that fits decides and is named in ``rule``.  Where
    none fits, the longest other rule decides and is named in ``pattern``, and
    where there is none either, the verdict is ``fallback``.  Columns of
    ``pages`` with these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    place, judged = free_names(pages, "place", "judged")
    parts = pages.withColumns({"host": host, "path": path}).withColumn(place, F.concat("host", "path"))
    counts = token_counts(parts, place, rules)
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append((rule, rule.regex()))
    index = dict(filed)

    def judge(places: pd.Series) -> pd.DataFrame:
        rows = []
        for place in places:
            fetched = [pair for token in {"", *TOKEN.findall(place.lower())} for pair in index.get(token, ())]
            fits = [rule for rule, regex in fetched if regex.match(place)]
            best = max(fits, key=lambda r: (r.site, len(r.text), r.text), default=None)
            rows.append((best.text, best.verdict, None) if best and best.site else (None, best.verdict, best.text) if best else (None, fallback, None))
        return pd.DataFrame(rows, columns=["rule", "verdict", "pattern"])

    found = parts.withColumn(judged, F.pandas_udf(judge, "rule string, verdict string, pattern string")(place))
    return found.withColumns({c: F.col(judged)[c] for c in ("rule", "verdict", "pattern")}).drop(place, judged)
