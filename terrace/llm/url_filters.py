"""URL filters whose rules are found through their rarest literal token.

A rule is either a site rule (``example.com/en/``: a host with its subdomains
and the start of a path) or a pattern (``^casino^``: ``*`` stands for
anything, ``^`` for a separator or an end).  Each rule is indexed under the
one of its complete tokens that the URLs at hand contain least often.  A URL's
tokens fetch the rules filed under them, and only those run a regular
expression.  A rule without a complete token is filed under the empty token,
which every URL has.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.columns import small_table
from terrace.llm.staging import stage

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``text`` is a site rule if ``site`` is true, else a pattern; ``action`` is allow or block."""

    text: str
    action: str
    site: bool = False

    def regex(self) -> str:
        if self.site:
            return "^(?:[^/]*\\.)?" + _quoted(self.text)
        parts = {"*": ".*", "^": "(?:^|[^a-z0-9]|$)"}
        return "".join(parts.get(x) or _quoted(x) for x in re.split(r"([*^])", self.text.lower()) if x)

    def tokens(self) -> list[str]:
        """Tokens that any fitting URL holds whole: not cut off by a wildcard or an open end."""
        text = self.text.lower()
        left, right = ("", "(?![*a-z0-9]|$)") if self.site else ("(?<=[^*a-z0-9])", "(?=[^*a-z0-9])")
        return sorted(set(re.findall(left + TOKEN + right, text)))


def _quoted(literal: str) -> str:
    return re.sub(r"([^A-Za-z0-9/_-])", r"\\\1", literal)


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for NULL or without ``://``."""
    url = F.coalesce("url", F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = "^(?s:.*?)://([^/?#]*)([^?#]*)"
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, rest, 1), upper, lower),
        "path": F.regexp_extract(url, rest, 2),
    })


def url_tokens(urls: DataFrame) -> DataFrame:
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0)))
    return urls.withColumn("token", F.explode(F.concat(tokens, F.array(F.lit("")))))


def rule_index(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every rule with its rarest token among ``urls``."""
    known = sorted({t for r in rules for t in r.tokens()})
    wanted = small_table(urls.sparkSession, [{"token": t} for t in known], "token string")
    uses = dict(map(tuple, url_tokens(urls).join(wanted, "token").groupBy("token").count().collect()))
    return small_table(urls.sparkSession, [
        {"token": min(r.tokens(), key=lambda t: (uses.get(t, 0), t), default=""), "rule": r.text, "action": r.action, "site": r.site, "regex": r.regex()}
        for r in rules], "token string, rule string, action string, site boolean, regex string")


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every page.

    ``rule`` is the longest fitting site rule and decides the verdict.
    Without one, a fitting allow pattern decides before a block pattern, and
    without any the verdict is ``default``, as for a NULL or empty URL.
    Repeated URLs are judged once and share the verdict; existing columns of
    these names are replaced.
    """
    added = ["host", "path", "rule", "pattern", "verdict"]
    pages = pages.drop(*added)
    urls = stage(pages.select("url").where("url is not null").distinct(), "urls")
    target = F.when(F.col("site"), F.concat("host", "path")).otherwise(F.lower("url"))
    fitting = url_tokens(url_parts(urls)).join(rule_index(urls, rules), "token").where(F.rlike(target, F.col("regex")))
    # The longest site rule first, then allow patterns; equal ones by their text.
    order = F.struct(F.when(F.col("site"), F.length("rule")).otherwise(0), F.col("action") == "allow", "rule")
    best = fitting.groupBy("url").agg(F.max_by(F.struct("rule", "action", "site"), order).alias("__best"))
    out = url_parts(pages).join(stage(best, "judged-urls"), "url", "left")
    return out.select(
        *pages.columns, "host", "path",
        F.when(F.col("__best.site"), F.col("__best.rule")).alias("rule"),
        F.when(~F.col("__best.site"), F.col("__best.rule")).alias("pattern"),
        F.coalesce(F.col("__best.action"), F.lit(default)).alias("verdict"))
