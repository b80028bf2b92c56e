"""Judges URLs by many rules, of which each URL meets only the few that share its rarest word."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.storage import written

#: Rules of host and path start: the longest that fits decides.
PREFIXES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
)

#: Words in a host, and parts of a path, that mark unwanted pages; they block where no prefix rule fits.
UNWANTED_HOSTS = ("spam", "pills", "casino", "viagra", "porn", "warez", "betting")
UNWANTED_PATHS = ("login", "signin", "signup", "checkout")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def prefix_rule(rule: str, verdict: str) -> tuple[str, str, int, str, list[str]]:
    """A rule such as ``example.com/en/``: name, verdict, length, pattern over host and path, literal words."""
    host, slash, path = rule.partition("/")
    words = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return rule, verdict, len(rule), rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", words


def default_rules() -> list[tuple[str | None, str, int, str, list[str]]]:
    """Prefix rules by name, and unnamed patterns of length 0."""
    rules = [prefix_rule(*r) for r in PREFIXES]
    rules += [(None, "block", 0, rf"^(?:[^/]*[.-])?{word}[.-]", [word]) for word in UNWANTED_HOSTS]
    return rules + [(None, "block", 0, rf"/(?i:{word})(?:[/.]|$)", [word]) for word in UNWANTED_PATHS]


def judge_urls(pages: DataFrame, rules: list[tuple[str | None, str, int, str, list[str]]] | None = None) -> DataFrame:
    """The verdict on each page's address: page_id, host, path, rule, verdict.

    ``pages`` has page_id and url; other columns are ignored. The host is what follows
    the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; the path
    follows up to ``?``, ``#`` or the end. A null url, or one without ``://``, has both
    empty. ``rule`` is the longest named rule that fits, or null; the verdict is that
    rule's, else ``block`` if an unnamed pattern fits, else ``allow``. Repeated rows
    give repeated results.

    Each rule is filed under the one of its literal words that the fewest addresses
    hold. The words of an address fetch its candidate rules by a join, and only
    those run their patterns. A rule without such a word is refused with an error.
    """
    rules = rules or default_rules()
    if unfiled := [pattern for *_, pattern, words in rules if not words]:
        raise ValueError(f"rules without a literal word: {unfiled}")
    spark = pages.sparkSession
    parts = pages.selectExpr("page_id", "case when instr(url, '://') > 0 then substring(url, instr(url, '://') + 3) else '' end rest").selectExpr(
        "page_id", f"translate(regexp_extract(rest, '^[^/?#]*', 0), '{_UPPER}', '{_LOWER}') host", "regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) path"
    )
    addresses = written(parts.select("host", "path").distinct(), "addresses")
    words = addresses.selectExpr(
        "host", "path", f"explode(array_distinct(regexp_extract_all(translate(concat(host, path), '{_UPPER}', '{_LOWER}'), '[a-z0-9]+', 0))) word"
    )
    filed = spark.createDataFrame(
        [(i, *rule) for i, rule in enumerate(rules)],
        "id int, rule string, verdict string, length int, pattern string, words array<string>",
    ).selectExpr("* except (words)", "explode(words) word")
    held = words.groupBy("word").count()
    rarest = filed.join(held, "word").groupBy("id").agg(F.expr("min_by(word, struct(count, word)) word"))
    index = written(filed.join(rarest, ["id", "word"]).drop("id"), "rules")
    fits = words.join(index, "word").where("concat(host, path) rlike pattern")
    best = fits.groupBy("host", "path").agg(F.expr("max_by(struct(rule, verdict), struct(length, rule)) best"))
    return parts.join(best, ["host", "path"], "left").selectExpr("page_id", "host", "path", "best.rule", "coalesce(best.verdict, 'allow') verdict")
