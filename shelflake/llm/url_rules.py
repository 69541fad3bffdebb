"""Allow and block URLs by host and path rules with a sorted range sweep.

A host written backwards, label by label (``www.example.org`` as
``org.example.www.``), turns "this host and all subdomains" into one interval of
the sort order. Sorted URLs and sorted rules are merged in one sweep; a stack
holds the rules whose interval is still open, which nest inside each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.staging import spare_name

RULES_PER_SWEEP = 100_000


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def reversed_host(host: str) -> str:
    """The host's labels from last to first, each closed by a dot."""
    return ".".join(reversed(host.split("."))) + "."


def sweep(urls: list[tuple[str, str]], rules: list[tuple[str, list[Rule]]]) -> list[Rule | None]:
    """The longest rule that fits each ``(host, path)``.

    ``rules`` is sorted: a reversed host and the rules of that host, longest path first.
    """
    found: list[Rule | None] = [None] * len(urls)
    active: list[tuple[str, list[Rule]]] = []
    upcoming = iter(rules)
    following = next(upcoming, None)
    for key, at in sorted((reversed_host(host), i) for i, (host, _) in enumerate(urls)):
        while following and following[0] <= key:
            while active and not following[0].startswith(active[-1][0]):
                active.pop()
            active.append(following)
            following = next(upcoming, None)
        while active and not key.startswith(active[-1][0]):
            active.pop()
        for _, own in active:
            fits = next((r for r in own if urls[at][1].startswith(r.path)), None)
            found[at] = longer(found[at], fits)
    return found


def longer(a: Rule | None, b: Rule | None) -> Rule | None:
    """The rule with more text in host and path; of two equally long ones, that with the longer host."""
    return max((r for r in (a, b) if r), key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def _sorted_rules(rules: list[Rule]) -> list[tuple[str, list[Rule]]]:
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(reversed_host(rule.host), []).append(rule)
    return [(key, sorted(own, key=lambda r: -len(r.path))) for key, own in sorted(by_host.items())]


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, else null) and ``verdict``.

    The longest fitting rule decides; without one the verdict is ``default``.
    Null, empty and malformed URLs fit no rule.

    Pages are never shuffled, so one host with most of the pages costs
    nothing extra: each Arrow batch is sorted and swept on its own. Rules are sent to
    the tasks in groups of at most ``RULES_PER_SWEEP``, each a further sweep in the same pass.
    """
    match = spare_name(pages, "match")
    judged = with_host_and_path(pages, url_column).withColumn(
        match, F.lit(None).cast("struct<verdict:string,host:string,path:string>"))
    rules = iter(rules)
    while group := list(islice(rules, RULES_PER_SWEEP)):
        judged = judged.withColumn(match, _matcher(_sorted_rules(group))("host", "path", match))
    return judged.withColumns({
        "rule": F.concat(f"{match}.host", f"{match}.path"),
        "verdict": F.coalesce(f"{match}.verdict", F.lit(default))}).drop(match)


def _matcher(rules: list[tuple[str, list[Rule]]]):
    kind = pa.struct([(name, pa.string()) for name in Rule._fields])

    @F.arrow_udf("struct<verdict:string,host:string,path:string>")
    def match(hosts: pa.Array, paths: pa.Array, before: pa.Array) -> pa.Array:
        found = sweep(list(zip(hosts.to_pylist(), paths.to_pylist())), rules)
        earlier: Iterator = (Rule(**b) if b else None for b in before.to_pylist())
        best = [longer(a, b) for a, b in zip(earlier, found)]
        return pa.array([r and r._asdict() for r in best], kind)
    return match
