"""Allow and block rules for urls, judged by a sorted sweep.

With its host's labels reversed (``com.example.``), a host is a prefix of all
its subdomains, so a rule covers an interval of sorted hosts.  Each task sorts
the urls of a batch and sweeps over them and the rules' intervals together,
holding the rules that are open at the moment on a stack; intervals of hosts
are nested or apart, never crossing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
Rule = tuple[str, str, str]


def host_key(host: str) -> str:
    """``www.example.com`` as ``com.example.www.``"""
    return "".join(f"{label}." for label in reversed(host.split(".")))


def sweep(urls: Sequence[tuple[str, str]], rules: Sequence[Rule]) -> list[int | None]:
    """For each (host, path), the place in ``rules`` of the longest rule that fits it.

    The rule on the deepest host wins, and on one host that with the longest path.
    """
    keys = [host_key(h) for h, _ in urls]
    starts = sorted((host_key(host), len(path), i) for i, (_, host, path) in enumerate(rules))
    found: list[int | None] = [None] * len(urls)
    stack: list[tuple[str, int]] = []
    ahead = 0
    for u in sorted(range(len(urls)), key=keys.__getitem__):
        key, path = keys[u], urls[u][1]
        while ahead < len(starts) and starts[ahead][0] <= key:
            opened, _, rule = starts[ahead]
            while stack and not opened.startswith(stack[-1][0]):
                stack.pop()
            stack.append((opened, rule))
            ahead += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        found[u] = next((rule for _, rule in reversed(stack) if path.startswith(rules[rule][2])), None)
    return found


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge(pages: DataFrame, rules: Sequence[Rule], *, default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, the rule that fits best (host and path, else null) and the verdict for every url.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's path.  ``rules`` is a list in the caller's memory and goes to every
    task; the urls stay where they are.  A missing url, or one without
    ``://``, has an empty host and path, and the default verdict unless a rule
    fits those.  Repeated rows are judged as often as they occur.
    """
    rules = list(rules)
    rest = _after_scheme(F.coalesce(F.col(url), F.lit("")))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(key), host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    target = parts.selectExpr(f"`{key}`", "host", "path", "string(null) AS rule", "string(null) AS verdict").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hosts, paths = batch.columns
            found = sweep(list(zip(hosts.to_pylist(), paths.to_pylist())), rules)
            rule = pa.array([None if i is None else rules[i][1] + rules[i][2] for i in found], pa.string())
            verdict = pa.array([default if i is None else rules[i][0] for i in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], names=[key, "host", "path", "rule", "verdict"])

    return parts.mapInArrow(run, target)
