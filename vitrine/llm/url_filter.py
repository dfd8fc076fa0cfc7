"""URL allow and block lists, matched with a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.workers import ship_package
from vitrine.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The rules of the page crawl: national sections that are wanted or unwanted on shared domains.
CRAWL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dicts: reversed host labels, then whole path segments, then the begun last segment.

    A rule is ``(verdict, "host/path")``.  Of equal rules with both verdicts, ``block`` holds.
    """
    root: dict = {}
    for verdict, rule in sorted(rules):
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block, not {verdict!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("/", {})  # a slash cannot be a host label
        *whole, begun = (slash + path).split("/")
        for segment in whole:
            node = node.setdefault("/" + segment, {})
        node.setdefault("ends", {})[begun] = (rule, verdict)
    return root


def _longest_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        ends = node.get("ends")
        if ends:
            for n in range(len(segment), -1, -1):
                if segment[:n] in ends:
                    found = ends[segment[:n]]
                    break
        node = node.get("/" + segment)
        if node is None:
            break
    return found


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest matching rule: most host labels first, then longest path."""
    on_path, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node:
            on_path.append(node["/"])
    segments = path.split("/") if on_path else []
    for paths in reversed(on_path):
        found = _longest_path(paths, segments)
        if found:
            return found
    return None


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow",
                max_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to every row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    the path from there to ``?``, ``#`` or the end.  A URL that is NULL or has no ``://`` has an
    empty host and path.  A rule fits its host and all subdomains if the URL's path starts with the
    rule's path; without a fitting rule ``rule`` is NULL and the verdict is ``default``.
    Existing columns of the four names are replaced; repeated rows are judged each.

    The trie is sent to every executor, so the list may hold at most ``max_rules`` rules (a few
    hundred bytes each); a longer one raises ValueError.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules exceed max_rules={max_rules}")
    ship_package(pages.sparkSession)
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(address, pattern, 1), UPPER, LOWER)
    judged = pages.withColumns({"host": host, "path": F.regexp_extract(address, pattern, 2)})
    return (judged.withColumn("_judged", judge("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the crawl rules on every page: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(table_path(tables, "pages")).select("page_id", "url")
    return filter_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
