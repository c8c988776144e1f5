"""Judge urls by rules on hosts and path prefixes, in one sorted sweep."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.session import cut_lineage


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_key(host: Column) -> Column:
    """The host's labels from right to left, each followed by a dot.

    Every subdomain's key starts with its parent's, so a host and all its
    subdomains are one interval of the sorted keys.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", *,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's host, path, the longest rule that fits it, and that rule's verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the url's path starts with the rule's.  The longest
    text of host and path wins, then the longer host, then the first in
    order of verdict.  Pages and rules are sorted together by host key; a
    sweep keeps a stack of the rules whose interval is open.  Rules that
    opened in an earlier partition are handed to each partition's start, so a
    host with very many pages is spread over partitions.

    A url that is missing or has no ``://`` has an empty host and path and
    gets the default.  Repeated pages are judged one by one; repeated rules
    count once.  Without rules every page gets the default.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    found = found.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    id_type = found.schema["id"].dataType
    rules = rules.select(host_key(F.col("host")).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast(id_type).alias("id"), "host", "path", "verdict").distinct()
    # Paths and ids split a host that holds a large part of all pages.
    order = ["key", "kind", "path", "id"]
    dealt = cut_lineage(found.unionByName(rules).repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))

    # A rule that encloses a partition's first key, itself or a parent of it, may stand in an earlier one.
    labels = F.split(F.expr("substring(first, 1, length(first) - 1)"), "\\.")
    starts = (dealt.groupBy("part").agg(F.min("key").alias("first"))
              .select("part", labels.alias("labels")).select("part", "labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n"))
              .select(F.col("part").alias("to"), F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("n")), "."), F.lit(".")).alias("key")))
    carried = (dealt.where("kind = 0").join(starts, "key").where("part < to").drop("part").withColumnRenamed("to", "part"))
    whole = dealt.unionByName(carried)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if row.kind == 0:
                    if not stack or stack[-1][0] != row.key:
                        stack.append((row.key, {}))
                    open_rules = stack[-1][1].setdefault(len(row.path), {})
                    open_rules[row.path] = min((row.verdict, row.host), open_rules.get(row.path, (row.verdict, row.host)))
                else:
                    out.append((row.id, row.host, row.path, *_longest(stack, row.path, default)))
            yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])

    judged = (whole.repartition(parts, "part").sortWithinPartitions("part", "key", "kind")
              .mapInPandas(sweep, f"id {id_type.simpleString()}, host string, path string, rule string, verdict string"))
    return judged.withColumnRenamed("id", id_col)


def _longest(stack: list, path: str, default: str) -> tuple[str | None, str]:
    """Text and verdict of the longest open rule that the path starts with."""
    best = None
    for _, by_length in stack:
        for length, open_rules in by_length.items():
            if hit := open_rules.get(path[:length]):
                verdict, host = hit
                if best is None or (len(host) + length, len(host)) > best[0]:
                    best = (len(host) + length, len(host)), host + path[:length], verdict
    return best[1:] if best else (None, default)
