"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule is a canonical ``host/path`` prefix: it fits its host and all subdomains when the URL's path
starts with the rule's path. Every prefix of a URL that could be listed is tested against a Bloom
filter whose bits for one entry lie in a single 64-bit block. Only possible hits take part in the
exact join with the rules, which removes false positives. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import ascii_lower

#: Most 64-bit blocks of the filter (some 16 MB as a table). Beyond about 8 million rules results stay
#: exact, but more candidates pass to the join.
MAX_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: str) -> Column:
    """Four bits of one 64-bit word, taken from a second hash of the key."""
    mixed = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftright(mixed, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _labels(host: str) -> Column:
    """Number of dot-separated labels of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def candidates(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",)) -> tuple[DataFrame, DataFrame]:
    """The prefixes of each page's URL that may be listed (``_key``; null if none), and the distinct rules."""
    listed = (rules.where(F.col("rule").contains("/"))
              .groupBy("rule").agg(F.max("verdict").alias("verdict"))
              .withColumn("rule_host", F.substring_index("rule", "/", 1))
              .withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)")))
    total = listed.count()
    blocks = min(MAX_BLOCKS, total // 8 + 1)
    filled = (listed.groupBy(_block("rule", blocks).alias("_block"))
              .agg(F.bit_or(_bits("rule")).alias("_word")))
    # Only prefixes with as many host labels and path characters as some rule has can be listed.
    shapes = listed.select(_labels("rule_host").alias("labels"), F.length("rule_path").alias("chars")).distinct()
    lengths = F.from_json(F.lit(json.dumps([row.asDict() for row in shapes.collect()])),
                          "array<struct<labels: int, chars: int>>")

    rows = pages.select(F.struct(*keep).alias("_kept"), url_host(F.col(url)).alias("_host"),
                        url_path(F.col(url)).alias("_path"), F.monotonically_increasing_id().alias("_row"))
    fitting = F.filter(lengths, lambda shape: (shape["labels"] <= _labels("_host")) & (shape["chars"] <= F.length("_path")))
    prefixes = F.transform(fitting, lambda shape: F.concat(
        F.call_function("substring_index", F.col("_host"), F.lit("."), -shape["labels"]),
        F.call_function("left", F.col("_path"), shape["chars"])))
    candidates = rows.select("*", F.posexplode_outer(prefixes).alias("_place", "_prefix"))
    # A page's first candidate stays in any case, so that every page has a row.
    possible = (candidates.withColumn("_at", _block("_prefix", blocks))
                .join(F.broadcast(filled), F.col("_at") == F.col("_block"), "left")
                .withColumn("_key", F.when(F.col("_word").bitwiseAND(_bits("_prefix")) == _bits("_prefix"), F.col("_prefix")))
                .where(F.col("_key").isNotNull() | (F.coalesce("_place", F.lit(0)) == 0)))
    return possible, listed


def join_rules(possible: DataFrame, listed: DataFrame) -> DataFrame:
    """Candidates with their rule, if they are listed. Those without a key are spread by row, not sent to one task."""
    key = F.coalesce("_key", F.concat(F.lit("\0"), F.col("_row").cast("string")))
    return possible.join(listed, key == F.col("rule"), "left")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",),
               unlisted: str = "allow") -> DataFrame:
    """``keep`` columns with host, path, the longest fitting rule and its verdict, one row per page row.

    ``rules`` has ``rule`` (``host/path``, canonical: lower-case host) and ``verdict``. Of equally long
    fitting rules the one with the longer host wins; of repeated rules, ``block`` wins over ``allow``.
    Rules that are null or without ``/`` fit nothing. URLs that are null or lack ``://`` have an empty
    host and path and get the ``unlisted`` verdict, as every URL without a fitting rule does. Repeated
    page rows stay repeated; an empty table gives an empty result.
    """
    joined = join_rules(*candidates(pages, rules, url, keep))
    best = F.max(F.when(F.col("rule").isNotNull(),
                        F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict"))).alias("_best")
    return (joined.groupBy("_row")
            .agg(F.any_value("_kept").alias("_kept"), F.any_value("_host").alias("host"),
                 F.any_value("_path").alias("path"), best)
            .select("_kept.*", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(unlisted)).alias("verdict")))
