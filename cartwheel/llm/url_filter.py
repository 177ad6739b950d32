"""Exact list lookups for URLs by a cascade of Bloom filters, in DataFrame functions alone.

The first filter holds the listed keys; the second holds the keys of the
corpus that the first one takes for listed by mistake; the third holds the
listed keys that the second one catches, and so on until a level makes no
mistake. As the mistakes are collected over every key that the corpus holds, a
lookup is exact for all of them and needs no join: the filters are constants
of a few bits for each listed key, since the first one is sized so that its
mistakes over the whole corpus are about as few as the listed keys.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``action`` for a host with its subdomains, where the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter as a constant: bit n is bit n % 8 of byte n // 8."""

    bits: bytes
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        size = F.lit(len(self.bits) * 8)
        return [F.pmod(F.xxhash64(F.lit(self.seed * 64 + i), key), size) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        def is_set(at: Column) -> Column:
            byte = F.substring(F.lit(self.bits), F.floor(at / 8).cast("int") + 1, F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, self.positions(key)))


def _keys(spark: SparkSession, keys: Collection[str]) -> DataFrame:
    return spark.createDataFrame([(k,) for k in keys], "key string")


def build_bloom(spark: SparkSession, keys: Collection[str], mistakes: float, seed: int) -> Bloom:
    """A filter of ``keys`` that takes about the share ``mistakes`` of other keys for its own."""
    size = max(8, math.ceil(len(keys) * -math.log(mistakes) / math.log(2) ** 2 / 8) * 8)
    empty = Bloom(bytes(size // 8), max(1, round(-math.log2(mistakes))), seed)
    at = _keys(spark, keys).select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at")).distinct()
    bits = bytearray(empty.bits)
    for row in at.toLocalIterator():
        bits[row["at"] // 8] |= 1 << row["at"] % 8
    return Bloom(bytes(bits), empty.hashes, seed)


def build_cascade(universe: DataFrame, column: str, listed: Collection[str]) -> list[Bloom]:
    """Filters that together hold exactly the keys ``listed`` among all keys in ``universe``.

    ``universe`` has an array of keys in ``column``. Its keys are read once;
    only the first filter's mistakes, about as many as ``listed`` has keys,
    come to the driver.
    """
    spark, listed = universe.sparkSession, set(listed)
    if not listed:
        return []
    sizes = universe.agg(F.sum(F.size(column)).alias("n")).first()
    share = min(0.5, len(listed) / max(1, sizes["n"] or 0))
    first = build_bloom(spark, listed, share, 0)
    caught = universe.select(F.explode(F.filter(column, first.has)).alias("key")).distinct()
    wrong = {r["key"] for r in caught.join(_keys(spark, listed), "key", "left_anti").toLocalIterator()}
    levels, inside, outside = [first], wrong, listed
    while inside:
        levels.append(level := build_bloom(spark, inside, 0.5, len(levels)))
        caught = {r["key"] for r in _keys(spark, outside).where(level.has(F.col("key"))).toLocalIterator()}
        inside, outside = caught, inside
    return levels


def in_cascade(levels: Sequence[Bloom], key: Column) -> Column:
    """Whether ``key``, one of the keys the cascade was built over, is listed."""
    if not levels:
        return F.lit(False)
    return levels[0].has(key) & ~in_cascade(levels[1:], key)


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower-cased) and ``path`` of the text in ``url``; both are empty without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    parts = "://([^/?#]*)([^?#]*)"
    return df.withColumns(
        {
            "host": F.translate(F.regexp_extract(whole, parts, 1), *_LOWER),
            "path": F.regexp_extract(whole, parts, 2),
        }
    )


def candidate_keys(rules: Collection[Rule], host: Column, path: Column) -> Column:
    """Every host ending and path beginning, put together, that is as long as some rule's."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.size(F.split(host, r"\."))
    keys = [
        F.when(
            (labels >= n) & (F.length(path) >= length),
            F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)),
        )
        for n, length in shapes
    ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def judge_urls(df: DataFrame, rules: Collection[Rule], id_column: str, url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``df``; the longest rule that fits decides.

    ``rule`` is null and the verdict "allow" where none fits, as for null URLs
    and texts that are no URL. Repeated rows are each judged. Of two rules of
    one length the one later in the alphabet wins. Other columns of ``df``
    play no part, whatever their names.
    """
    pages = with_host_and_path(df.select(F.col(id_column).alias("id"), F.col(url).alias("url")), "url")
    keyed = pages.withColumn("keys", candidate_keys(rules, F.col("host"), F.col("path"))) if rules else pages
    if not rules:
        found = keyed.withColumn("rule", F.lit(None).cast("string"))
        blocked = F.lit(False)
    else:
        listed = build_cascade(keyed, "keys", {r.key for r in rules})
        block = {r.key for r in rules if r.action == "block"}
        only_rules = _keys(df.sparkSession, {r.key for r in rules}).select(F.array("key").alias("keys"))
        blocks = build_cascade(only_rules, "keys", block)
        hits = F.filter("keys", lambda k: in_cascade(listed, k))
        longest = F.array_max(F.transform(hits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
        found = keyed.withColumn("rule", longest["key"])
        blocked = F.col("rule").isNotNull() & in_cascade(blocks, F.col("rule"))
    return found.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
    )
