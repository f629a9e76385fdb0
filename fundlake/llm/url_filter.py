"""Allow and block rules for page addresses, held in a cascade of Bloom filters.

A rule is a key ``host/path/``: it fits its host and all subdomains when the address's
path starts with the rule's path (which ends in ``/``).  The longest fitting rule wins.

Testing every address against a rule list by joins would shuffle the addresses.  A Bloom
filter needs no join but errs.  A cascade does not err on a known key universe: level 1
holds the listed keys; level 2 holds the keys of the corpus that level 1 accepts wrongly;
level 3 the listed keys that level 2 accepts wrongly; and so on until a level accepts no
key wrongly.  A key's first rejecting level then tells exactly whether it is listed.  The
universe is every key that any address of the corpus can match.

Size: each level holds about ``bits_per_key`` bits for a listed key (the first level more,
by the logarithm of universe over list), so what goes to the executors follows the rule
list and not the corpus.

Defined results for odd rows: a null address, or one without ``://``, has an empty host and
path and fits no rule; repeated addresses are judged alike; an empty table or rule list
gives no matches; further columns are kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read_table, staged

ALLOW, BLOCK = "allow", "block"
#: Language sections that the crawl policy allows or blocks.
DEFAULT_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
MAX_LEVELS = 64


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, max_labels: int, max_folders: int) -> Column:
    """Every key ``host suffix + path prefix`` that a rule could have, longest first.

    No rule has more host labels than ``max_labels`` or more folders in its path than
    ``max_folders``, so longer keys need no test.
    """
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    depth = F.size(F.split(path, "/", -1)) - 1
    prefixes = F.when(depth > 0, F.transform(
        F.sequence(F.lit(1), F.least(depth, F.lit(max_folders + 1))),
        lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/"))))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(
        prefixes, lambda p: F.concat(s, p))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct(
        (-F.length(k)).alias("size"), F.instr(k, "/").alias("host_end"), k.alias("key"))))
    return F.coalesce(F.transform(ranked, lambda k: k["key"]), F.array().cast("array<string>"))


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: ``bits`` as bytes, tested with ``hashes`` positions per key."""

    level: int
    hashes: int
    bits: bytes

    def accepts(self, key: Column) -> Column:
        size, data, hit = len(self.bits) * 8, F.lit(bytearray(self.bits)), F.lit(True)
        for position in bit_positions(key, self.level, self.hashes, size):
            byte = F.conv(F.hex(F.substring(data, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
            hit = hit & (F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1)
        return hit


def bit_positions(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]


def build_level(keys: DataFrame, level: int, error_rate: float) -> BloomLevel | None:
    """A Bloom filter of the column ``key``; None where there are no keys."""
    count = keys.count()
    if not count:
        return None
    hashes = max(1, round(-math.log2(error_rate)))
    size = 64 * math.ceil(count * hashes / math.log(2) / 64)
    bytes_set = (keys.select(F.explode(F.array(*bit_positions(F.col("key"), level, hashes, size))).alias("at"))
                 .groupBy(F.floor(F.col("at") / 8).alias("byte"))
                 .agg(F.bit_or(F.expr("shiftleft(1, CAST(at % 8 AS INT))")).alias("bits")))
    bits = bytearray(size // 8)
    for row in bytes_set.toLocalIterator():
        bits[row["byte"]] = row["bits"]
    return BloomLevel(level, hashes, bytes(bits))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe``.

    Both have a column ``key``; ``listed`` holds distinct keys.  The first error rate is
    the listed share of the universe, so the first level accepts about as many wrong keys
    as there are listed ones; later levels halve what is left.
    """
    n_listed, n_universe = listed.count(), universe.count()
    if not n_listed or not n_universe:
        return []
    rate = min(0.5, n_listed / n_universe)
    levels: list[BloomLevel] = []
    inside, outside = listed, None
    while len(levels) < MAX_LEVELS:
        filtered = build_level(inside, len(levels) + 1, rate)
        if filtered is None:
            return levels
        levels.append(filtered)
        wrong = universe.join(listed, "key", "left_anti") if outside is None else outside
        inside, outside = staged(wrong.where(filtered.accepts(F.col("key"))), "url_filter"), inside
        rate = 0.5
    raise RuntimeError(f"cascade did not settle in {MAX_LEVELS} levels")


def is_listed(key: Column, levels: list[BloomLevel]) -> Column:
    """Exact membership of a universe key: listed when an odd number of levels accept it
    before the first one that rejects."""
    answer = F.lit(len(levels) % 2 == 1)
    for at in range(len(levels) - 1, -1, -1):
        answer = F.when(~levels[at].accepts(key), F.lit(at % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` lists (host, path, allow or block) with distinct host and path.  Addresses
    that fit no rule have a null rule and the ``default`` verdict.
    """
    spark = pages.sparkSession
    names = [(h + p, v) for h, p, v in rules]
    if len({n for n, _ in names}) < len(names) or any(not p.endswith("/") for _, p, _ in rules):
        raise ValueError("rules need distinct keys and paths that end in '/'")
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    keys = rule_keys(F.col("host"), F.col("path"),
                     max((h.count(".") + 1 for h, _, _ in rules), default=1),
                     max((p.count("/") - 1 for _, p, _ in rules), default=0))
    universe = staged(judged.select(F.explode(keys).alias("key")).distinct(), "url_filter")
    table = spark.createDataFrame(names, "key string, verdict string")
    listed = build_cascade(table.select("key"), universe)
    blocked = build_cascade(table.where(F.col("verdict") == BLOCK).select("key"), universe)
    rule = F.get(F.filter(keys, lambda k: is_listed(k, listed)), F.lit(0))
    verdict = F.when(F.col("rule").isNull(), default).when(
        is_listed(F.col("rule"), blocked), BLOCK).otherwise(ALLOW)
    return judged.withColumn("rule", rule).withColumn("verdict", verdict)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed page with the verdict of the default address rules."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")
