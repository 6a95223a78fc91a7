"""Judge page URLs by prefix rules and a list of blocked pages.

The rules and the listed canonical URLs go into one blocked Bloom filter: a key
sets one bit in each of eight words of a single block. Each URL is looked up under
every form in which a rule or the list could name it. Most of these are not in
the filter. The rest go to an exact hash join, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 24
#: The filter has no more blocks than this, so its broadcast stays small (about 20 MB).
#: A longer list gives more false positives, which the exact join removes.
MOST_BLOCKS = 2**18


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host and path without a leading `www.` or `m.`, a trailing slash or `.html`."""
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""),
                    F.regexp_replace(url_path(url), r"(\.html|/)$", ""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key_hash: Column, word: int) -> Column:
    place = F.shiftrightunsigned(key_hash, 5 * word).bitwiseAND(31).cast("int")
    return F.call_function("shiftleft", F.lit(1), place)


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, w0..w7) of the column `key`."""
    hashed = keys.select(_block(F.col("key"), blocks).alias("block"),
                         F.xxhash64("key", F.lit(1)).alias("bits"))
    return hashed.groupBy("block").agg(
        *[F.bit_or(_bit(F.col("bits"), k)).alias(f"w{k}") for k in range(WORDS)])


def possible_hits(candidates: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose `key` the filter may hold; none that it does hold is lost."""
    columns = candidates.columns
    bits = F.xxhash64("key", F.lit(1))
    hit = F.lit(True)
    for k in range(WORDS):
        hit = hit & (F.col(f"w{k}").bitwiseAND(_bit(bits, k)) != 0)
    return (candidates.withColumn("block", _block(F.col("key"), blocks))
            .join(F.broadcast(bloom), "block").filter(hit).select(*columns))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame, *,
               id_column: str = "page_id", url: str = "url") -> DataFrame:
    """(page id, host, path, rule, verdict) of every page.

    `rules` (rule, verdict) name a host and the beginning of a path, such as
    `example.com/en/`. A rule fits its host and all subdomains, and the longest
    one that fits decides. Where none fits, the page is blocked if `blocked`
    (url) lists its canonical URL, and else allowed. Null URLs and URLs without
    `://` have an empty host and path and are allowed. Repeated pages, rules and
    list entries change nothing; further columns are ignored.
    """
    named = rules.filter(F.col("rule").isNotNull())
    listed = blocked.select(F.concat(F.lit("="), canonical_url(F.col("url"))).alias("key"),
                            F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    entries = (named.select(F.col("rule").alias("key"), "rule", "verdict")
               .unionByName(listed).filter(F.col("key") != "=")
               .groupBy("key").agg(F.max("rule").alias("rule"), F.max("verdict").alias("verdict"))
               .checkpoint())
    blocks = min(MOST_BLOCKS, 1 + entries.count() // KEYS_PER_BLOCK)
    # How long a rule's path can be; never more than the lengths of one URL's paths.
    lengths = [r[0] for r in entries.filter("rule is not null")
               .select(F.length(F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1))).distinct().collect()]
    forms = (pages.select(F.col(url).alias("url")).filter(F.col("url").isNotNull()).distinct()
             .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("label", F.split("host", r"\.")))
    hosts = F.transform(F.sequence(F.lit(1), F.size("label")),
                        lambda i: F.array_join(F.slice("label", i, F.size("label")), "."))
    paths = F.array_distinct(F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                 lambda n: n <= F.length("path")),
        lambda n: F.substring("path", 1, n)))
    keys = F.concat(
        F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))),
        F.array(F.concat(F.lit("="), canonical_url(F.col("url")))))
    hits = possible_hits(forms.select("url", F.explode(keys).alias("key")),
                         bloom_filter(entries, blocks), blocks)
    judged = (hits.join(entries.hint("shuffle_hash"), "key")
              .groupBy("url").agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)).alias("n"),
                                                 "rule", "verdict")).alias("best")))
    page = pages.select(F.col(id_column), F.col(url).alias("url"))
    return (page.join(judged, "url", "left")
            .select(id_column, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
