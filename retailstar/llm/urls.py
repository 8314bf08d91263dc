"""URL rules looked up through a blocked Bloom filter and an exact join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.bloom import BlockedBloom


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge each row's URL by the longest listed rule that fits it: the id
    column, `host`, `path`, `rule` (null if none fits) and `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. Of equally
    long rules the one with the longer host wins; of repeated rules with
    different verdicts, the alphabetically last verdict. Rules with a null
    host or verdict are left out; a null path is empty. URLs that no rule
    fits, null ones included, get `default`.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host, "path": path})
    listed = rules.where("host is not null and verdict is not null").groupBy("host", F.coalesce("path", F.lit("")).alias("start")).agg(F.max("verdict").alias("verdict"))
    keyed = listed.withColumn("key", F.xxhash64("host", "start"))
    bloom = BlockedBloom(keyed, "key")
    lengths = [row.n for row in listed.select(F.length("start").alias("n")).distinct().collect()]

    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda s: s.isNotNull())
    tried = (
        rows.where("host <> ''")
        .select("host", "path")
        .distinct()
        .select(F.struct("host", "path").alias("place"), F.explode(suffixes).alias("host"), starts.alias("starts"))
        .select("place", "host", F.explode("starts").alias("start"))
    )
    possible = tried.where(bloom.passes(F.xxhash64("host", "start")))
    rank = F.struct(F.length("host") + F.length("start"), F.length("host"), F.concat("host", "start").alias("rule"), "verdict")
    best = possible.join(listed, ["host", "start"]).groupBy("place").agg(F.max(rank).alias("best"))
    best = best.select("place.host", "place.path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    judged = rows.join(best, ["host", "path"], "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
