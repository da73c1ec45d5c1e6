"""URL filtering by rules, and by the reputation of hosts where no rule speaks.

The share of a host's pages that rules block is shrunk towards that of its
registered domain, and this one towards its suffix's, through beta-binomial
priors whose strength is estimated from the pages themselves. Pages without a
rule count as not blocked: where rules can only block, the pages they decide
would make any host look bad. A page is blocked if even the lower bound of its
host's posterior share lies above a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict): a host with all its subdomains, then the start of the path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Levels from the top, as expressions of the host; a registered domain is taken as the last two labels.
_LEVELS = (("suffix", "substring_index(host, '.', -1)"), ("domain", "substring_index(host, '.', -2)"), ("site", "host"))


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host and path; both empty if the url is null or has no ://."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _CAPITALS.lower()), F.regexp_extract(url, _URL, 2)


def longest_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of rule and verdict; null if none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, path = rule.split("/", 1)
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def _strength(groups: DataFrame) -> float:
    """How many pages the prior is worth, by the method of moments, from blocked, n and prior mean of each group."""
    spread = F.col("mean") * (1 - F.col("mean"))
    row = groups.agg(F.sum(F.col("n") * F.pow(F.col("blocked") / F.col("n") - F.col("mean"), 2)).alias("found"),
                     F.sum(spread).alias("least"), F.sum(spread * (F.col("n") - 1)).alias("room")).first()
    if not row.room:
        return 1.0
    correlation = min(max((row.found - row.least) / row.room, 1e-4), 0.5)
    return 1 / correlation - 1


def reputations(pages: DataFrame) -> tuple[DataFrame, ...]:
    """One table a level (suffix, domain, site): its key, and a and b of the posterior beta distribution.

    `pages` has host and verdict, null where no rule fits. Suffixes, domains and sites without any verdict
    are left out. The top level starts from an even prior worth two pages.
    """
    counts = pages.groupBy("host").agg(F.count_if(F.col("verdict") == "block").alias("blocked"), F.count("verdict").alias("decided"),
                                       F.count("*").alias("n")).checkpoint()
    tables: list[DataFrame] = []
    above = None
    for name, key in _LEVELS:
        groups = counts.groupBy(F.expr(key).alias(name), *([F.expr(above).alias("above")] if above else [])).agg(
            F.sum("blocked").alias("blocked"), F.sum("decided").alias("decided"), F.sum("n").alias("n")).where("decided > 0")
        if above:
            upper = tables[-1].select(F.col(tables[-1].columns[0]).alias("above"), (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"))
            groups = groups.join(upper, "above")
            weight = _strength(groups)
        else:
            groups, weight = groups.withColumn("mean", F.lit(0.5)), 2.0
        tables.append(groups.select(name, (F.col("mean") * weight + F.col("blocked")).alias("a"),
                                    ((1 - F.col("mean")) * weight + F.col("n") - F.col("blocked")).alias("b")).checkpoint())
        above = key
    return tuple(tables)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5,
               deviations: float = 2.0) -> DataFrame:
    """Per page page_id, host, path, rule, verdict and blocked_share, the lower bound for its host.

    A host on which no rule decides a page is judged by its domain, then by its
    suffix. Without any such page, its share is 0 and the page is allowed.
    """
    host, path = split_url()
    judged = (pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", longest_rule(rules))
              .select("page_id", "host", "path", "fit.rule", "fit.verdict"))
    tables = reputations(judged.select("host", "verdict"))
    total = F.col("a") + F.col("b")
    bound = F.col("a") / total - deviations * F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    # judged per host first, so that a host with most of the pages is one row here
    hosts = judged.select("host").distinct()
    for (name, key), table in zip(_LEVELS, tables, strict=True):
        hosts = hosts.withColumn(name, F.expr(key)).join(table.select(name, bound.alias(f"{name}_share")), name, "left")
    shares = hosts.select("host", F.coalesce("site_share", "domain_share", "suffix_share", F.lit(0.0)).alias("blocked_share"))
    return judged.join(shares, "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("blocked_share") > threshold, "block").otherwise("allow")).alias("verdict"),
        "blocked_share")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
