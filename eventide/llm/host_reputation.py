"""Filter URLs by the reputation of their host, learned from labelled pages.

Hosts have few labelled pages each, so their good share is shrunk towards that of their
registered domain, the domain's towards that of its suffix, and the suffix's towards the
overall share. How strongly follows from the labels: the more alike the members of a level
are, the more a member leans on its parent. A URL is blocked when even the upper bound of
its host's share stays below the limit. Explicit rules come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import staging

#: Labels under which registered domains have three parts, as in ``example.co.uk``.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]
LEVELS = ["suffix", "domain", "host"]
#: Standard deviations between the mean and the bound, and the share a good host exceeds.
DEVIATIONS, LIMIT = 2.0, 0.5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for null and for URLs without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_levels(rows: DataFrame) -> DataFrame:
    """Add ``domain`` (registered domain) and ``suffix`` to rows with a ``host``."""
    parts = F.split("host", r"\.")
    second = F.try_element_at(parts, F.lit(-2))
    deep = (F.size(parts) > 2) & second.isin(SECOND_LEVEL) & (F.length(F.element_at(parts, -1)) == 2)
    size = F.when(deep, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), F.size(parts)), ".")
    return rows.withColumn("suffix", tail(size)).withColumn("domain", tail(size + 1))


def reputations(outcomes: DataFrame) -> tuple[dict[str, DataFrame], tuple[float, float]]:
    """Posterior counts of good and bad pages, per level and overall.

    ``outcomes`` has ``host`` and ``good`` (1 or 0); rows with a null in either teach
    nothing. Each level's table has its key, ``good_weight`` and ``bad_weight``, the
    parameters of the posterior beta distribution."""
    hosts = with_levels(outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("k")
    ))
    hosts = staging.stage(hosts, "host-outcomes")
    n, k = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    overall = (k + 1) / (n + 2)
    posterior, above = {}, None
    for depth, level in enumerate(LEVELS):
        keys = LEVELS[max(0, depth - 1) : depth + 1]
        members = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if above is None:
            members = members.withColumn("mean", F.lit(overall))
        else:
            members = members.join(above, keys[0])
        # Moments: how far members spread around their parents beyond what chance explains.
        chance = F.col("mean") * (1 - F.col("mean"))
        spread, room = members.agg(
            F.sum(F.pow(F.col("k") - F.col("n") * F.col("mean"), 2) - F.col("n") * chance),
            F.sum(F.col("n") * (F.col("n") - 1) * chance),
        ).first()
        likeness = min(max((spread or 0.0) / room if room else 0.0, 0.001), 0.9)
        strength = 1 / likeness - 1
        posterior[level] = members.select(
            level,
            (F.col("mean") * strength + F.col("k")).alias("good_weight"),
            ((1 - F.col("mean")) * strength + F.col("n") - F.col("k")).alias("bad_weight"),
        )
        above = posterior[level].select(level, (F.col("good_weight") / (F.col("good_weight") + F.col("bad_weight"))).alias("mean"))
    return posterior, (k + 1.0, n - k + 1.0)


def _rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule is a host, which stands for
    its subdomains too, with the start of a path."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and the
    reputation behind it: ``good_share`` and its upper ``bound``.

    Hosts without labelled pages have their domain's reputation, then their suffix's, then
    the overall one; without any labels that is one half with a wide bound, which blocks
    nothing. Null URLs and URLs without ``://`` have an empty host and path and are judged
    likewise. Repeated rows are judged one by one. Columns of ``pages`` named like the added
    ones are replaced. An empty table gives an empty result.
    """
    staging.prepare(pages.sparkSession)
    added = ["host", "path", "rule", "verdict", "good_share", "bound"]
    own = [c for c in pages.columns if c not in added]
    posterior, (good, bad) = reputations(outcomes)
    # All the reputation a host has, found once per host and not once per page.
    hosts = with_levels(pages.select(url_host(F.col("url")).alias("host")).distinct())
    for level in reversed(LEVELS):
        table = posterior[level].select(level, F.struct("good_weight", "bad_weight").alias(f"at_{level}"))
        hosts = hosts.join(table, level, "left")
    best = F.coalesce(*[f"at_{x}" for x in reversed(LEVELS)], F.struct(F.lit(good).alias("good_weight"), F.lit(bad).alias("bad_weight")))
    a, b = best["good_weight"], best["bad_weight"]
    deviation = F.sqrt(a * b / (a + b + 1)) / (a + b)
    hosts = hosts.select(F.col("host").alias("_host"), F.struct((a / (a + b)).alias("share"), F.least(F.lit(1.0), a / (a + b) + DEVIATIONS * deviation).alias("bound")).alias("_known"))
    name, says = _rule(rules, F.col("host"), F.col("path"))
    return (
        pages.select(*[F.col(f"`{c}`") for c in own], url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .join(hosts, F.col("host") == F.col("_host"))
        .withColumn("rule", name)
        .withColumn("verdict", F.coalesce(says, F.when(F.col("_known.bound") < LIMIT, "block").otherwise("allow")))
        .select(*[F.col(f"`{c}`") for c in own], "host", "path", "rule", "verdict", F.col("_known.share").alias("good_share"), F.col("_known.bound").alias("bound"))
    )
