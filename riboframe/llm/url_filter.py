"""Allow and block decisions for web addresses and all their aliases.

A rule names a host and the start of a path, and holds for the host's subdomains too. Pages
without a rule of their own follow their aliases: addresses joined by redirects and by
canonical links, directly or over others, are one page under several names. If any alias is
allowed by a rule, all are; else one blocked alias blocks them. Without any rule they are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riboframe.llm.graph import connected_components
from riboframe.llm.tables import saved

ATTRIBUTE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
TAG = r"""(?i)<%s(?=\s)(?:[^>"']|"[^"]*"|'[^']*')*>"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The address that a url asks for: scheme and fragment do not tell pages apart."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), rest))


def matching_rule(df: DataFrame, rules: DataFrame, host: str, path: str) -> DataFrame:
    """``df`` with ``rule`` (a struct of host, path, verdict): the longest of ``rules`` that fits.

    There is one join for each number of labels that a rule's host can have, so rows are neither
    multiplied nor moved while Spark finds the rules small enough to broadcast. Of rules of equal
    length the one of the longer host wins; of equal ones with different verdicts, allow.
    """
    rules = rules.where("host is not null and host <> '' and path is not null and verdict in ('allow', 'block')")
    rules = rules.withColumn("labels", F.size(F.split("host", r"\.")))
    depths = sorted(r["labels"] for r in rules.select("labels").distinct().collect())
    best = F.lit(None).cast("struct<length:int,depth:int,allow:boolean,host:string,path:string,verdict:string>")
    columns = df.columns
    for depth in depths:
        rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.col("labels").alias("depth"),
                        (F.col("verdict") == "allow").alias("allow"), "host", "path", "verdict")
        side = rules.where(F.col("labels") == depth).groupBy(F.col("host").alias("rule_host")).agg(
            F.collect_set(rule).alias(f"rules_{depth}"))
        suffix = F.when(F.size(F.split(host, r"\.")) >= depth, F.substring_index(host, ".", -depth))
        df = df.join(side, suffix == F.col("rule_host"), "left").drop("rule_host")
        fitting = F.filter(f"rules_{depth}", lambda r: F.col(path).startswith(r["path"]))
        best = F.greatest(best, F.array_max(fitting))
    return df.select(*columns, F.when(best.isNotNull(), F.struct(best["host"].alias("host"), best["path"].alias("path"),
                                                               best["verdict"].alias("verdict"))).alias("rule"))


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` urls of canonical links and immediate redirects that ``pages(url, html)`` declare."""
    markup = F.regexp_replace("html", r"(?s)<!--.*?-->", " ")

    def attribute(tag: Column, name: str) -> Column:
        found = F.regexp_extract(tag, rf"(?i)\s{name}{ATTRIBUTE}", 0)
        return F.trim(F.regexp_replace(F.regexp_replace(found, r"^\s[^=]*=\s*", ""), r"""^["']|["']$""", ""))

    def tags(name: str) -> Column:
        return F.regexp_extract_all(markup, F.lit(TAG % name), F.lit(0))

    canonical = F.transform(F.filter(tags("link"), lambda t: attribute(t, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")),
                            lambda t: attribute(t, "href"))
    refresh = F.transform(F.filter(tags("meta"), lambda t: attribute(t, "http-equiv").rlike("(?i)^refresh$")),
                          lambda t: F.regexp_extract(attribute(t, "content"), r"""(?i)^[\s\d.]*[;,]\s*url\s*=\s*["']?([^"']*)""", 1))
    declared = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select(
        F.col("url").alias("source"), F.explode(F.concat(canonical, refresh)).alias("target"))
    target = F.replace(F.trim("target"), F.lit("&amp;"), F.lit("&"))
    scheme, site = F.regexp_extract("source", r"^[^:/?#]+:", 0), F.regexp_extract("source", r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_extract("source", r"^[^:/?#]+://[^/?#]*(?:[^?#]*/)?", 0)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(F.regexp_extract("source", r"^[^?#]*", 0), target))
            .otherwise(F.concat(folder, F.when(folder == site, "/").otherwise(""), target)))
    return declared.where(target != "").select("source", full.alias("target"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Decide for every row of ``pages(url, ...)`` whether it may be used.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block), ``links`` has the urls
    ``source`` and ``target`` of redirects and canonical links. Returns ``row`` (the input row as a
    struct), ``host``, ``path``, ``rule`` (the page's own rule as host and path, else null) and ``verdict``.

    A null url, or one without ``://``, has an empty host and path, fits no rule, has no aliases and
    is allowed. Repeated rows each get the verdict. Links with a null or such an end are ignored.
    """
    ends = saved(links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
                 .where("a <> b").distinct(), "url_links")
    urls = matching_rule(pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"),
                                      path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address")),
                         rules, "host", "path")
    own = F.col("rule.verdict")
    if ends.isEmpty():
        passed_on = F.lit(None).cast("string")
    else:
        aliases = connected_components(ends)
        judged = matching_rule(aliases.withColumn("url", F.concat(F.lit("://"), "node"))
                               .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))),
                               rules, "host", "path")
        # "allow" sorts before "block", so the smallest verdict is the one with precedence.
        decided = judged.groupBy("component").agg(F.min("rule.verdict").alias("passed_on")).where("passed_on is not null")
        decided = aliases.join(decided, "component").select(F.col("node").alias("address"), "passed_on")
        urls = urls.join(decided, "address", "left")
        passed_on = F.col("passed_on")
    return urls.select("row", "host", "path", F.concat("rule.host", "rule.path").alias("rule"),
                       F.coalesce(own, passed_on, F.lit("allow")).alias("verdict"))
