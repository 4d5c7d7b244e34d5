"""URL block and allow rules that follow redirects, in Spark SQL expressions throughout.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest rule that fits a page decides. Pages without a
rule of their own share the fate of their aliases: addresses tied to each other
by redirects or canonical links form one group, and a blocked address blocks
the group's pages, but for those that a rule allows. Addresses differ by their
query. A link to an address without a query also speaks for pages that add one,
unless links name such a page itself; what a page links to is no matter for
other pages of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def query(url: Column) -> Column:
    """The query of a URL with its question mark; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"^[^?#]*+(\?[^#]*+)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps carried out."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    return F.when(F.contains(path, F.lit("/.")), F.array_join(walked, "/")).otherwise(path)


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses (host, path and query) that a page's canonical link or redirect ties together."""
    tag = lambda marks: F.regexp_extract("html", rf"(?is)<{marks}[^>]*>", 0)
    link = F.regexp_extract(tag(r"link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    jump = F.regexp_extract(tag(r"meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    host, path = host_and_path(F.col("url"))
    written = F.regexp_replace(F.regexp_replace("to", "#.*", ""), "&amp;", "&")
    targets = (pages.select(host.alias("host"), path.alias("path"), query(F.col("url")).alias("query"), F.explode(F.array(link, jump)).alias("to"))
               .withColumn("to", written).filter((F.col("to") != "") & (F.col("host") != "")))
    folder = F.concat(F.lit("/"), F.regexp_extract("path", "^/(.*/)?", 1))
    to = (F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("to"))
          .when(F.startswith("to", F.lit("//")), F.concat(F.lit("http:"), "to"))
          .when(F.startswith("to", F.lit("/")), F.concat(F.lit("http://"), "host", "to"))
          .when(F.startswith("to", F.lit("?")), F.concat(F.lit("http://"), "host", "path", "to"))
          .otherwise(F.concat(F.lit("http://"), "host", folder, "to")))
    to_host, to_path = host_and_path(F.col("to"))
    return (targets.withColumn("to", to).filter(to_host != "")
            .select(F.concat("host", "path", "query").alias("a"), F.concat(to_host, without_dots(to_path), query(F.col("to"))).alias("b"))
            .filter("a <> b"))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``query``, and the rule that decides: ``rule`` and its ``verdict``, or NULL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).
    Rules are looked up once for each distinct host, under all its parent
    domains, so a host with very many pages costs no more than another.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), query(F.col("url")).alias("query"))
    label = F.split("host", r"\.")
    parents = placed.select("host").distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(label)), lambda i: F.array_join(F.slice(label, i, F.size(label)), "."))).alias("parent"))
    fitting = (parents.join(rules.select(F.col("host").alias("parent"), F.col("path").alias("begin"), "verdict"), "parent")
               .groupBy("host").agg(F.collect_list(F.struct(
                   F.length(F.concat("parent", "begin")).alias("size"), F.concat("parent", "begin").alias("rule"), "verdict", "begin"))
                   .alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["begin"])))
    return (placed.join(fitting, "host", "left").withColumn("best", best)
            .select("page_id", "host", "path", "query", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Pages that neither a rule
    nor an alias blocks are allowed, those with a NULL or odd URL included.
    """
    judged = apply_rules(pages, rules)
    links = cut_lineage(alias_links(pages))
    groups = connected_components(links, "a", "b")
    # A blocked address need not be a page of the table: rules also apply to the addresses of the graph.
    targets = groups.select(F.col("node").alias("page_id"), F.concat(F.lit("http://"), "node").alias("url"), "component")
    blocked = (apply_rules(targets, rules).filter(F.col("verdict") == "block").select(F.col("page_id").alias("node"))
               .join(groups, "node").select("component").distinct().withColumn("by_alias", F.lit("block")))
    aliases = groups.join(blocked, "component", "left").select("node", F.coalesce("by_alias", F.lit("allow")).alias("by_alias"))
    named = links.filter(~F.contains("b", F.lit("?"))).select(F.col("b").alias("node")).distinct()
    plain = aliases.join(named, "node").select(F.col("node").alias("plain"), F.col("by_alias").alias("by_plain"))
    return (judged.withColumn("plain", F.concat("host", "path")).withColumn("node", F.concat("plain", "query"))
            .join(aliases, "node", "left").join(plain, "plain", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_alias", "by_plain", F.lit("allow")).alias("verdict")))
