"""URL block and allow rules that also reach the aliases of a page.

Rules name a host, with its subdomains, and the start of a path; the longest
rule that fits decides.  Pages that no rule fits follow their aliases: urls
that redirects and canonical links connect, over any number of steps.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.components import connected_components
from staystar.llm.tables import stored

#: ``net/`` fits all of .net; ``example.org/es/`` the paths below /es/ on example.org and its subdomains.
Rule = tuple[str, str]  # (allow or block, host and start of the path)

ATTRIBUTE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
CANONICAL = r"""(?i)<link\b[^>]*?\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?i)<meta\b[^>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null."""
    options = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        options.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*options)) if options else F.lit(None).cast(
        "struct<length:int,rule:string,verdict:string>")


def address(url: Column) -> Column:
    """A url without scheme and fragment: what its aliases are matched by."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def _attribute(tag: Column, name: str) -> Column:
    return F.concat(*[F.regexp_extract(tag, rf"(?i)\b{name}{ATTRIBUTE}", k) for k in (1, 2, 3)])


def resolved(link: Column, url: Column) -> Column:
    """A link of a page as a full url; null for an empty link."""
    link = F.trim(F.replace(link, F.lit("&amp;"), F.lit("&")))
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    return (F.when(link == "", None).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (url, target) from each page's canonical link and its refresh to another address."""
    url, html = F.col(url_col), F.col(html_col)
    canonical = _attribute(F.regexp_extract(html, CANONICAL, 0), "href")
    refresh = F.regexp_extract(_attribute(F.regexp_extract(html, REFRESH, 0), "content"),
                               r"""(?i)\burl\s*=\s*['"]?([^'"]*)""", 1)
    return (pages.where(html.rlike("(?i)canonical|refresh") & url.contains("://"))
            .select(url.alias("url"), F.explode(F.array(resolved(canonical, url), resolved(refresh, url))).alias("target"))
            .where("target is not null"))


def judged(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, id_col: str = "page_id",
           url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page with host, path, the rule that fits it, and a verdict.

    A page's own rule decides.  Without one, the page is allowed if a rule
    allows any of its aliases, else blocked if a rule blocks one, else allowed.
    ``redirects`` adds edges (url, target), as a crawl log has them.  A null url
    has no host, no path and no aliases.  Rows that repeat are judged alike.
    """
    url = F.col(url_col)
    own = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"),
                       address(url).alias("address")).withColumn("own", deciding_rule(F.col("host"), F.col("path"), rules))
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    members = stored(connected_components(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
                                          .dropna()), "url-aliases")
    as_url = F.concat(F.lit("x://"), F.col("node"))
    ruled = members.withColumn("verdict", deciding_rule(host_of(as_url), path_of(as_url), rules)["verdict"])
    groups = ruled.groupBy("component").agg(F.min("verdict").alias("shared"))  # allow sorts before block
    shared = (members.join(groups, "component").where("shared is not null")
              .select(F.col("node").alias("address"), "shared"))
    return own.join(shared, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"))
