"""Filtering of web pages by rules on their URLs.

Each rule is a regular expression over ``host/path?query`` together with the
literal tokens that every URL it fits must hold. A rule is filed under the one
of its tokens that is rarest among the URLs at hand; a URL looks up its own
tokens, and only the rules found that way run their expression on it. All of
it is DataFrame work inside Spark's generated code.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs that ``pattern`` fits.

    ``pattern`` is a Java regular expression searched in the lower-case host, the
    path and the query, written as one string. ``tokens`` are runs of letters
    and digits, in lower case, that appear whole in every URL it fits; a rule
    without any is tried on all URLs. Rules with higher ``weight`` win, then
    those earlier by ``name``.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int = 0


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with all its subdomains, and paths that begin with ``path``.

    It outweighs every general pattern, and longer ones outweigh shorter ones.
    The last token of ``path`` may go on in a URL, so it counts as a token only
    if the path closes it.
    """
    whole = path if re.search(r"[^A-Za-z0-9]$", path) else re.sub(r"[A-Za-z0-9]+$", "", path)
    tokens = re.findall(TOKEN, host.lower()) + re.findall(TOKEN, whole.lower())
    return UrlRule(host + path, verdict, rf"^(?:[^/?#]*\.)?{_literal(host.lower())}{_literal(path)}",
                   tuple(tokens), 1000 + len(host + path))


def _literal(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def segment_rule(word: str) -> UrlRule:
    """Block URLs with ``word`` as a whole path segment, however it ends."""
    return UrlRule(f"/{word}/", BLOCK, rf"/{_literal(word)}(?:[/?#.]|$)", tuple(re.findall(TOKEN, word)))


def host_rule(word: str, *unless: str) -> UrlRule:
    """Block hosts with ``word`` as a whole token, but not those that also hold
    a token of ``unless``. User names before an ``@`` do not count as host."""
    spared = rf"(?!(?:[^/?#]*[^a-z0-9/?#])?(?:{'|'.join(unless)})(?![a-z0-9]))" if unless else ""
    return UrlRule(f"host {word}", BLOCK, rf"^{spared}(?:[^/?#]*[^a-z0-9/?#])?{word}(?![a-z0-9]|[^/?#]*@)", (word,))


# Parts of a site that hold no text of their own: accounts, shops, listings.
SEGMENT_RULES = tuple(segment_rule(w) for w in (
    "login", "logout", "signin", "signup", "register", "account", "password", "cart", "checkout", "basket",
    "wishlist", "search", "tag", "tags", "calendar", "feed", "rss", "print", "share", "admin", "wp-admin",
    "wp-login", "cgi-bin", "captcha", "unsubscribe"))

# Sites that name themselves as gambling, pornography, pill shops, spam or ad tracking.
# Words with a harmless use as well are spared beside a word that tells of it.
HOST_RULES = (*(host_rule(w) for w in (
    "casino", "casinos", "bets", "betting", "sportsbook", "bookmaker", "bookmakers", "poker", "roulette", "jackpot",
    "porn", "porno", "xxx", "hentai", "nudes", "camgirls", "escorts",
    "pill", "pills", "viagra", "cialis", "levitra",
    "spammer", "spammers", "linkfarm",
    "adserver", "adservers", "adservice", "adtrack", "adtracker", "adtracking", "popunder")),
    host_rule("gambling", "addiction", "help", "commission", "gov"),
    host_rule("adult", "education", "learning", "literacy", "care", "edu", "gov"),
    host_rule("sex", "education", "health", "edu", "gov"),
    host_rule("spam", "anti", "filter", "stop", "report"),
    host_rule("ads", "edu"))

GENERAL_RULES = (*SEGMENT_RULES, *HOST_RULES)


def host_and_path(url: Column) -> tuple[Column, Column, Column]:
    """Host in lower case, path, and what follows the path.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end; the path from there to ``?``, ``#`` or the end. All are empty for a
    null URL or one without ``://``.
    """
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    tail = F.substring(rest, F.length(host) + F.length(path) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path, tail


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL: ``(page_id, host, path, rule, verdict)``.

    One row per input row, repeated and null IDs included. ``rule`` names the
    winning rule and is null where none fits, which leaves ``default``; so do a
    null URL and one without ``://``. Equal URLs are judged once. The rules are
    part of the plan, so their number is bounded by what the caller can list.
    """
    spark, listed = pages.sparkSession, list(rules)
    parts = pages.select(F.col(id_col).alias("page_id"), *(c.alias(n) for n, c in zip(
        ("host", "path", "tail"), host_and_path(F.col(url_col)))))
    if not listed:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    urls = parts.groupBy("host", "path", "tail").agg(F.count("*").alias("rows")).withColumn(
        "tokens", F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path", "tail")), F.lit(TOKEN), F.lit(0))))
    filed = _filed_rules(_rule_table(spark, listed), urls)
    # The empty token files the rules that have none.
    asked = urls.where(F.col("host") != "").select("host", "path", "tail", F.explode(F.concat("tokens", F.array(F.lit("")))).alias("token"))
    fits = F.expr("regexp_like(concat(host, path, tail), pattern)")
    won = (asked.join(filed, "token").where(fits).groupBy("host", "path", "tail")
           .agg(F.max_by(F.struct("rule", "verdict"), F.struct("weight", -F.col("number"))).alias("won")))
    return (parts.join(won, ["host", "path", "tail"], "left")
            .select("page_id", "host", "path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def _rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("number"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"),
                     F.lit(r.pattern).alias("pattern"), F.lit(r.weight).alias("weight"),
                     F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("tokens"))
            for i, r in enumerate(sorted(set(rules), key=lambda r: r.name))]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _filed_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each rule under the token that the fewest rows hold."""
    wanted = rules.select("number", F.explode("tokens").alias("token"))
    held = (urls.select("rows", F.explode("tokens").alias("token"))
            .join(wanted.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.sum("rows").alias("rows")))
    rarest = (wanted.join(held, "token", "left").groupBy("number")
              .agg(F.min_by("token", F.struct(F.coalesce("rows", F.lit(0)), "token")).alias("token")))
    return rules.join(rarest, "number", "left").withColumn("token", F.coalesce("token", F.lit(""))).drop("tokens")


# Which parts of the site families are wanted.
SITE_RULES = (site_rule(ALLOW, "org", "/"), site_rule(BLOCK, "example.org", "/es/"),
              site_rule(BLOCK, "example.org", "/en/1"), site_rule(ALLOW, "com", "/fr/"), site_rule(BLOCK, "com", "/de/"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages does their URL let in, and by which rule?

    ``rule`` names the site rule that decides. Where none fits, it is null and
    ``general_rule`` names the general rule that blocks the page, if one does.
    """
    judged = judge_urls(spark.read.parquet(f"{root}/pages.parquet"), (*SITE_RULES, *GENERAL_RULES))
    of_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~of_site, F.col("rule")).alias("general_rule"))
