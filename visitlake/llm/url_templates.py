"""Verdicts on URLs from a tree of path templates learned for each host.

Paths of a host are laid in a tree, one level for each segment. Segments with
digits become wildcards. Branches of one parent are merged too if paths below them
are spread alike and labels as well, however many branches there are. Each resulting template is judged by the labelled pages among its own: it is blocked
if their smoothed share of blocked ones is high, and if enough of its pages are
labelled at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Levels below a branch in which paths are compared to tell whether branches are alike.
AHEAD = 2
#: Branches are merged if their spreads of lower paths and of labels are this close to those of the average branch.
ALIKE = 0.25
#: Pages that the common share counts for when a template's or branch's own share is smoothed.
PRIOR = 4.0
#: A template is blocked from this share of blocked pages on, if this part of its pages is labelled.
BLOCKED, LABELLED = 0.8, 0.5

WILDCARD = "*"
#: Merged branches whose pages mostly end there, and others. No segment holds a slash.
MERGED_ENDS, MERGED = "*/", "*/*"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^(?:(?!://).)*+://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?:(?!://).)*+://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct (rule, verdict); null if none does.

    A rule fits its host and all hosts below it, for paths that start with its path.
    """
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits)


def path_template(path: Column) -> Column:
    """The segments of a path, with ``*`` for those that hold digits or are very long."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), WILDCARD).otherwise(s))


def _parents(tree: DataFrame, level: int, least: int) -> DataFrame:
    """(host, parent) of all branches that part at ``level`` or below, and have at least ``least`` pages there."""
    rows = tree.where(F.size("merged") > level).groupBy("host", F.slice("merged", 1, level).alias("parent"))
    return stored(rows.agg(F.sum("pages").alias("pages"), F.count("*").alias("templates")).where((F.col("pages") >= least) & (F.col("templates") > 1)).select("host", "parent"), "parents")


def _merged(tree: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    """``tree`` with one name at ``level`` of ``merged`` for branches of ``parents`` that are alike.

    Branches at which most pages end are compared with each other, and so are the
    rest. Every branch weighs the same in the average. Few pages tell little, so
    small branches differ less from it than large ones with the same shares.
    """
    group, branch = ["host", "parent", "ends"], ["host", "parent", "branch"]
    rows = tree.where(F.size("merged") > level)
    rows = rows.select("host", F.slice("merged", 1, level).alias("parent"), F.get("merged", F.lit(level)).alias("branch"), F.slice("merged", level + 2, AHEAD).alias("below"), "pages", "judged", "bad").join(parents, ["host", "parent"])
    ends = 2 * F.sum(F.when(F.size("below") == 0, F.col("pages")).otherwise(0)) > F.sum("pages")
    branches = rows.groupBy(*branch).agg(F.sum("pages").alias("of_branch"), ends.alias("ends"))
    parts = [("path", F.col("below"), F.col("pages")), ("label", F.array(F.lit("block")), F.col("bad")), ("label", F.array(F.lit("allow")), F.col("judged") - F.col("bad")), ("label", F.array(F.lit("none")), F.col("pages") - F.col("judged"))]
    traits = rows.select(*branch, F.inline(F.array(*(F.struct(F.lit(k).alias("trait"), v.alias("value"), n.alias("n")) for k, v, n in parts))))
    traits = traits.where("n > 0").groupBy(*branch, "trait", "value").agg(F.sum("n").alias("n")).join(branches, branch).withColumn("own", F.col("n") / F.col("of_branch"))
    average = traits.groupBy(*group, "trait", "value").agg(F.sum("own").alias("common")).join(branches.groupBy(*group).agg(F.count("*").alias("branches")), group)
    average = average.withColumn("common", F.col("common") / F.col("branches"))
    distance = (F.sum(F.abs(F.col("own") - F.col("common"))) + 1 - F.sum("common")) / 2 * F.first("of_branch") / (F.first("of_branch") + PRIOR)
    distances = traits.join(average, [*group, "trait", "value"]).where("branches > 1").groupBy(*branch, "ends", "trait").agg(distance.alias("distance"))
    alike = distances.groupBy(*branch, "ends").agg(F.max("distance").alias("distance")).where(F.col("distance") <= ALIKE)
    alike = alike.select(*branch, F.when(F.col("ends"), MERGED_ENDS).otherwise(MERGED).alias("name"))
    tree = tree.withColumn("parent", F.slice("merged", 1, level)).withColumn("branch", F.get("merged", F.lit(level)))
    wild = F.concat("parent", F.array("name"), F.slice("merged", F.lit(level + 2), F.size("merged")))
    tree = tree.join(alike, branch, "left").withColumn("merged", F.when(F.col("name").isNotNull(), wild).otherwise(F.col("merged")))
    return stored(tree.drop("parent", "branch", "name"), "templates")


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, template, merged, blocked) for every template of ``pages`` (host, path, label).

    ``label`` is ``allow``, ``block``, or null for a page that nobody has judged.
    ``template`` is what ``path_template`` makes of a path, ``merged`` the branch
    of the tree it ends up in, and ``blocked`` that branch's verdict.
    """
    bad = F.count(F.when(F.col("label") == "block", 1)).alias("bad")
    tree = pages.groupBy("host", path_template(F.col("path")).alias("template")).agg(F.count("*").alias("pages"), F.count("label").alias("judged"), bad)
    tree = stored(tree.withColumn("merged", F.col("template")), "templates")
    total = tree.agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad")).first()
    share = (total["bad"] or 0) / (total["judged"] or 1)
    # With fewer pages, no branch could be blocked even if all were labelled so.
    least = int(PRIOR * (BLOCKED - share) / (1 - BLOCKED))
    level = 0
    while not (parents := _parents(tree, level, least)).isEmpty():
        tree = _merged(tree, parents, level)
        level += 1
    verdicts = tree.groupBy("host", "merged").agg(F.sum("pages").alias("pages"), F.sum("judged").alias("judged"), F.sum("bad").alias("bad"))
    purity = (F.col("bad") + PRIOR * share) / (F.col("judged") + PRIOR)
    blocked = (purity >= BLOCKED) & (F.col("judged") >= LABELLED * F.col("pages"))
    return tree.select("host", "template", "merged").join(verdicts.select("host", "merged", blocked.alias("blocked")), ["host", "merged"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` are (verdict, host, path). The longest that fits decides, and also
    labels the page for the template tree, which decides on all other pages.
    Null URLs and those without ``://`` have an empty host and path and are
    allowed. Repeated rows stay; other columns are ignored.
    """
    url = F.col("url")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("label"))
    templates = stored(learn_templates(rows).select("host", "template", "blocked"), "verdicts")
    rows = rows.withColumn("template", path_template(F.col("path"))).join(templates, ["host", "template"], "left")
    verdict = F.coalesce("label", F.when(F.col("blocked"), "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
