"""URL filtering by rules, and by path templates that take after what the rules decide.

For every host the paths form a tree of templates. A segment that few of the
host's URLs have at its place (an id, a slug) becomes a wildcard; branches
whose URLs fare alike are merged. A template is rejected by its smoothed
labelled purity: the share of blocked URLs among its labelled ones, pulled
towards the share among all labelled URLs. Labels come from the rules, and
from a column where the caller has more.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import attach_row
from tessera.operators.udf import ensure_importable
from tessera.session import pinned

#: Segments of a path that templates tell apart, and the one that stands for all after them.
DEPTH, DEEPER = 4, "..."
#: The share of a host's URLs that a segment needs to be kept, and a template to stand for itself.
COMMON = 0.02
#: Two branches are alike below this chi-square statistic: 5 % of equal ones (two degrees of freedom) exceed it.
ALIKE = 5.99
#: Labelled URLs that the overall share counts for, and the purity from which a template is rejected.
PRIOR_URLS, REJECT = 5.0, 0.9

VERDICTS = "host string, template string, pattern string, purity double"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule like ``example.com/de/`` fits its host and all subdomains where the
    path starts with the rule's. The rules are a list kept by hand.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The segments of a path, each marked with its place."""
    parts = F.split(F.substring(path, 2, F.length(path) + 1), "/", DEPTH + 1)
    return F.transform(parts, lambda part, i: F.concat(i.cast("string"), F.lit("/"), F.when(i < DEPTH, part).otherwise(DEEPER)))


def _merge(templates: list[tuple[tuple, list]], depth: int = 0) -> list[tuple[list, str]]:
    """Leaves of one host's tree after merging branches alike: the templates of each and its pattern.

    A template comes with the number of its URLs that are blocked, allowed and not labelled.
    """
    branches: dict[str | None, list] = {}
    for template in templates:
        branches.setdefault(template[0][depth] if depth < len(template[0]) else None, []).append(template)
    merged: list[tuple[list, list, list]] = []
    for name, members in sorted(branches.items(), key=lambda b: -sum(sum(m[1]) for m in b[1])):
        counts = [sum(column) for column in zip(*[m[1] for m in members])]
        for names, total, all_members in merged:
            if name is not None and names[0] is not None and _distance(total, counts) < ALIKE:
                names.append(name)
                total[:] = [a + b for a, b in zip(total, counts)]
                all_members.extend(members)
                break
        else:
            merged.append(([name], counts, list(members)))
    leaves = []
    for names, _, members in merged:
        if names[0] is None:
            leaves.append((members, ""))
            continue
        label = names[0] if len(names) == 1 else "*" if "*" in names else f"{{{','.join(sorted(names))}}}"
        leaves += [(below, f"/{label}{pattern}") for below, pattern in _merge(members, depth + 1)]
    return leaves


def _distance(a: list, b: list) -> float:
    """The chi-square statistic of two rows of counts."""
    n = sum(a) + sum(b)
    expected = [(x, sum(row) * (p + q) / n) for row in (a, b) for x, p, q in zip(row, a, b)]
    return sum((x - e) ** 2 / e for x, e in expected if e)


def _judge_host(templates: pd.DataFrame) -> pd.DataFrame:
    """The pattern and purity of each template of one host."""
    share = templates["share"].iloc[0]
    rows = templates[["template", "blocked", "allowed", "unlabelled"]].itertuples(index=False)
    counted = [(tuple(t.split("/")[1:]), [int(b), int(a), int(u)]) for t, b, a, u in rows]
    out = []
    for members, pattern in _merge(counted):
        blocked, allowed = (sum(m[1][k] for m in members) for k in (0, 1))
        purity = (blocked + PRIOR_URLS * share) / (blocked + allowed + PRIOR_URLS)
        out += [("/" + "/".join(m[0]), pattern, purity) for m in members]
    return pd.DataFrame(out, columns=["template", "pattern", "purity"]).assign(host=templates["host"].iloc[0])[
        ["host", "template", "pattern", "purity"]
    ]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: Column | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict, pattern and purity of every page.

    ``rules`` are (verdict, rule) pairs, which decide where one fits.
    ``blocked`` may label further pages (true or false; null: not known).
    A null URL and one without ``://`` have an empty host and path. Repeated
    rows are judged alike. Without any label nothing is rejected. Other
    columns are not read, and an empty table gives an empty result.

    A segment is kept only if a fiftieth of its host's URLs have it, and so is
    a template; the others of a host share the one of wildcards alone for
    their length. So a host has a bounded number of templates, however many
    URLs, and only these meet in one task.
    """
    host, path = split_url(F.coalesce(F.col("url").cast("string"), F.lit("")))
    known = F.lit(None).cast("boolean") if blocked is None else blocked
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), known.alias("known")).select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"), _segments(F.col("path")).alias("segments")
    ).withColumn("label", F.coalesce(F.col("match.verdict") == "block", "known"))

    sizes = urls.groupBy("host").agg(F.count("*").alias("urls"))
    # What is joined to the URLs is written first. Spark splits a host that holds much of the table only if both sides of the join are
    # plain reads and nothing after it relies on how they were dealt.
    common = pinned(
        urls.select("host", F.explode("segments").alias("segment")).groupBy("host", "segment").agg(F.count("*").alias("n"))
        .join(sizes, "host").where((F.col("n") >= COMMON * F.col("urls")) & (F.col("n") > 1))
        .groupBy("host", "urls").agg(F.collect_list("segment").alias("common"))
    )
    kept = F.transform("segments", lambda s: F.when(F.array_contains("common", s), F.regexp_replace(s, "^[0-9]+", "")).otherwise("/*"))
    named = pinned(
        urls.join(common, "host", "left").select("page_id", "host", "path", "match", "label", "urls", F.array_join(kept, "").alias("template"))
    )
    wildcards = F.regexp_replace("template", "/[^/]*", "/*")
    counts = named.groupBy("host", "template", "urls").agg(
        F.count_if("label").alias("blocked"), F.count_if(~F.col("label")).alias("allowed"), F.count_if(F.col("label").isNull()).alias("unlabelled")
    )
    rare = F.col("blocked") + F.col("allowed") + F.col("unlabelled") < COMMON * F.coalesce("urls", F.lit(0))
    templates = counts.withColumn("template", F.when(rare, wildcards).otherwise(F.col("template"))).groupBy("host", "template").agg(
        *[F.sum(c).alias(c) for c in ("blocked", "allowed", "unlabelled")]
    )
    labelled = templates.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum(F.col("blocked") + F.col("allowed"))), F.lit(0.0)).alias("share"))
    ensure_importable(pages.sparkSession)
    judged = attach_row(templates, labelled).groupBy("host").applyInPandas(_judge_host, VERDICTS)
    verdicts = pinned(
        judged.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("template", F.struct("pattern", "purity")))).alias("verdicts"))
    )
    found = F.coalesce(F.col("verdicts")[F.col("template")], F.col("verdicts")[wildcards])
    by_template = F.when(found["purity"] >= REJECT, "block").otherwise("allow")
    return named.join(verdicts, "host").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_template).alias("verdict"),
        found["pattern"].alias("pattern"), found["purity"].alias("purity"),
    )
