"""Source audit, URL filter and Merkle manifest against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle, source_divergence, url_filter

DOCS = "doc_id long, text string, lang string, source string, value string, rank int, way string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents(n: int = 90) -> list[tuple]:
    """Texts over a small vocabulary with null and empty fields, a repeated row, a very long text and a language without common words."""
    draw = random.Random(3)
    vocabulary = ["the", "The", "é", "É", "naïve", "漢字", "rock'n'roll", "x1y", *["".join(draw.choices("abcdeFG", k=4)) for _ in range(60)]]
    rows = [
        (i, " ".join(draw.choices(vocabulary[i % 7 :], k=draw.randint(0, 30))), draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "ä", None]))
        for i in range(n)
    ]
    rows += [rows[5], (None, None, "en", "a"), (n, "word " * 30_000, "en", "c"), (n + 1, "alone", "fr", "a"), (n + 2, "other", "fr", "b"), (n + 3, "", "it", "a")]
    return [(*row, "v", 1, "w") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS)


def compared(rows: list[tuple], min_docs: int, shown: int) -> set[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))

    def shares(count: Counter, lang: str) -> dict:
        kept = [w for w, n in seen[lang].items() if n >= min_docs]
        total = sum(count[w] for w in kept) + len(kept)
        return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

    def apart(p: int, q: int) -> int:
        return (p - q) ** 2 // q

    out = set()
    for (lang, source), own in counts.items():
        mine = shares(own, lang)
        whole = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), lang)
        pairs = [
            (-sum(apart(p, q[w]) for w, p in mine.items()), other.encode())
            for other, q in ((s, shares(c, lang)) for (code, s), c in counts.items() if code == lang and s != source)
        ]
        terms = [(-apart(p, whole[w]), w.encode()) for w, p in mine.items() if own[w] and p > whole[w]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:shown])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("options", [{}, {"shown_words": 4, "words_per_model": 20}, {"min_docs": 1}])
def test_sources_are_compared_as_by_brute_force(docs, options):
    rows = source_divergence.compare_sources(docs, **options)
    assert rows.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == len(set(got))
    assert set(got) == compared(made_up_documents(), options.get("min_docs", 3), options.get("shown_words", 200))


def test_words_in_many_buckets_and_tasks_give_the_same_comparison(docs):
    rows = source_divergence.compare_sources(docs.repartition(5), words_per_model=20, bucket_bytes=10_000)
    assert {tuple(r) for r in rows.collect()} == compared(made_up_documents(), 3, 200)


def test_word_counts_leave_a_task_as_a_few_vectors(docs):
    """Not as a row for every word of every document."""
    vectors = source_divergence._count_vectors(docs.coalesce(1), buckets=2, words_per_model=10**6).collect()
    assert len(vectors) == len({(v.lang, v.bucket) for v in vectors}) <= 2 * len({r[2] or "" for r in made_up_documents()})
    assert sum(n for v in vectors for word, n in zip(v.word, v.n) if word == "word") == 30_000


def test_shares_of_very_frequent_words_are_exact():
    n, total = 10**14 + 7, 3 * 10**14 + 1
    assert source_divergence._share(np.array([n]), np.array([total])).tolist() == [1 + 10**9 * (n + 1) // total]


def test_comparing_no_documents_gives_no_rows(docs):
    assert source_divergence.compare_sources(docs.where("false")).collect() == []


def test_every_document_has_a_proof_that_leads_to_the_root(spark):
    rows = [(i, f"text {i}", lang, "s", "v", 1, "w") for lang, n in ((None, 1), ("", 8), ("de", 9), ("en", 1100)) for i in range(n)]
    rows += [rows[3], (None, None, "en", None, None, None, None)]
    frame = spark.createDataFrame(rows, DOCS)
    digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    changed = merkle.row_digest(F.col("doc_id"), F.when(F.col("doc_id") == 7, "Text 7").otherwise(F.col("text")))
    proofs = merkle.manifest(frame, "lang", "doc_id", digest, now=changed)
    got = proofs.withColumn("folded", merkle.folded_root(F.col("now"), F.col("way"))).withColumn("beside", merkle.way_digest(F.col("way"))).collect()

    def sha(*parts: str) -> str:
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def levels(leaves: list[str]) -> list[list[str]]:
        out = [leaves]
        while len(out[-1]) > 1:
            out.append([sha(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
        return out

    def beside(tree: list[list[str]], at: int) -> str:
        out = ""
        for level in tree[:-1]:
            first = at // 8 * 8
            out += "".join(level[first:at] + level[at + 1 : first + 8])
            at //= 8
        return out

    groups = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, sha(field(doc_id), field(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: levels([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    want = [
        (lang, leaf, trees[lang][-1][0], top[-1][0], sha(beside(trees[lang], i) + beside(top, g)))
        for g, lang in enumerate(order) for i, leaf in enumerate(trees[lang][0])
    ]
    assert sorted(((r.lang, r.leaf, r.subroot, r.root, r.beside) for r in got), key=str) == sorted(want, key=str)
    assert all((r.folded == r.root) == (r.doc_id != 7) for r in got)
    assert merkle.manifest(frame.where("false"), "lang", "doc_id", digest).collect() == []


RULES = [("block", "net/"), ("allow", "site.net/en/"), ("block", "shop.com/")]
URLS = {
    "https://WWW.Site.net/en/1?x=/a": ("www.site.net", "/en/1", "site.net/en/", "allow"),
    "http://site.net/EN/1#top": ("site.net", "/EN/1", "net/", "block"),
    "http://site.net?x": ("site.net", "", None, "allow"),
    "http://mynet/": ("mynet", "/", None, "allow"),
    "http://net/a//b/c/d/e/f/g": ("net", "/a//b/c/d/e/f/g", "net/", "block"),
    "site.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a://b://c": ("b:", "//c", None, "allow"),
    "http://long.org/" + "x/" * 5000: ("long.org", "/" + "x/" * 5000, None, "allow"),
    None: ("", "", None, "allow"),
}


def test_the_longest_rule_decides_a_url(spark):
    rows = [(i, url, "h", "p") for i, url in enumerate(URLS)]
    frame = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "page_id long, url string, host string, template string")
    got = url_filter.judge_urls(frame, RULES).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == (list(URLS.values())[r.page_id] if r.page_id is not None else URLS[None])
    assert url_filter.judge_urls(frame.where("false"), RULES).collect() == []


def test_labels_carry_over_to_other_urls_of_a_template(spark):
    """Half of the pages are labelled; the paths of the others tell which are promotions."""
    draw = random.Random(5)
    rows = []
    for i in range(3000):
        host, kind = draw.choice(["a.org", "b.org"]), draw.choice(["news", "promo", "team"])
        slug = "".join(draw.choices("abcdefgh", k=8))
        bad = kind == "promo" and host == "a.org"
        rows.append((i, f"http://{host}/{kind}/{slug}", (bad if draw.random() > 0.02 else not bad) if i % 2 else None, bad))
    frame = spark.createDataFrame(rows, "page_id long, url string, known boolean, bad boolean")
    got = {r.page_id: r for r in url_filter.judge_urls(frame, [], F.col("known")).collect()}
    assert all((got[i].verdict == "block") == bad for i, _, _, bad in rows)
    assert {r.pattern for r in got.values() if r.host == "a.org"} == {"/promo/*", "/{news,team}/*"}
