"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (
    exact_dedup, language_id, license_scan, main_text, near_dedup, packing, quality_outliers, repeated_passages, tokens, tool_calls,
)
from tessera.llm.bpe import Decoder, MergeList
from tessera.llm.queries import new_digest_index

DOCS = "doc_id long, text string, lang string, source string, row string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))


def made_up_documents() -> list[tuple]:
    """Copies, near copies, a shared passage, a repeated row, nulls, a very long and two nearly empty texts."""
    base, passage = words(1, 300), words(2, 40)
    texts = [base, base, base.replace(" ", "  ", 5), base + " one more", passage + words(3, 50), words(4, 60) + passage, None, "", "  \n ", "é" * 90 + passage, words(5, 9000), "a"]
    rows = [(i, t, "en", "s", "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS)


def removed(rows: list[tuple], n: int = 100) -> list[tuple]:
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, (r[1] or "").encode())):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - n + 1):
            if raw[k : k + n] in seen:
                gone[k : k + n] = True
            seen.add(raw[k : k + n])
        out.append((i, int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    return sorted(out, key=str)


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 3000}, {"chunk_bytes": 3000, "split_above": 1}])
def test_repeated_passages_match_brute_force(docs, options):
    cut = repeated_passages.remove_repeats(docs, **options)
    got = sorted(((r.doc_id, r.n_removed, bytes(r.kept)) for r in cut.collect()), key=str)
    assert got == removed([r[:2] for r in made_up_documents()])
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_match_the_tokenizers_library(spark, name):
    path = tokens.tokenizer_file(name)
    texts = [r[1] for r in made_up_documents()] + ["x" * 300, "ab" * 200, "I'M ''s ΑΣ İ ½ 漢字 👍🏽 \x1c\x85", "<|endoftext|>a", " \n\n b"]
    library = Tokenizer.from_file(path)
    merges = MergeList(open(path, encoding="utf-8").read())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in tokens.encode_documents(frame, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert tokens.unpack_ids(r.ids) == ids
        if merges.word_model:
            assert r.decoded == library.decode(ids, skip_special_tokens=False)
        else:
            assert "".join(Decoder(merges).text(ids)) == (texts[r.doc_id] or "")


def test_a_long_word_streams_to_the_same_tokens():
    merges = MergeList(open(tokens.tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())
    for word in ("tion" * 40, "".join(random.Random(7).choices("abcdeth", k=400))):
        whole = merges.encode_words([word], (1000,))[0]
        assert list(merges.stream(word.encode())) == tokens.unpack_ids(whole)


def test_pieces_are_powers_of_two_and_hold_every_token_once(docs):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect()
    library = Tokenizer.from_file(path)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in {r[0]: r[1] for r in made_up_documents() if r[0] is not None}.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 for p in own)
        assert [t for p in own for t in tokens.unpack_ids(p.ids)] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_exact_dedup_keeps_the_longest_and_remembers_earlier_batches(spark, docs):
    index = new_digest_index(spark)
    digests = exact_dedup.text_digests(docs)
    exact_dedup.append_new(digests, index)
    rows = exact_dedup.resolve(digests, index).collect()
    groups: dict[str, list] = {}
    for i, text, *_ in made_up_documents():
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest(), []).append((i, text or ""))
    assert len(rows) == len(made_up_documents()) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        group = groups[r.text_sha256]
        assert r.group_size == len(group)
        assert r.keep_id == min(group, key=lambda d: (-len(d[1]), d[0] is None, d[0] or 0))[0]
    kept = exact_dedup.keep_new_documents(docs, index)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    later = exact_dedup.text_digests(docs.where("doc_id = 1").union(spark.createDataFrame([(99, "new", None, None, None)], DOCS)))
    exact_dedup.append_new(later, index)
    assert spark.table(index).count() == len(groups) + 1


def test_near_duplicates_are_linked_and_others_are_not(docs):
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(made_up_documents())
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == {0: 0, 1: 0, 2: 0, 3: 0, **{i: i for i in range(4, 12)}}
    assert near_dedup.near_duplicates(docs.where("false")).count() == 0


def edited(text: str, seed: int, changes: int) -> str:
    draw, own = random.Random(seed), text.split()
    for at in draw.sample(range(len(own)), changes):
        own[at] = f"x{draw.randrange(10**9)}"
    return " ".join(own)


def linked_groups(texts: dict[int, str]) -> dict[int, int]:
    """The smallest id that links of 80 % shared word pairs lead to, by comparing all pairs."""
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_variants_are_linked_through_their_original(spark):
    """Made-up variants that are near their original but not each other, and copies of copies."""
    texts = {}
    for family in range(3):
        original = words(100 + family, 400)
        texts |= {1000 * family + i: original if i == 40 else edited(original, i, 19) for i in range(80)}
    draw = random.Random(3)
    texts[5000] = words(200, 400)
    for i in range(1, 120):
        texts[5000 + i * 37 % 120] = edited(texts[5000 + draw.randrange(i) * 37 % 120], i, draw.randint(5, 21))
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == linked_groups(texts)


def test_single_partners_in_a_large_bucket_are_linked(spark):
    """Made-up variants without their original: nearly all are too far from each other, and a few have one partner."""
    original = words(300, 150)
    texts = {i: edited(original, i, 18) for i in range(500)}
    texts |= {1000 + i: edited(texts[i], 1000 + i, 7) for i in range(0, 500, 10)}
    expected = linked_groups(texts)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_language_is_learned_from_labelled_texts_and_spans_are_found(spark):
    greek, latin = "αβγδεζ ηθικλ μνξ", words(1, 20)
    rows = [(i, greek, "el", "s", "x") for i in range(20)] + [(i, latin, "xx", "s", "x") for i in range(20, 40)]
    odd = [(50, f"{latin} {greek} {greek}", None, None, None), (51, None, "el", None, None), (52, "12 !", "el", None, None)]
    data = spark.createDataFrame(rows + odd, DOCS)
    found = {r.doc_id: r for r in language_id.identify(data, language_id.fit(data, F.lit(True))).collect()}
    assert found[0].lang_pred == "el" and found[20].lang_pred == "xx"
    assert [s.lang for s in found[50].spans] == ["xx", "el"]
    assert found[51].lang_pred == found[52].lang_pred == "und"
    nothing = data.where("false")
    assert language_id.identify(data, language_id.fit(nothing, F.lit(True))).where("lang_pred = 'und'").count() == 43


def test_all_letters_of_a_long_run_count(spark):
    """A made-up text without spaces that begins in one script and goes on in another."""
    greek, latin = "αβγδεζ ηθικλ μνξ", words(1, 20)
    data = spark.createDataFrame([(i, (greek, latin)[i % 2], ("el", "xx")[i % 2], "s", "x") for i in range(40)], DOCS)
    run = spark.createDataFrame([(50, (greek + latin).replace(" ", ""), None, "s", "x")], DOCS)
    found = language_id.identify(run, language_id.fit(data, F.lit(True))).first()
    assert found.lang_pred == "xx" and [s.lang for s in found.spans] == ["el", "xx"]


def test_unlabelled_corpus_keeps_its_texts(spark):
    rows = [(1, "plain text", None, "s", "x"), (2, "λόγος", None, "s", "x"), (3, "12 !", None, "s", "x"), (4, None, None, "s", "x")]
    kept = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]


def test_main_text_keeps_the_article_and_nothing_else(spark):
    html = """<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use</div>
    <article><h1>Head &amp; tail</h1><p>One<br>two   three</p><div class="ad">Buy</div><p>4 &lt; 5 <script>x("</p>")</script></p></article>
    <section id="comments"><article><p>Nice!</p></article></section><footer>(c)</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "<p>Bare</p><p>page")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Head & tail\nOne two three\n4 < 5", 2: "", 3: "", 4: "Bare\npage"}


@pytest.mark.parametrize("html, text", [
    ('<article><p>The first part</p><div class="ad">a</div><div class="related">b</div><div class="newsletter">c</div><p>Rest</p></article>', "The first part\nRest"),
    ("<!-- <article> --><p>Text</p>", "Text"),
    ('<p>Text</p><div id="comments"><article>Nice</article></div>', "Text"),
    ('<div class="content has-sidebar"><p>Text</p></div><div class="site-footer">c</div>', "Text"),
    ('<article><header class="entry-header"><h1>Head</h1></header><p>Text</p></article>', "Head\nText"),
    ('<form id="page"><div class="sidebar">a</div><main><p>Text</p></main></form>', "Text"),
])
def test_article_text_survives_furniture_around_and_inside(html, text):
    assert "\n".join(main_text.between_surge_and_dive(main_text.page_lines(html))) == text


def test_license_phrases_count_and_contained_detections_are_dropped(spark):
    texts = ["Under the MIT license, under the mit License.", "Licensed under the GNU General Public License, version 3.", None, "cc-by-nc 4.0", "submit license"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [b.first_word for b in r.base], {f.label for f in r.found}) for r in license_scan.scan_licenses(frame).collect()}
    assert got == {0: (8, [0, 4], {"mit"}), 1: (9, [], {"gpl-3"}), 2: (0, [], set()), 3: (5, [0], set()), 4: (2, [], set())}


def examples(parsed) -> list[str]:
    """Texts that a parsed pattern matches, with every alternative and every optional part on and off."""
    texts = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            parts = [chr(value)]
        elif name == "SUBPATTERN":
            parts = examples(value[3])
        elif name == "BRANCH":
            parts = [text for branch in value[1] for text in examples(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            parts = ([""] if value[0] == 0 else []) + examples(value[2])
        else:
            parts = ["1"]  # a digit or any character
        texts = [text + part for text in texts for part in parts]
    return texts


def test_digest_index_grows_in_buckets(spark):
    assert [exact_dedup.bucket_count(n) for n in (0, 10**6, 10**9, 10**12)] == [64, 64, 500, 100_000]
    described = spark.sql(f"DESCRIBE EXTENDED {new_digest_index(spark, 10**9)}").where("col_name = 'Num Buckets'").first()
    assert described.data_type == "500"


def test_license_phrases_are_placed_as_by_brute_force(spark):
    draw = random.Random(11)
    parts = [*license_scan.PHRASES, "CC-BY, NC", "apache license", "version", "2", "under\nthe", "MIT", "license", "é", "x1"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(200)] + ["", None, "cc by nc " * 100_000]
    got = {r.doc_id: (r.n_words, sorted(map(tuple, r.base))) for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert got[number] == (len(words), sorted(places))


def test_rare_language_labels_are_not_learned(spark):
    texts = {"en": "the house is on the hill", "fi": "talo on mäen päällä"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "fi"] * 60)] + [(1000 + i, "the house", f"slip {i}") for i in range(5)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit(data, F.lit(True), least_share=0.01).languages == ["en", "fi"]
    assert len(language_id.fit(data, F.lit(True)).languages) == 7


def test_every_license_rule_needs_its_keyword(spark):
    for _, keyword, pattern in license_scan.LICENSES + license_scan.NOTICES:
        assert all(keyword in text for text in examples(re._parser.parse(pattern))), pattern
    texts = ["Released under the Expat license.", "under the terms of the GNU Library General Public License as published"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: {f.label for f in r.found} for r in license_scan.scan_licenses(frame).collect()} == {0: {"mit"}, 1: {"lgpl"}}


def test_outliers_are_rejected_and_usual_documents_stay(spark):
    rows = [(i, words(i, 120), "en", "s", "x") for i in range(60)]
    junk = (60, words(60, 120).replace(" ", "### "), "en", "s", "x")
    repeated = (61, "one two three four five six " * 9, "en", "s", "x")
    got = {r.doc_id: r for r in quality_outliers.judge(spark.createDataFrame([*rows, junk, repeated, (62, None, None, None, None)], DOCS)).collect()}
    assert all(got[i].kept for i in range(60))
    assert not got[60].kept and not got[60].base_failed
    assert got[61].base_failed and got[61].n_repeat_words == 54 and got[62].base_failed


def test_texts_with_many_separators_are_outliers(spark):
    """Made-up junk: a sign after two words in three, about an eighth of the letters."""
    rows = [(i, words(i, 120), "en", "s", "x") for i in range(60)]
    junk = " ".join(w + "|" * (k % 3 > 0) for k, w in enumerate(words(60, 120).split()))
    got = {r.doc_id: r for r in quality_outliers.judge(spark.createDataFrame([*rows, (60, junk, "en", "s", "x")], DOCS)).collect()}
    assert not got[60].kept and not got[60].base_failed and all(got[i].kept for i in range(60))


def test_tool_calls_are_linked_ordered_and_validated(spark):
    """The conversation is made up for this test."""
    turns = spark.createDataFrame([("c", 0, "user", "Hi"), (None, 0, "user", None)], "conv_id string, turn long, role string, text string")
    calls = spark.createDataFrame(
        [("c", 0, "late", "add", '{"y": 2, "x": 1}', ["early"]), ("c", 0, "early", "add", '{"x": "1"}', []),
         ("c", 0, "p", "add", "{", ["q"]), ("c", 0, "q", "none", "{}", ["p"]), (None, 0, None, "add", "{}", None)],
        "conv_id string, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", "late", "3"), ("c", "early", None), ("c", "stray", "?")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("add", {"x": "integer", "y": "integer"}, ["x", "y"])], "name string, properties map<string,string>, required array<string>")
    rows = tool_calls.format_messages(turns, calls, results, tools).where("conv_id = 'c'").orderBy("step").collect()
    assert [r.call_id for r in rows][:5] == [None, "early", "early", "late", "late"]
    assert rows[1].errors == ["missing y", "mistyped x"] and rows[3].errors == []
    assert rows[3].message == '{"role":"assistant","tool_calls":[{"arguments":{"x":1,"y":2},"id":"late","name":"add"}]}'
    assert {r.call_id: r.errors for r in rows[5:]} == {
        "p": ["arguments are no JSON object", "no result", "circular needs"], "q": ["unknown tool", "no result", "circular needs"]}


def test_every_call_is_a_message(spark):
    """The conversations are made up for this test: calls without identifier or conversation, and an identifier used again."""
    turns = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    calls = spark.createDataFrame(
        [("c", 0, None, "a", "{}", None), ("c", 0, None, "b", "{}", None), ("c", 1, "x", "a", "{}", []), ("c", 3, "x", "b", "{}", ["x"]),
         ("c", 3, "x", "c", "{}", []), (None, 0, "x", "a", "{}", []), (None, 0, "x", "a", "{}", [])],
        "conv_id string, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", 2, "x", "second turn"), ("c", 4, "x", "a later one")], "conv_id string, turn long, call_id string, content string")
    tools = spark.createDataFrame([(name, {}, []) for name in "abc"], "name string, properties map<string,string>, required array<string>")
    rows = tool_calls.format_messages(turns, calls, results, tools).collect()
    asked = sorted((str(r.conv_id), r.turn, r.call_id, r.errors) for r in rows if "tool_calls" in r.message)
    assert asked == [
        ("None", 0, "x", ["no result"]), ("None", 0, "x", ["no result"]), ("c", 0, "turn-0-1", ["no result"]), ("c", 0, "turn-0-2", ["no result"]),
        ("c", 1, "x", []), ("c", 3, "x", []), ("c", 3, "x", ["repeated identifier"])]
    assert sorted((r.turn, r.message) for r in rows if '"role":"tool"' in r.message) == [
        (1, '{"content":"second turn","role":"tool","tool_call_id":"x"}'), (3, '{"content":"a later one","role":"tool","tool_call_id":"x"}')]


def test_vocabulary_folder_is_named_by_the_environment():
    assert tokens.tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])


def test_the_language_stage_keeps_columns_of_any_name(spark):
    columns = "doc_id long, text string, lang string, source string, score double, spans string, lang_pred string, row int"
    rows = [(i, words(i, 30), "en" if i % 2 else None, "s", 0.5, "mine", "x", i) for i in range(8)] + [(9, "12", "en", "s", 0.5, "mine", "x", 9)]
    kept = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, columns), "")
    assert kept.columns == [c.split()[0] for c in columns.split(", ")]
    assert sorted(map(tuple, kept.collect())) == [(*row[:2], "en", *row[3:]) for row in rows[:8]]
