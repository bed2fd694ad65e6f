"""License notices in texts, found by ordered signature rules.

A rule is a regular expression over the lower-cased words of a text, a keyword
without which it cannot match, and a priority. A text is searched only with the
rules whose keyword it holds. Where detections overlap, one that lies inside a
detection of the same or higher priority is dropped, so "gnu general public
license version 3" does not also count as the license without a version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks

#: Phrases that name a license by themselves; every place counts and their labels always stay.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label, keyword that every match contains, name as a pattern over words. A name with a version comes before the one without.
LICENSES = [
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit (?:0|no attribution)"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", "apache", r"apache(?: software)?"),
    ("agpl-3", "affero", r"gnu affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:v|version )?3(?: 0)?"),
    ("agpl", "affero", r"gnu affero general public"),
    ("lgpl-3", "lesser", r"gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:v|version )?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:v|version )?2 1"),
    ("lgpl", "lesser", r"gnu lesser general public"),
    ("lgpl", "library", r"gnu library general public"),
    ("gpl-3", "general", r"gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:v|version )?3(?: 0)?"),
    ("gpl-2", "general", r"gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:v|version )?2(?: 0)?"),
    ("gpl", "general", r"gnu general public"),
    ("gpl", "gpl", r"gnu gpl"),
    ("gfdl", "documentation", r"gnu free documentation"),
    ("bsd-0", "0bsd", r"0bsd"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "european", r"european union public"),
    ("cddl", "distribution", r"common development and distribution"),
    ("bsl-1", "boost", r"boost software"),
    ("busl-1.1", "business", r"business source"),
    ("sspl-1", "side", r"server side public"),
    ("elastic-2", "elastic", r"elastic license(?: version)?(?: 2(?: 0)?)?"),
    ("artistic-2", "artistic", r"artistic license 2(?: 0)?"),
    ("artistic", "artistic", r"artistic"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2", "python", r"python software foundation"),
    ("php-3", "php", r"php license(?: version)? 3(?: 0[01])?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "font", r"sil open font"),
    ("odbl-1", "database", r"open (?:data commons open )?database"),
    ("odc-by-1", "commons", r"open data commons attribution"),
    ("cc0-1", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d \d)?"),
    ("cc-by", "cc", r"cc by(?: \d \d)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: \d \d)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \d \d)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: \d \d)?"),
    ("cc-by", "commons", r"creative commons attribution(?: \d \d)?"),
]

#: How a text says that a license applies: pattern around {name}, priority (low wins), confidence.
FORMS = [
    (r"spdx license identifier {name}(?: only| or later)?", 0, 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|redistributed|available|provided|covered) (?:to you )?under (?:the |a )?(?:terms of (?:the )?)?{name}(?: international| unported)?(?: licen[sc]e)?", 1, 0.95),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{name}(?: licen[sc]e)?", 1, 0.9),
    (r"licen[sc]e {name}", 2, 0.8),
    (r"{name}(?: international| unported)? licen[sc]e", 2, 0.7),
]

#: Sentences that only occur in the text of a license or in its usual notice: label, keyword, pattern.
NOTICES = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "apache", r"you may not use this (?:file|work) except in compliance with the license .{0,80}?apache org licenses license 2 0"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsl-1", "boost", r"boost software license version 1 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("public-domain", "domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def signature_rules() -> dict[bytes, list[Rule]]:
    """The rules by keyword: every license in every form, and the notices."""
    made = [(label, word, form.format(name=name), priority, sure) for form, priority, sure in FORMS for label, word, name in LICENSES]
    made += [(label, word, pattern, 0, 1.0) for label, word, pattern in NOTICES]
    rules: dict[bytes, list[Rule]] = {}
    for label, word, pattern, priority, sure in made:
        rule = Rule(label, word.encode(), re.compile(rf" (?:{pattern})(?= )".encode()), priority, sure)
        rules.setdefault(rule.keyword, []).append(rule)
    return rules


#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_numbers(words: bytes, offsets: set[int]) -> dict[int, int]:
    """How many words come before each offset, in one pass over the text."""
    numbers, before, counted = {}, 0, 0
    for offset in sorted(offsets):
        before += words.count(b" ", counted, offset)
        numbers[offset], counted = before, offset
    return numbers


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """(offset, label) of each place where a phrase stands; ``words`` has a space on either side of each word."""
    found = []
    for phrase, label in PHRASES.items():
        at = words.find(key := f" {phrase} ".encode())
        while at >= 0:
            found.append((at, label))
            at = words.find(key, at + 1)
    return found


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """(begin, end, rule) of the detections that no other one contains."""
    found = [
        (m.start(), m.end(), rule)
        for keyword, rules in signature_rules().items() if keyword in words
        for rule in rules for m in rule.pattern.finditer(words)
    ]
    # by begin, longest first: one before it that ends as late or later contains it
    found.sort(key=lambda d: (d[0], -d[1], d[2].priority))
    kept: list[tuple[int, int, Rule]] = []
    reach = [-1] * 3  # of detections up to each priority
    for begin, end, rule in found:
        if reach[rule.priority] < end:
            kept.append((begin, end, rule))
            reach[rule.priority :] = [max(r, end) for r in reach[rule.priority :]]
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in each whole text; a null text is empty.

    Returns one row per input row: doc_id, n_words, base (first word and label
    of each fixed phrase), found (first word, number of words, label and
    confidence of each detection that stays). Repeated rows stay, other
    columns are ignored.
    """
    base = pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))
    found = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            rows = []
            for text in texts:
                own = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
                words = b" " + b" ".join(own) + b" "
                phrases, kept = phrase_places(words), detections(words)
                number = word_numbers(words, {at for at, _ in phrases} | {a for a, _, _ in kept})
                rows.append((
                    len(own),
                    [{"first_word": number[at], "label": label} for at, label in phrases],
                    [{"first_word": number[a], "n_words": words.count(b" ", a, b), "label": r.label, "confidence": r.confidence} for a, b, r in kept],
                ))
            n, places, notices = zip(*rows)
            yield pa.RecordBatch.from_arrays([keys, pa.array(n, pa.int64()), pa.array(places, base), pa.array(notices, found)], ["doc_id", "n_words", "base", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, n_words long, base array<struct<first_word: long, label: string>>, "
        "found array<struct<first_word: long, n_words: long, label: string, confidence: double>>",
    )
