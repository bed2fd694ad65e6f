"""Language of texts and of the spans inside mixed-language texts.

The script of a word narrows down the languages it can belong to. Each word
then has a score per language, learned from letter groups of labelled texts,
and the best sequence of labels (Viterbi) pays a penalty for every change of
language, so a foreign word does not split a sentence but a foreign passage
does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import BEYOND_LATIN, LATIN
from tessera.llm.tokens import text_blocks

#: Longer runs of letters, usual in scripts without spaces, count as several words.
LONGEST = 24
LATIN_WORD = re.compile(f"[{LATIN['l']}]{{1,{LONGEST}}}")
ANY_WORD = regex.compile(r"\p{L}+")

#: First code points of scripts; what lies between two named ones counts as one script.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic
    0x0E00,  # Thai, Lao, Tibetan
    0x1000,  # Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin, extended
    0x1F00,  # Greek, extended
    0x2000,  # others
    0x3040,  # Kana
    0x3100,  # Han
    0xAC00,  # Hangul
    0xD7B0,  # others
])
SLOTS = 1 << 16


def word_slots(words: list[str]) -> np.ndarray:
    """Slots of each word's features: the groups of one to three letters, its ends included, and the word."""
    n = len(words)
    size = np.minimum(np.fromiter(map(len, words), np.int64, n), LONGEST)
    raw = "".join([w[:LONGEST].ljust(LONGEST, "\0") for w in words]).encode("utf-32-le", "replace")
    code = np.zeros((n, LONGEST + 3), np.uint64)
    code[:, 1:-2] = np.frombuffer(raw, "<u4").reshape(n, LONGEST)
    width = int(size.max(initial=0)) + 2
    code = code[:, : width + 1]
    one, two = code[:, 1:-1], code[:, :-1] * np.uint64(0x1F351) + code[:, 1:]
    three = two[:, :-1] * np.uint64(0x2C1B3C6D) + code[:, 2:]
    whole = (code * (np.arange(1, width + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))).sum(1, dtype=np.uint64)
    mixed = np.concatenate([one + np.uint64(1 << 40), two[:, :-1] + np.uint64(1 << 41), three + np.uint64(1 << 42), whole[:, None]], 1)
    slots = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    column, end = np.arange(width - 1), size[:, None]
    inside = np.concatenate([column < end, column <= end, column < end, np.ones((n, 1), bool)], 1)
    return np.where(inside, slots, SLOTS)


def scripts(words: list[str]) -> np.ndarray:
    return np.searchsorted(SCRIPT_STARTS, np.fromiter((ord(w[0]) for w in words), np.int64, len(words)), "right") - 1


def pieces(run: str) -> list[str]:
    """A long run of letters cut where its script changes and every ``LONGEST`` letters."""
    if len(run) <= LONGEST:
        return [run]
    cuts = [0, *(np.flatnonzero(np.diff(scripts(list(run)))) + 1).tolist(), len(run)]
    return [run[k : min(k + LONGEST, b)] for a, b in zip(cuts, cuts[1:]) for k in range(a, b, LONGEST)]


def letters(text: str) -> list[str]:
    """The words of a text in lower case."""
    lower = text.lower()
    if not BEYOND_LATIN.search(lower):
        return LATIN_WORD.findall(lower)
    return [piece for run in ANY_WORD.findall(lower) for piece in pieces(run)]


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log-likelihood per slot and language; ``allowed``: whether a script occurs in a language."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        slots = word_slots(words)
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for column in range(slots.shape[1]):
            scores += self.weights[slots[:, column]]
        allowed = self.allowed[scripts(words)]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores.min(1, keepdims=True) - 50)


def labelled(docs: DataFrame, fit_rows: int, usable: Column) -> DataFrame:
    """About ``fit_rows`` of the labelled rows, picked by a hash of their doc_id; all of them if there are fewer."""
    rows = docs.where(usable & F.col("lang").isNotNull())
    share = min(1.0, fit_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)


def fit(docs: DataFrame, usable: Column, fit_rows: int = 20_000, least_share: float = 0.002) -> LanguageModel:
    """Learn from the text and lang of ``usable`` rows.

    Only this step samples: ``fit_rows`` labelled rows are plenty for letter
    statistics. A language with less than ``least_share`` of them is not
    learned: it has too few words to tell it by, and is often a slip in the
    labels. So a model has at most 1 / ``least_share`` languages, and one
    count for each of them and slot reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_blocks(batches):
            names = langs.to_pylist()
            for lang in sorted(set(names)):
                words = [w for name, text in zip(names, texts) if name == lang for w in letters(text)]
                if words:
                    unique, times = np.unique(np.array(words, object), return_counts=True)
                    slots = word_slots(list(unique))
                    n = np.bincount(slots.ravel(), np.repeat(times, slots.shape[1]), SLOTS + 1)[:SLOTS]
                    of_script = np.bincount(scripts(list(unique)), times, len(SCRIPT_STARTS))
                    n = np.concatenate([n, of_script]).astype(np.int64)
                    seen = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(n[seen])], ["lang", "slot", "n"])

    sample = labelled(docs, fit_rows, usable).select(F.col("lang").cast("string"), F.col("text").cast("string"))
    common = sample.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= least_share * sample.count()).select("lang")
    counts = sample.join(F.broadcast(common), "lang", "left_semi").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    total = np.zeros((SLOTS + len(SCRIPT_STARTS), len(languages)))
    at = {lang: i for i, lang in enumerate(languages)}
    total[counts["slot"].to_numpy(), [at[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    seen, of_script = total[:SLOTS] + 0.5, total[SLOTS:]
    weights = np.log(seen / seen.sum(0))
    weights -= weights.mean(1, keepdims=True) if languages else 0
    # letter groups of one word overlap, so each counts for a part
    weights = np.vstack([weights / 3, np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, weights, of_script > 0.01 * of_script.sum(0))


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on the best path, where each change of label costs ``penalty``."""
    main = int(scores.sum(0).argmax())
    # no path gains more by leaving the main language than the best run of words favours others
    gain = np.cumsum((scores - scores[:, [main]]).max(1, initial=-np.inf, where=np.arange(scores.shape[1]) != main)) if scores.shape[1] > 1 else np.zeros(1)
    if (gain - np.minimum.accumulate(np.append(0.0, gain[:-1]))).max() <= penalty:
        return np.full(len(scores), main)
    value, back = [0.0] * scores.shape[1], np.empty(scores.shape, np.int16)
    states = range(scores.shape[1])
    for t, row in enumerate(scores.tolist()):
        top = max(states, key=value.__getitem__)
        reach = value[top] - penalty
        back[t] = [k if value[k] >= reach else top for k in states]
        value = [max(v, reach) + s for v, s in zip(value, row)]
    path = np.empty(len(scores), np.int64)
    state = max(states, key=value.__getitem__)
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        state = back[t, state]
    return path


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 15.0, carry: bool = False) -> DataFrame:
    """Label every whole text and its spans.

    Returns one row per input row: doc_id, lang_pred (the language with most
    letters; ``und`` for a text that is null or has no letter, or if nothing
    was learned), score (its share of the letters), spans (language, first
    word, number of words); with ``carry``, the input's row comes first as a
    struct named row, so its columns may have any name. Only the text is read
    for a prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)), np.float32)
        for keys, texts in text_blocks(batches):
            words = [letters(t) for t in texts]
            if len(known) > 400_000:
                known, table = {}, table[:0]
            new = list(set().union(*words) - known.keys()) if model.languages else []
            if new:
                known.update(zip(new, range(len(table), len(table) + len(new))))
                table = np.vstack([table, model.word_scores(new)])
            out = []
            for own in words:
                if not own or not model.languages:
                    out.append(("und", 0.0, []))
                    continue
                path = best_labels(table[[known[w] for w in own]], penalty)
                share = np.bincount(path, np.fromiter(map(len, own), np.int64, len(own)), len(model.languages))
                starts = np.flatnonzero(np.diff(path, prepend=-1))
                parts = [
                    {"lang": model.languages[path[a]], "first_word": a, "n_words": b - a}
                    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(path)])
                ]
                out.append((model.languages[int(share.argmax())], float(share.max() / share.sum()), parts))
            lang, score, parts = zip(*out)
            yield pa.RecordBatch.from_arrays([keys, pa.array(lang), pa.array(score), pa.array(parts, spans)], ["row", "lang_pred", "score", "spans"])

    kept = docs.columns if carry else ["doc_id"]
    row = F.struct(*[docs[c] for c in kept])
    labels = docs.select(row.alias("row"), F.col("text").cast("string")).mapInArrow(
        label,
        f"row {docs.select(row.alias('row')).schema['row'].dataType.simpleString()}, lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: long, n_words: long>>",
    )
    return labels.select("row" if carry else "row.*", "lang_pred", "score", "spans")
