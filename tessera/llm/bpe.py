"""Byte-pair encoding and decoding of whole texts with a given merge list.

A text is split into words by the vocabulary's own pattern. A word is a stream
of byte symbols for a transducer with bounded lookahead: the longest token of
the merge list bounds how far back a later symbol can still change the
segmentation, so a token is emitted as soon as every segmentation that is
still open agrees on it. Words shorter than one lookahead window are segmented
together, many at a time, as nothing of them can be emitted earlier.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex

#: Pretokenisation of the two supported kinds of vocabulary.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{s}{l}{n}]+|[{s}]+(?![^{s}])|[{s}]+"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|{L}+|{N}|[^{s}{l}{n}]+"

#: White space, letters and numbers of all of Unicode; Python's own \s also counts U+001C to U+001F.
ANY = {"s": r"\t-\r \x85\xa0  -     　", "l": r"\p{L}", "n": r"\p{N}"}
#: The same below U+0250, where explicit ranges let the faster standard engine do the work.
LATIN = {"s": r"\t-\r \x85\xa0", "l": r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ", "n": r"0-9\xb2\xb3\xb9\xbc-\xbe"}
BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")

NO_MERGE = np.iinfo(np.int32).max


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class MergeList:
    """A vocabulary with ranked merges, read from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.word_model = bool(self.suffix)
        pattern = WORD_PATTERN if self.word_model else BYTE_PATTERN
        self._any, self._latin = (
            engine.compile(pattern.format(L=f"[{chars['l']}]", N=f"[{chars['n']}]", **chars))
            for engine, chars in ((regex, ANY), (re, LATIN))
        )
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.alphabet = byte_alphabet()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        #: No token spans more symbols, so no later symbol reaches further back.
        self.lookahead = max(len(t.removesuffix(self.suffix)) for t in self.vocab)
        self._width = len(self.tokens) + 1
        keys = np.array([self.vocab[a] * self._width + self.vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._key_ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([self.vocab[a + b] for a, b in pairs], np.int32)
        self._inner = np.array([self.vocab[c] for c in self.alphabet], np.int32)
        self._final = np.array([self.vocab[c + self.suffix] for c in self.alphabet], np.int32)

    # -- many short words at once

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._width + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._key_ranks[at], NO_MERGE)

    def _segment(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of each word of at most ``width`` bytes, as little-endian 32-bit integers."""
        n = len(words)
        size = np.fromiter(map(len, words), np.int64, n)
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(n, width)
        ids = np.full((n, width + 1), -1, np.int32)
        ids[:, :width] = np.where(np.arange(width) < size[:, None], self._inner[raw], -1)
        every = np.arange(n)
        ids[every, size - 1] = self._final[raw[every, size - 1]]
        out = np.full((n, width), -1, np.int32)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        rows, columns = every, np.arange(width)
        while len(rows):
            every = np.arange(len(rows))
            at = rank.argmin(1)
            best = rank[every, at]
            open_ = best != NO_MERGE
            if not open_.all():
                out[rows[~open_]] = ids[~open_, :width]
                rows, ids, rank, at, best = rows[open_], ids[open_], rank[open_], at[open_], best[open_]
                every = np.arange(len(rows))
            after = columns > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            ids[every, at] = self._merged[best]
            rank[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = NO_MERGE
            rank[every, at] = self._rank(ids[every, at], ids[every, at + 1])
            before = np.maximum(at - 1, 0)
            rank[every, before] = self._rank(ids[every, before], ids[every, before + 1])
        flat = out[out >= 0].astype("<i4").tobytes()
        ends = np.cumsum((out >= 0).sum(1) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str], widths: tuple[int, ...] = (8, 14, 24, 48)) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        raw = [w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        out: list[bytes] = [b""] * len(raw)
        low = 0
        for width in widths:
            picked = np.flatnonzero((size > low) & (size <= width)).tolist()
            if picked:
                for i, ids in zip(picked, self._segment([raw[i] for i in picked], width)):
                    out[i] = ids
            low = width
        for i in np.flatnonzero(size > low).tolist():
            out[i] = np.fromiter(self.stream(raw[i]), "<i4").tobytes()
        return out

    # -- one word as a stream

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, NO_MERGE), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == NO_MERGE:
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.suffix) if self.suffix else token
        return [*body[:-1], body[-1] + token[len(body) :]]

    def stream(self, word: Iterable[int]) -> Iterator[int]:
        """Token ids of one word of any length, emitted once stable.

        The encoding of a prefix ends in the one token that can follow the
        encoding of what stands before it; two tokens can be neighbours if
        merging their symbols gives them back. ``open_`` holds, for each of
        the last ``lookahead`` prefixes and those they build on, that token
        and where it starts.
        """
        fits: dict[tuple[str, str], bool] = {}

        def follows(left: str, right: str) -> bool:
            if (left, right) not in fits:
                if len(fits) > 100_000:
                    fits.clear()
                fits[left, right] = self._merge(self._symbols(left) + self._symbols(right)) == ([left, right] if left else [right])
            return fits[left, right]

        def last_token(end: int, suffix: str) -> tuple[str, int]:
            for length in range(min(len(recent), self.lookahead), 0, -1):
                token = recent[-length:] + suffix
                before = open_.get(end - length)
                if before and token in self.vocab and (self._merge(self._symbols(token)) == [token] if not before[0] else follows(before[0], token)):
                    return token, end - length
            raise ValueError("the vocabulary lacks a byte symbol")

        open_: dict[int, tuple[str, int]] = {0: ("", 0)}
        recent, end, emitted = "", 0, 0
        symbols = iter(word)
        symbol = next(symbols, None)
        while symbol is not None:
            following = next(symbols, None)
            recent = (recent + self.alphabet[symbol])[-self.lookahead :]
            end += 1
            open_[end] = last_token(end, self.suffix if following is None else "")
            if end % self.lookahead == 0 or following is None:
                # the longest prefix on which all segmentations that can still go on agree
                live = {end} if following is None else {*range(max(emitted, end - self.lookahead + 1), end + 1)}
                needed = set(live)
                while len(live) > 1:
                    live.remove(top := max(live))
                    live.add(open_[top][1])
                    needed |= live
                stable = live.pop()
                tokens, at = [], stable
                while at > emitted:
                    token, at = open_[at]
                    tokens.append(self.vocab[token])
                yield from reversed(tokens)
                emitted = stable
                open_ = {k: v for k, v in open_.items() if k >= stable and k in needed}
            symbol = following

    # -- whole texts

    def parts(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text between special tokens, and those tokens themselves (True)."""
        if self.split_special is None or not any(t in text for t in self.special):
            yield False, text
            return
        for i, part in enumerate(self.split_special.split(text)):
            if part:
                yield bool(i % 2), part

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if not self.word_model:
            normal = text
        elif text.isascii():
            normal = text.lower()
        else:  # lower-cased by character, so that a final sigma is an ordinary one
            normal = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return (self._any if BEYOND_LATIN.search(normal) else self._latin).findall(normal)


class Encoder:
    """Encodes texts word by word; keeps the ids of at most ``keep`` words."""

    def __init__(self, merges: MergeList, keep: int = 1_000_000):
        self.merges, self.keep = merges, keep
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; None is empty."""
        merges = self.merges
        block: list[list[str]] = []
        held = 0
        for text in texts:
            words: list[str] = []
            for special, part in merges.parts(text or ""):
                words += [f"\0{part}"] if special else merges.split(part)
            block.append(words)
            held += len(words)
            if held > 200_000:
                yield from self._ids(block)
                block, held = [], 0
        yield from self._ids(block)

    def _ids(self, block: list[list[str]]) -> Iterator[bytes]:
        known = self.known
        if len(known) > self.keep:
            known.clear()
        found = [list(map(known.get, words)) for words in block]
        new = {w for words, ids in zip(block, found) if None in ids for w, i in zip(words, ids) if i is None}
        special = [w for w in new if w[0] == "\0" and w[1:] in self.merges.special]
        known.update((w, self.merges.special[w[1:]].to_bytes(4, "little")) for w in special)
        words = list(new.difference(special))
        known.update(zip(words, self.merges.encode_words(words)))
        for words, ids in zip(block, found):
            yield b"".join([known[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)


class Decoder:
    """Token ids to text, a token at a time.

    ``text`` reads the tokens' bytes as UTF-8 with a state machine that holds
    back the bytes of an unfinished character; a word's end becomes a space.
    ``listing`` writes the tokens as they stand in the vocabulary, with a
    space between them, which is what a vocabulary file without a decoder
    asks for.
    """

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.names = [merges.tokens.get(i, "") for i in range(max(merges.tokens) + 1)]
        self.byte_of = {c: b for b, c in enumerate(merges.alphabet)}

    def listing(self, ids: bytes) -> str:
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<i4").tolist()])

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        pending, missing = b"", 0
        for i in ids:
            name, suffix = self.names[i], self.merges.suffix
            if name in self.merges.special:
                raw = name.encode()
            else:
                ends = bool(suffix) and name.endswith(suffix)
                raw = bytes(self.byte_of[c] for c in (name.removesuffix(suffix) if ends else name)) + b" " * ends
            out = []
            for b in raw:
                if missing and b & 0xC0 == 0x80:
                    pending, missing = pending + bytes([b]), missing - 1
                else:
                    if pending:
                        out.append(pending.decode("utf-8", "replace"))
                    pending, missing = bytes([b]), 3 if b >= 0xF0 else 2 if b >= 0xE0 else 1 if b >= 0xC0 else 0
                if not missing:
                    out.append(pending.decode("utf-8", "replace"))
                    pending = b""
            yield "".join(out)
        if pending:
            yield pending.decode("utf-8", "replace")
