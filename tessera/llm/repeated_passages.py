"""Passages that occurred earlier in the corpus, by a distributed merge sort of suffixes.

A passage repeats if ``length`` bytes in a row also start earlier. Sorting the
suffixes of all positions would bring such passages together; sorting one
suffix per anchor is enough. The anchor of a window of ``length`` bytes is its
least hashed group of ``GRAM`` bytes, so equal windows have the same anchor in
the same place, and consecutive windows mostly share theirs.

1. Documents are dealt into chunks of bounded size. Each chunk lists its
   anchors, and those that stand only once in the corpus drop out.
2. Each chunk sorts the suffixes that begin at its other anchors, each followed
   by what precedes the anchor, drops all but the earliest of equal ones, and
   sends front-coded runs: per suffix the length of the prefix it shares with
   the one before it, and the rest.
3. Runs are merged by a loser tree that carries shared prefix lengths along and
   compares only bytes beyond them. From the merged order follows which windows
   have an equal one, and the earliest stays.
4. Each chunk removes the bytes that a repeated window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRAM = 32
#: Bits of a packed value that hold a position inside a chunk.
PLACE = 30
MIX = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """The texts of some documents one after another, in the order of doc_id and text."""

    def __init__(self, table: pa.Table, length: int):
        ids = [2**63 - 1 if i is None else i for i in table["doc_id"].to_pylist()]
        texts = [t or b"" for t in table["text"].to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.texts = [texts[i] for i in self.order]
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, self.texts), np.int64, len(texts)))
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.ids = np.array([ids[i] for i in self.order], np.int64)
        self.length = length

    def anchored(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one anchor: first and last start, anchor; and the hash of the bytes at each position."""
        n, reach = len(self.bytes), self.length - GRAM + 1
        none = np.empty(0, np.int64)
        if n < self.length:
            return none, none, none, np.empty(0, np.uint64)
        grams = (self.bytes.astype(np.uint64) + np.uint64(1)) * MIX
        factor, size = 0xD6E8FEB86659FD93, 1
        while size < GRAM:
            grams = grams[:-size] * np.uint64(factor) + grams[size:]
            factor, size = factor * factor % 2**64, 2 * size
        grams ^= grams >> np.uint64(32)
        grams *= MIX
        grams ^= grams >> np.uint64(29)
        least = (grams >> np.uint64(PLACE) << np.uint64(PLACE)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < reach:
            least = np.minimum(least[: size - reach], least[reach - size :])
        anchor = (least & np.uint64(2**PLACE - 1)).astype(np.int64)
        # windows that end beyond their document do not count
        whole = np.zeros(n + 1, np.int8)
        fits = self.ends - self.starts >= self.length
        np.add.at(whole, self.starts[fits], 1)
        np.add.at(whole, self.ends[fits] - self.length + 1, -1)
        anchor[np.cumsum(whole[: len(anchor)]) == 0] = -1
        edge = np.flatnonzero(np.diff(anchor, prepend=-2))
        first, last = edge, np.append(edge[1:], len(anchor)) - 1
        used = anchor[first] >= 0
        return first[used], last[used], anchor[first[used]], grams


def records(chunk: Chunk, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One row per run of windows: its bytes from the anchor on, those before it in reverse, and both extents."""
    ahead, back = chunk.length, chunk.length - GRAM
    right, left = last + chunk.length - anchor, anchor - first
    rows = np.zeros((len(anchor), ahead + back + 2), np.uint8)
    top = max(0, len(chunk.bytes) - 1)
    for k in range(ahead):
        rows[:, k] = np.where(k < right, chunk.bytes[np.minimum(anchor + k, top)], 0)
    for k in range(back):
        rows[:, ahead + k] = np.where(k < left, chunk.bytes[np.maximum(anchor - 1 - k, 0)], 0)
    rows[:, -2], rows[:, -1] = left + 1, anchor - last + 1
    return rows


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it; the first one none."""
    differ = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differ.any(1), differ.argmax(1), rows.shape[1])])[: len(rows)].astype(np.uint8)


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Shared prefix lengths of sorted rows, and the bytes after them."""
    shared = shared_prefixes(rows)
    return shared.tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> list[bytes]:
    rows, row, at = [], b"", 0
    for keep in shared:
        row = row[:keep] + rest[at : (at := at + width - keep)]
        rows.append(row)
    return rows


def merge_runs(runs: list[tuple[bytes, list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs (shared prefix lengths, rows): yields run, index in it, and bytes shared with the row before.

    Every loser keeps the length of the prefix it shares with the row that
    beat it. After a row is given out, all losers on its way to the root and
    its successor know what they share with it, so of two of them the one
    that shares more comes first, and only equals are compared, from there on.
    """
    count = len(runs)
    size = 1 << max(0, count - 1).bit_length()
    width = len(runs[0][1][0])
    heads: list[bytes | None] = [rows[0] for _, rows in runs] + [None] * (size - count)
    shares = [0] * size
    at = [0] * size

    def beaten(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs; the loser's share becomes the one with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if x == y:
            a, b = (a, b) if a < b else (b, a)
            shares[b] = width
            return a, b
        known = shares[a]
        differ = int.from_bytes(x[known:], "big") ^ int.from_bytes(y[known:], "big")
        common = width - (differ.bit_length() + 7) // 8
        a, b = (a, b) if x[common] < y[common] else (b, a)
        shares[b] = common
        return a, b

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = beaten(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield best, at[best], shares[best]
        at[best] += 1
        prefix, rows = runs[best]
        if at[best] < len(rows):
            heads[best], shares[best] = rows[at[best]], prefix[at[best]]
        else:
            heads[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = beaten(best, losers[node])
            node //= 2


def repeated_windows(rows: np.ndarray, shared: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """For each merged row and distance of a window's start before the anchor: whether an equal window has a lower rank."""
    back = length - GRAM
    first, last = rows[:, -2].astype(np.int64) - 1, rows[:, -1].astype(np.int64) - 1
    found = np.zeros((len(rows), back + 1), bool)
    before = np.zeros(len(rows), np.uint64)
    for d in range(back + 1):
        if d:
            before = (before ^ rows[:, length + d - 1]) * MIX
            before ^= before >> np.uint64(31)
        own = np.flatnonzero((last <= d) & (d <= first))
        if len(own) > 1:
            ahead = np.cumsum(shared < length - d)[own].astype(np.uint64)
            key = (before[own] + ahead) * MIX ^ (ahead << np.uint64(32))
            order = np.lexsort((rank[own], key))
            same = key[order[1:]] == key[order[:-1]]
            found[own[order[1:][same]], d] = True
    return found


def remove_repeats(docs: DataFrame, length: int = 100, chunk_bytes: int = 4_000_000, split_above: int = 50_000, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier place in the same document;
    rows with one doc_id are ordered by their text, rows without doc_id come
    last. Texts are UTF-8 bytes, a null text is empty, and no match crosses
    documents. Whether bytes repeat is judged on the input, not on what is
    left.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept (binary; with ``as_text`` a string without
    the bytes of characters that were cut) and rest (the other columns as a
    struct).

    A chunk sends each distinct suffix once, so a passage that a third of the
    documents share arrives once per chunk. Where one anchor stands in more
    than ``split_above`` different surroundings, its windows are dealt by all
    their bytes instead, with the same result.
    """
    if not GRAM < length <= 120:
        raise ValueError(f"length must be over {GRAM} and at most 120")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    spread = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text").cast("string")))
    dealt = docs.select(
        F.pmod(spread, F.lit(chunks)).cast("long").alias("chunk"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string").cast("binary"),
        F.struct(*[docs[c] for c in others], F.lit(None).cast("string").alias("_")).alias("rest"),
    )

    def anchors(table: pa.Table) -> pa.Table:
        first, last, anchor, grams = Chunk(table, length).anchored()
        key = grams[anchor]
        around = key + grams[first] * np.uint64(3) + grams[last + length - GRAM] * np.uint64(5) + (last - first).astype(np.uint64)
        order = np.lexsort((around, key))
        key, around = key[order], around[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        starts = np.flatnonzero(new)
        different = np.add.reduceat((new | np.append(True, around[1:] != around[:-1])[: len(key)]).astype(np.int64), starts) if len(key) else starts
        times = np.diff(np.append(starts, len(key)))
        # a negative count: once in this chunk
        n = np.where(times > 1, different, -1)
        return pa.table({"anchor": key[starts].view(np.int64), "chunk": pa.array([table["chunk"][0].as_py()] * len(starts), pa.int64()), "n": n})

    listed = dealt.groupBy("chunk").applyInArrow(anchors, "anchor long, chunk long, n long")
    everywhere = Window.partitionBy("anchor")
    repeated = (
        listed.withColumn("places", F.count("*").over(everywhere))
        .withColumn("different", F.sum(F.abs("n")).over(everywhere))
        .where("places > 1 or n > 0")
        .select("chunk", "anchor", (F.col("different") > split_above).alias("split"))
    )

    def runs(table: pa.Table, wanted: pa.Table) -> pa.Table:
        out: dict[str, list] = {k: [] for k in ("part", "chunk", "shared", "rest", "doc_id", "place", "starts")}
        if table.num_rows and wanted.num_rows:
            own = Chunk(table, length)
            number = table["chunk"][0].as_py()
            first, last, anchor, grams = own.anchored()
            known = wanted["anchor"].to_numpy().view(np.uint64)
            order = np.argsort(known)
            known, split = known[order], wanted["split"].to_numpy(zero_copy_only=False)[order]
            at = np.minimum(np.searchsorted(known, grams[anchor]), len(known) - 1)
            hit = known[at] == grams[anchor]
            first, last, anchor, split = first[hit], last[hit], anchor[hit], split[at[hit]]
            part = grams[anchor]
            if split.any():
                # each window by itself, dealt by its bytes
                times = np.where(split, last - first + 1, 1)
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                single = np.repeat(split, times)
                anchor, part, last = np.repeat(anchor, times), np.repeat(part, times), np.repeat(last, times)
                first = np.repeat(first, times) + step
                last = np.where(single, first, last)
                for place in (0, GRAM, length - GRAM):
                    part = np.where(single, (part ^ grams[first + place]) * MIX, part)
            part = (part >> np.uint64(20)) % np.uint64(chunks)
            rows = records(own, first, last, anchor)
            order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
            shared = shared_prefixes(rows[order])
            earliest = shared < rows.shape[1]
            again = order[~earliest]
            order = order[earliest]
            order = order[np.argsort(part[order], kind="stable")]
            edges = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1, append=-1))
            doc = own.ids[np.searchsorted(own.ends, anchor, "right")]
            for a, b in zip(edges, edges[1:]):
                picked = order[a:b]
                prefixes, rest = front_coded(rows[picked])
                for name, value in zip(out, (int(part[picked[0]]), number, prefixes, rest, doc[picked].tobytes(), anchor[picked].tobytes(), b"")):
                    out[name].append(value)
            if len(again):
                starts = np.stack([first[again], last[again]], 1)
                for name, value in zip(out, (number % chunks, number, b"", b"", b"", b"", starts.tobytes())):
                    out[name].append(value)
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 5)
        return pa.table({k: pa.array(v, kind) for (k, v), kind in zip(out.items(), kinds)})

    sent = (
        dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk"))
        .applyInArrow(runs, "part long, chunk long, shared binary, rest binary, doc_id binary, place binary, starts binary")
    )

    def merged(table: pa.Table) -> pa.Table:
        given = [r for r in table.to_pylist() if r["shared"]]
        whole = [(r["chunk"], r["starts"]) for r in table.select(["chunk", "starts"]).to_pylist() if r["starts"]]
        if given:
            width = 2 * length - GRAM + 2
            given.sort(key=lambda r: r["chunk"])
            lists = [(r["shared"], decoded(r["shared"], r["rest"], width)) for r in given]
            order = np.fromiter((x for row in merge_runs(lists) for x in row), np.int64).reshape(-1, 3)
            rows = np.frombuffer(b"".join([lists[run][1][i] for run, i in order[:, :2].tolist()]), np.uint8).reshape(-1, width)
            base = np.cumsum([0, *[len(r["shared"]) for r in given]])
            at = base[order[:, 0]] + order[:, 1]
            doc, place = (np.frombuffer(b"".join([r[k] for r in given]), np.int64)[at] for k in ("doc_id", "place"))
            rank = np.empty(len(at), np.int64)
            rank[np.lexsort((place, order[:, 0], doc))] = np.arange(len(at))
            found = repeated_windows(rows, order[:, 2], rank, length)
            # runs of repeated windows, as the first and last of their starts
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, near = np.nonzero(edge == 1)
            _, far = np.nonzero(edge == -1)
            starts = np.stack([place[row] - far + 1, place[row] - near], 1)
            run = order[row, 0]
            by_run = np.argsort(run, kind="stable")
            for a, b in zip(cut := np.flatnonzero(np.diff(run[by_run], prepend=-1, append=-1)), cut[1:]):
                whole.append((given[run[by_run[a]]]["chunk"], starts[by_run[a:b]].tobytes()))
        return pa.table({"chunk": pa.array([c for c, _ in whole], pa.int64()), "starts": pa.array([s for _, s in whole], pa.binary())})

    found = sent.groupBy("part").applyInArrow(merged, "chunk long, starts binary")
    rest_type = dealt.schema["rest"].dataType.simpleString()

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        own = Chunk(table, length)
        starts = np.frombuffer(b"".join(repeats["starts"].to_pylist()), np.int64).reshape(-1, 2)
        change = np.zeros(len(own.bytes) + 1, np.int64)
        np.add.at(change, starts[:, 0], 1)
        np.add.at(change, starts[:, 1] + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, spans, kept = [], [], []
        for a, b, text in zip(own.starts, own.ends, own.texts):
            mask = gone[a:b]
            removed.append(int(mask.sum()))
            spans.append(int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1)))
            kept.append(own.bytes[a:b][~mask].tobytes() if removed[-1] else text)
        rows = table.take(pa.array(own.order, pa.int64()))
        return pa.table({
            "doc_id": rows["doc_id"], "n_bytes": pa.array(own.ends - own.starts), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text and kept else pa.array(kept, pa.binary()), "rest": rows["rest"],
        })

    return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {"string" if as_text else "binary"}, rest {rest_type}"
    )
