"""Passages that documents repeat from one another, exactly or with small changes.

Sampled runs of five words are the seeds.  Every seed, and every pair of neighbouring seeds,
is matched with its first document, so a passage in many documents costs one match per
occurrence, not one per pair.  The pairs find a passage whose seeds are common phrases that
earlier documents hold one by one.
The matches of two documents are chained: in order in both, with a cost for gaps, by
dynamic programming over a Fenwick tree.  Chains are then aligned word by word, and what
is similar enough and long enough is a repeated passage.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.workers import forget, prepare
from strata.session import checkpoint_root

#: Words of a seed; of this many seeds in a row, at least one is kept.
SEED_WORDS, SEED_WINDOW = 5, 10
#: Shortest passage, shortest chain that may be a part of one, and lowest similarity.
MIN_WORDS, MIN_CHAIN_WORDS, MIN_SIMILARITY = 50, 20, 0.8
#: Cost of a word between two seeds of a chain, and the most words there may be.
GAP_COST, MAX_GAP = 0.05, 30

#: Documents that show which seeds are frequent, the part of all seeds that makes one so, and shares it is dealt into.
SAMPLED_DOCUMENTS, FREQUENT, SHARES = 4000, 0.005, 64

_MULTIPLIER, _BASE_SHARE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


#: Bytes of text hashed at a time: a slice, and the rest of its last word.
HASHED_BYTES = (1 << 18) + (1 << 16)
_SLICE = re.compile(rb"(?s).{1,262144}[^\x20\x09-\x0d]*")
_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, dtype=np.uint64))]) for base in bases)


def _polynomials(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and each word's bytes as a number in the base, modulo 2**64.

    Differences of one running sum over the whole text give all words at once.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    up, down = _powers(HASHED_BYTES)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data].astype(np.int8), prepend=1, append=1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * up[:len(data)], dtype=np.uint64)])
    starts, ends = edges[::2], edges[1::2]
    return starts, (sums[ends] - sums[starts]) * down[starts]


def _long_word(word: bytes) -> int:
    """The number of one word of any length."""
    total = 0
    for at in range(0, len(word), HASHED_BYTES):
        total += int(_polynomials(word[at:at + HASHED_BYTES])[1][0]) * pow(_BASE, at, 1 << 64)
    return total % (1 << 64)


def hashed_texts(texts: list[str | None]) -> list[np.ndarray]:
    """A 64-bit hash for each word of each text, with A-Z in lower case."""
    found: list[list[np.ndarray]] = [[] for _ in texts]

    def hash_group(group: list[tuple[int, bytes]]) -> None:
        if not group:
            return
        starts, numbers = _polynomials(b" ".join(part for _, part in group))
        ends = np.cumsum([len(part) + 1 for _, part in group])
        for (row, _), own in zip(group, np.split(numbers, np.searchsorted(starts, ends[:-1])), strict=True):
            found[row].append(own)

    group, size = [], 0
    for row, text in enumerate(texts):
        for part in _SLICE.findall((text or "").encode("utf-8", "surrogatepass").lower()):
            if len(part) >= HASHED_BYTES:
                hash_group(group)
                group, size = [], 0
                found[row].append(np.array([_long_word(word) for word in part.split()], dtype=np.uint64))
                continue
            if size + len(part) + 1 > HASHED_BYTES:
                hash_group(group)
                group, size = [], 0
            group.append((row, part))
            size += len(part) + 1
    hash_group(group)
    mixed = (np.concatenate(own) if own else np.zeros(0, dtype=np.uint64) for own in found)
    return [(n ^ (n >> np.uint64(32))) * _MULTIPLIER for n in mixed]


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a text's seeds: the smallest hash of every window of runs.

    Texts that share ``SEED_WORDS + SEED_WINDOW - 1`` words in a row share a seed there.
    """
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(SEED_WORDS):
        runs = (runs ^ words[k:k + n]) * _MULTIPLIER
        runs ^= runs >> np.uint64(29)
    if n <= SEED_WINDOW:
        at = np.array([runs.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(runs, SEED_WINDOW)
        at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return runs[at].view(np.int64), at.astype(np.int32)


def with_pairs(seeds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds and a hash for each pair of neighbours, with rows (place, words to the second seed or 0)."""
    apart = np.diff(at)
    ends = seeds.view(np.uint64)
    pairs = ((ends[:-1] * _MULTIPLIER) ^ (ends[1:] + apart.astype(np.uint64))) * _MULTIPLIER
    places = np.column_stack([np.concatenate([at, at[:-1]]), np.concatenate([np.zeros_like(at), apart])])
    return np.concatenate([seeds, pairs.view(np.int64)]), places


def numbered(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds that tell the second, third, ... time they occur in a text from the first.

    So the lines of a copy match the same lines of its source, however often they recur.
    Later ones come as the first as well, since the source may hold them only once.
    """
    order = np.argsort(seeds, kind="stable")
    ranked = seeds[order]
    nth = np.empty(len(seeds), dtype=np.uint64)
    nth[order] = np.arange(len(seeds)) - np.searchsorted(ranked, ranked)
    own = (seeds.view(np.uint64) ^ (nth * _MULTIPLIER)).view(np.int64)
    if nth.any():
        return np.concatenate([own, seeds[nth > 0]]), np.concatenate([places, places[nth > 0]])
    return own, places


def _shares(seeds: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Seeds of their own for the shares into which frequent seeds are dealt."""
    return (seeds.view(np.uint64) ^ ((shares + 1).astype(np.uint64) * _BASE_SHARE)).view(np.int64)


def _seeds(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(seed, doc, place)`` of all documents' seeds and pairs, numbered as in :func:`numbered`.

    ``place`` holds the first word in its upper half and the words to a pair's second seed in its lower one.  The
    ``frequent`` seeds are dealt into shares by document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in filter(len, batches):
            found = [numbered(*with_pairs(*seeds_of(words))) for words in hashed_texts(batch.column(1).to_pylist())]
            seeds = np.concatenate([s for s, _ in found])
            doc = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(s) for s, _ in found])
            if len(frequent):
                seeds = np.where(np.isin(seeds, frequent), _shares(seeds, doc % SHARES), seeds)
            at = np.concatenate([places for _, places in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(doc), pa.array(at[:, 0] << 32 | at[:, 1])], names=["seed", "doc", "place"])

    return docs.mapInArrow(find, "seed bigint, doc bigint, place bigint")


def _frequent_seeds(docs: DataFrame) -> np.ndarray:
    """Seeds that make up a large part of all, at most ``1 / FREQUENT`` of them, judged by a sample of documents.

    They only decide how work is dealt out; the matches are the same whichever they are.
    """
    one_of = max(1, docs.count() // SAMPLED_DOCUMENTS)
    sample = _seeds(docs.where(F.pmod(F.xxhash64("doc"), F.lit(one_of)) == 0), np.zeros(0, dtype=np.int64)).groupBy("seed").count().checkpoint()
    total = sample.agg(F.sum("count")).first()[0] or 0
    return np.array([seed for seed, in sample.where(F.col("count") > FREQUENT * total).select("seed").collect()], dtype=np.int64)


def _with_first(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(doc, source, place, source_place, seed)``: each row of a seed with the seed's first one.

    All rows are shuffled once.  A seed's rows are read in order of their documents, which takes no memory.  The first row of a frequent
    seed's share has no source yet, but the seed.
    """
    shares = _shares(np.repeat(frequent, SHARES), np.tile(np.arange(SHARES), len(frequent)))
    order = np.argsort(shares)
    shares, whole = shares[order], np.repeat(frequent, SHARES)[order]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # seed, document and place of the first row of the seed read last
        for batch in filter(len, batches):
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            seed, doc, place = rows
            first = np.diff(seed, prepend=seed[0]) != 0
            first[0] = last is None or last[0] != seed[0]
            start = np.maximum.accumulate(np.where(first, np.arange(len(seed)), -1))
            source, source_place = np.where(start < 0, 0 if last is None else last[1:, None], rows[1:, start])
            last = np.array([seed[-1], source[-1], source_place[-1]])
            open_ = first & np.isin(seed, shares) if len(shares) else np.zeros(len(seed), dtype=bool)
            kept = open_ | (doc > source)
            wholes = whole[np.searchsorted(shares, seed[kept]) % len(shares)] if len(shares) else seed[kept]
            yield pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(source[kept], mask=open_[kept]), pa.array(place[kept]),
                                              pa.array(source_place[kept]), pa.array(wholes, mask=~open_[kept])],
                                             names=["doc", "source", "place", "source_place", "seed"])

    return (rows.repartition("seed").sortWithinPartitions("seed", "doc", "place")
            .mapInArrow(match, "doc bigint, source bigint, place bigint, source_place bigint, seed bigint"))


def _matches(docs: DataFrame) -> DataFrame:
    """``(doc, source, at, source_at, apart)``: each seed of a document with an earlier document that holds it.

    The shares of a frequent seed have a first row each; these are then matched among themselves.
    """
    frequent = _frequent_seeds(docs)
    found = _with_first(_seeds(docs, frequent), frequent)
    if len(frequent):
        found = found.checkpoint()
        firsts = found.where("source is null").select("seed", "doc", "place")
        found = found.where("source is not null").unionByName(_with_first(firsts, frequent[:0]))
    return found.select(
        "doc", "source", F.shiftright("place", 32).cast("int").alias("at"), F.shiftright("source_place", 32).cast("int").alias("source_at"),
        F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("apart"))


def chains_of(x: np.ndarray, y: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Chains of the matches (x, y), sorted by x: both rise along a chain.

    A match adds the words of its seed, and each word between two matches costs
    ``GAP_COST`` in either text.  A match is in one chain at most, best chains first.
    """
    ranks = np.unique(y, return_inverse=True)[1] + 1
    size = int(ranks.max(initial=0)) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size  # best value and match up to a rank of y
    xs, ys, rank = x.tolist(), y.tolist(), ranks.tolist()
    score, before, waiting = [0.0] * len(xs), [-1] * len(xs), []
    for i, (a, b, r) in enumerate(zip(xs, ys, rank, strict=True)):
        while waiting and xs[waiting[0]] < a:  # matches at the same word don't follow one another
            for j in waiting:
                at, value = rank[j], (score[j] + GAP_COST * (xs[j] + ys[j]), j)
                while at < size:
                    if value > tree[at]:
                        tree[at] = value
                    at += at & -at
            waiting = []
        best, at = (-np.inf, -1), r - 1
        while at:
            if tree[at] > best:
                best = tree[at]
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        score[i], before[i] = (SEED_WORDS + gain, best[1]) if gain > 0 else (SEED_WORDS, -1)
        waiting.append(i)
    used, chains = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            if links and max(xs[links[-1]] - xs[i], ys[links[-1]] - ys[i]) > MAX_GAP + SEED_WORDS:
                chains.append(links)
                links = []
            links.append(i)
            i = before[i]
        if links:
            chains.append(links)
    return [([xs[i] for i in reversed(c)], [ys[i] for i in reversed(c)]) for c in chains]


_CHAIN = "doc bigint, source bigint, low int, high int, source_low int, source_high int, at array<int>, source_at array<int>"
#: Words beyond the outer seeds of a chain that may belong to the passage.
_EDGE = 4 * SEED_WINDOW
#: Small changes (words here, words in the source) that a passage may run over at its ends.
_CHANGES = [(1, 1), (0, 1), (1, 0), (2, 2), (1, 2), (2, 1), (0, 2), (2, 0)]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each (doc, source), whose rows follow one another.  A matched pair counts as its two seeds."""
    schema = pa.schema([("doc", pa.int64()), ("source", pa.int64()), *((n, pa.int32()) for n in ("low", "high", "source_low", "source_high")),
                        ("at", pa.list_(pa.int32())), ("source_at", pa.list_(pa.int32()))])

    def rows_of(m: np.ndarray) -> Iterator[tuple]:
        if len(m) > 1 or m[0, 4]:
            seconds = m[m[:, 4] > 0]
            places = np.unique(np.concatenate([m[:, 2] << 32 | m[:, 3], seconds[:, 2] + seconds[:, 4] << 32 | seconds[:, 3] + seconds[:, 4]]))
            for x, y in chains_of(places >> 32, places & 0xFFFFFFFF):
                if len(x) > 1 and x[-1] - x[0] + 2 * _EDGE >= MIN_CHAIN_WORDS:
                    yield (int(m[0, 0]), int(m[0, 1]), max(0, x[0] - _EDGE), x[-1] + SEED_WORDS + _EDGE,
                           max(0, y[0] - _EDGE), y[-1] + SEED_WORDS + _EDGE, x, y)

    held = np.zeros((0, 5), dtype=np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, new])
        if not len(held):
            continue
        edges = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
        groups = np.split(held, edges)
        held = groups.pop() if batch is not None else held[:0]
        rows = [row for g in groups for row in rows_of(g)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column of whole numbers as arrays."""
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])


def edits(a: list, b: list) -> int:
    """Words to insert, drop or replace to turn one short list into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def agreement(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two texts agree from their start, and the words changed on the way.

    A small change is passed over if as many words as a seed has agree behind it.
    """
    i = changed = shift = 0  # b runs ahead of a by shift
    a_bytes, b_bytes, size = a.tobytes(), b.tobytes(), a.itemsize
    while True:
        n = min(len(a) - i, len(b) - i - shift)
        differ = np.flatnonzero(a[i:i + n] != b[i + shift:i + shift + n])
        i += int(differ[0]) if len(differ) else n
        for x, y in _CHANGES if len(differ) else ():
            here = a_bytes[size * (i + x):size * (i + x + SEED_WORDS)]
            if len(here) == size * SEED_WORDS and b_bytes.startswith(here, size * (i + shift + y)):
                i, shift, changed = i + x, shift + y - x, changed + max(x, y)
                break
        else:
            return i, i + shift, changed


def align(a: np.ndarray, b: np.ndarray, at: np.ndarray, source_at: np.ndarray) -> tuple[int, int, int, int, float]:
    """Where the passage around a chain lies in both texts, and its similarity.

    ``at`` and ``source_at`` are the chain's seeds.  Between seeds, words are aligned; beyond
    the outer ones, the passage goes on as far as the texts agree.
    """
    changed = 0
    at, source_at = at.tolist(), source_at.tolist()
    if at[-1] - at[0] != source_at[-1] - source_at[0] or (a[at[0]:at[-1]] != b[source_at[0]:source_at[-1]]).any():
        for x1, y1, x2, y2 in zip(at, source_at, at[1:], source_at[1:], strict=False):
            if x2 - x1 != y2 - y1 or (a[x1:x2] != b[y1:y2]).any():
                changed += edits(a[x1:x2].tolist(), b[y1:y2].tolist())
    before, source_before, more = agreement(a[:at[0]][::-1], b[:source_at[0]][::-1])
    after, source_after, most = agreement(a[at[-1]:], b[source_at[-1]:])
    i, k, j, m = at[0] - before, at[-1] + after, source_at[0] - source_before, source_at[-1] + source_after
    return i, k, j, m, 1 - (changed + more + most) / max(k - i, m - j)


_PART = "doc bigint, text_hash bigint, low int, high int, words binary"


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the asked parts of texts, as 32 bits of their hashes."""
    for batch in batches:
        rows = [(doc, text_hash, p["low"], p["high"], words[p["low"]:p["high"]].astype(np.uint32).tobytes())
                for doc, text_hash, parts, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                        batch.column(3).to_pylist(),
                                                        hashed_texts(batch.column(2).to_pylist()), strict=True)
                for p in parts]
        for at in range(0, len(rows), 10_000):
            doc, text_hash, low, high, words = zip(*rows[at:at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(text_hash, pa.int64()), pa.array(low, pa.int32()),
                 pa.array(high, pa.int32()), pa.array(words, pa.binary())], names=["doc", "text_hash", "low", "high", "words"])


def repeated_parts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Parts of documents that repeat a document with a smaller id, one row per part.

    ``doc_id``, ``text_hash`` (tells apart different texts under one id), ``start_word`` and ``end_word``
    (words between ASCII white space from 0, end excluded), the same of the source, ``similarity``.
    The first document to hold a passage has no row for it.  Parts are at least
    ``MIN_CHAIN_WORDS`` long; :func:`repeated_passages` joins them to whole passages.

    Null and short texts have none, and rows with a null id take no part.
    """
    spark = docs.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    chains = (_matches(docs).repartition("doc", "source").sortWithinPartitions("doc", "source")
              .mapInArrow(_chained, _CHAIN).distinct().checkpoint())
    asked = (chains.select("doc", "low", "high")
             .union(chains.select("source", "source_low", "source_high")).distinct()
             .groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("parts")))
    parts = (docs.join(asked, "doc").select("doc", F.xxhash64("text").alias("text_hash"), "text", "parts")
             .mapInArrow(_cut_out, _PART).checkpoint())
    source_parts = parts.select(F.col("doc").alias("source"), F.col("low").alias("source_low"),
                                F.col("high").alias("source_high"), F.col("words").alias("source_words"))
    both = (chains.join(parts, ["doc", "low", "high"]).join(source_parts, ["source", "source_low", "source_high"])
            .select("doc", "text_hash", "source", "low", "source_low", "at", "source_at", "words", "source_words"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            plain = batch.select(["doc", "text_hash", "source", "low", "source_low", "words", "source_words"])
            for *values, at, source_at in zip(*(c.to_pylist() for c in plain.columns), _lists(batch.column("at")), _lists(batch.column("source_at"))):
                doc, text_hash, source, low, source_low, words, source_words = values
                a, b = np.frombuffer(words, dtype=np.uint32), np.frombuffer(source_words, dtype=np.uint32)
                at, source_at = at - low, source_at - source_low
                if at[-1] + SEED_WORDS > len(a) or source_at[-1] + SEED_WORDS > len(b):
                    continue  # another, shorter text under the same id
                i, k, j, m, similarity = align(a, b, at, source_at)
                if similarity >= min_similarity and k - i >= MIN_CHAIN_WORDS:
                    rows.append((doc, text_hash, i + low, k + low, source, j + source_low, m + source_low, similarity))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "text_hash", "start_word", "end_word", "source_doc_id",
                                                        "source_start_word", "source_end_word", "similarity"])

    return both.mapInArrow(compare, "doc_id bigint, text_hash bigint, start_word bigint, end_word bigint, source_doc_id bigint, "
                                    "source_start_word bigint, source_end_word bigint, similarity double").distinct()


def merged_spans(parts: list[tuple[int, int]], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Parts that touch or overlap as one, without those that stay short."""
    spans: list[list[int]] = []
    for low, high in sorted(parts):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    return [(low, high) for low, high in spans if high - low >= min_words]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more that repeat documents with a smaller id, one row per passage.

    ``doc_id``, ``text_hash``, ``start_word`` and ``end_word`` as in :func:`repeated_parts`, and ``sources``:
    the parts that make up the passage, each with its place in the document it repeats.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_hash, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.sort(key=lambda p: tuple(p.values()))
                starts = [p["start_word"] for p in parts]
                rows += [(doc, text_hash, low, high, parts[bisect_left(starts, low):bisect_left(starts, high)])
                         for low, high in merged_spans([(p["start_word"], p["end_word"]) for p in parts], min_words)]
            if rows:
                types = [*[pa.int64()] * 4, batch.schema.field("parts").type]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "text_hash", "start_word", "end_word", "sources"])

    part = ["start_word", "end_word", "source_doc_id", "source_start_word", "source_end_word", "similarity"]
    return (repeated_parts(docs, doc_id, text, min_similarity).groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct(*part)).alias("parts"))
            .mapInArrow(join, "doc_id bigint, text_hash bigint, start_word bigint, end_word bigint, sources array<struct<"
                              "start_word: bigint, end_word: bigint, source_doc_id: bigint, source_start_word: bigint, "
                              "source_end_word: bigint, similarity: double>>"))


_WORD = re.compile(r"[^\x20\x09-\x0d]+")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in the sorted ``spans`` and the white space after them."""
    starts = array("q", (word.start() for word in _WORD.finditer(text)))
    starts.append(len(text))
    kept, at = [], 0
    for low, high in spans:
        kept.append(text[at:starts[low]])
        at = starts[high]
    return "".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages of ``min_words`` or more that repeat a document with a smaller id.

    Texts without such passages stay as they are; documents that had nothing else are left out.
    """
    parts = (repeated_parts(docs, doc_id, text).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("start_word", "end_word")).alias("_parts"))
             .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "_parts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([
            without_words(t, merged_spans([(p["start_word"], p["end_word"]) for p in of], min_words))
            if t is not None else None for t, of in zip(texts, parts, strict=True)], dtype="object")

    own = F.struct(*docs.columns).alias("_own")
    kept = (docs.select(own, F.col(doc_id).cast("long").alias("_doc"), F.xxhash64(text).alias("_hash"))
            .join(parts, ["_doc", "_hash"], "left")
            .withColumn("_cut", cut(F.when(F.col("_parts").isNotNull(), F.col("_own").getField(text)), "_parts"))
            .where(F.col("_cut").isNull() | F.col("_cut").rlike(r"[^ \t-\r]")))
    return kept.select(*[(F.coalesce("_cut", F.col("_own").getField(c)) if c == text else F.col("_own").getField(c)).alias(c)
                         for c in docs.columns])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that repeats earlier ones."""
    return repeated_passages(read(spark, tables_dir, "documents"))
