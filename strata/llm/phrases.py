"""Phrases whose words keep together, from exact counts of all word sequences.

Each task counts in a trie whose root knows the first word by its number and keeps all
that follow it in one hash table; a table that grows large bursts into one for each
second word.  When the task's tables are full, they leave as sorted runs, one for each
part of the prefixes, and a part's runs are merged in one place.  Only phrases that
occur often enough go on to be scored, by joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.workers import prepare
from strata.session import checkpoint_root

#: Occurrences that make a phrase a candidate, and phrases reported for each language.
MIN_COUNT, TOP_PHRASES = 10, 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
#: Shares that a language's phrases are ranked in before the best of all shares are.
SHARES = 64
#: Language of texts that name none.
UNKNOWN_LANGUAGE = "und"

#: Bits of a word's number; a phrase of three words fits into one 64-bit number.
WORD_BITS = 21
#: Table entries of a prefix before it bursts, and of a task before they leave it.
BURST_ENTRIES, TASK_ENTRIES = 4096, 1_000_000
#: Words counted at a time.
SLICE_WORDS = 250_000
#: Words of text for each part of the prefixes, and phrases in one row of a run.
PART_WORDS, RUN_PHRASES = 1_500_000, 50_000

# Up to a megabyte, and on to the end of its last word.
_SLICE = re.compile(rb"(?s).{1,1048576}[^\x20\x09.,;:!?\x0a-\x0d]*")
#: Ends a piece of text; no UTF-8 text holds this byte.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"\x09.,;:!?\x0a\x0b\x0c\x0d", b" " + _BREAK * 10)


def _tokens(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lower case (A-Z only), and a break after each piece."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    for part in _SLICE.findall(data):
        yield part.translate(_PLAIN).replace(_BREAK, b" \xff ").split()
    yield [_BREAK]


class _WordNumbers(dict):
    """Numbers words from 1 as they come; a break is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseTrie:
    """Counts of all sequences of one to three words in one language."""

    def __init__(self):
        self._clear([])

    def _clear(self, waiting: list[bytes]) -> None:
        self._numbers = _WordNumbers({_BREAK: 0})
        self._waiting = [self._numbers[w] for w in waiting]
        self._tables: dict[int, Counter] = defaultdict(Counter)
        self._burst = np.zeros(1 << WORD_BITS, dtype=bool)
        self.entries = 0

    def add(self, tokens: list[bytes]) -> None:
        self._waiting.extend(map(self._numbers.__getitem__, tokens))
        if len(self._waiting) >= SLICE_WORDS:
            self._count()

    def _count(self) -> None:
        """Count the sequences that begin with a waiting word; the last two may have more to come."""
        ids = np.array(self._waiting, dtype=np.int64)
        self._waiting = self._waiting[-2:]
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        one = first > 0
        self._tables[0][0] += int(one.sum())  # the empty phrase, once for each word
        two = one & (second > 0)
        three = two & (third > 0)
        pair = (first << WORD_BITS | second) << WORD_BITS
        phrases = np.concatenate([first[one] << 2 * WORD_BITS, pair[two], (pair | third)[three]])
        prefix = phrases >> WORD_BITS
        whole = ~self._burst[prefix >> WORD_BITS]
        prefix[whole] &= ~((1 << WORD_BITS) - 1)
        order = np.argsort(prefix, kind="stable")
        prefix, phrases = prefix[order], phrases[order].tolist()
        starts = np.flatnonzero(np.diff(prefix, prepend=-1))
        for key, low, high in zip(prefix[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(phrases)]):
            table = self._tables[key]
            before = len(table)
            table.update(phrases[low:high])
            self.entries += len(table) - before
            if len(table) > BURST_ENTRIES and not key & ((1 << WORD_BITS) - 1) and not self._burst[key >> WORD_BITS]:
                self._split(key)

    def _split(self, key: int) -> None:
        """Give each second word after a frequent first one a table of its own."""
        self._burst[key >> WORD_BITS] = True
        for phrase, n in self._tables.pop(key).items():
            self._tables[phrase >> WORD_BITS][phrase] = n

    @property
    def crowded(self) -> bool:
        """Whether another megabyte of text may hold more new words than there are numbers."""
        return len(self._numbers) >= 1 << WORD_BITS - 1

    def finish(self) -> None:
        self._waiting.extend([0, 0])
        self._count()

    def spill(self, parts: int) -> Iterator[tuple[int, pa.Table]]:
        """All counts as ``(part, phrases in order)``, after which the trie is empty.

        Phrases with the same first two words belong to the same part in every task.
        """
        words = list(self._numbers)
        waiting = [words[i] for i in self._waiting]
        tables = self._tables.values()
        size = sum(map(len, tables))
        phrase = np.fromiter(chain.from_iterable(tables), dtype=np.int64, count=size)
        n = np.fromiter(chain.from_iterable(t.values() for t in tables), dtype=np.int64, count=size)
        self._clear(waiting)
        mask = (1 << WORD_BITS) - 1
        hashes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
        hashes[0] = 0
        rank = np.empty(len(words), dtype=np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(1, len(words) + 1)
        rank[0] = 0
        at = [phrase >> 2 * WORD_BITS, phrase >> WORD_BITS & mask, phrase & mask]
        part = ((hashes[at[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[1]] * np.uint64(0xC2B2AE3D27D4EB4F))
                >> np.uint64(20)) % np.uint64(parts)
        order = np.lexsort(((rank[at[0]] << WORD_BITS | rank[at[1]]) << WORD_BITS | rank[at[2]], part))
        part, n = part[order], n[order]
        spelled = pa.array([None, *words[1:]], pa.binary())
        first, second, third = (spelled.take(pa.array(a[order])) for a in at)
        text = pc.binary_join_element_wise(first.fill_null(b""), second, third, b" ", null_handling="skip")
        run = pa.table({"phrase": text, "n": n})
        starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), size]):
            for start in range(low, high, RUN_PHRASES):
                yield int(part[low]), run.slice(start, min(RUN_PHRASES, high - start))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _run_rows(runs: Iterator[tuple[str, int, pa.Table]]) -> Iterator[pa.RecordBatch]:
    for lang, part, run in runs:
        yield pa.RecordBatch.from_pydict({"lang": [lang], "part": pa.array([part], pa.int32()), "run": [_packed(run)]})


def _merged(lang: str, runs: list[pa.Table], least: int) -> pa.RecordBatch:
    """Phrases of a part's runs that occur often enough."""
    table = pa.concat_tables(runs).group_by("phrase").aggregate([("n", "sum")])
    table = table.filter(pc.greater_equal(table["n_sum"], least))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(table), pa.string()),
                                       "phrase": table["phrase"].cast(pa.string(), safe=False).combine_chunks(),
                                       "f": table["n_sum"].combine_chunks()})


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, f)``: sequences of up to three words and how often each occurs; the empty one counts all words.

    Words are parted by spaces and tabs, and none of ``.,;:!?`` or a line end lies inside a
    phrase.  A-Z count as a-z.  Phrases with fewer than ``min_count`` occurrences are left out.  A null text is
    empty; a null language is ``und``.
    """
    spark = docs.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / 6 / PART_WORDS))  # a word and its space take about six characters

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                trie = tries[name]
                for tokens in _tokens(value):
                    trie.add(tokens)
                    if trie.crowded or sum(t.entries for t in tries.values()) > TASK_ENTRIES:
                        for spilled, full in tries.items():
                            yield from _run_rows((spilled, part, run) for part, run in full.spill(parts))
        for name, trie in tries.items():
            trie.finish()
            yield from _run_rows((name, part, run) for part, run in trie.spill(parts))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, runs = None, []
        for batch in batches:
            for name, part, run in zip(*(column.to_pylist() for column in batch.columns)):
                if at != (name, part):
                    if runs:
                        yield _merged(at[0], runs, min_count)
                    at, runs = (name, part), []
                runs.append(pa.ipc.open_stream(run).read_all())
        if runs:
            yield _merged(at[0], runs, min_count)

    runs = rows.mapInArrow(count, "lang string, part int, run binary")
    dealt = runs.repartition(parts, "lang", "part").sortWithinPartitions("lang", "part")
    return dealt.mapInArrow(merge, "lang string, phrase string, f bigint")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that keep together best.

    A phrase of two or three words that occurs ``a`` times is cut into a first part, which occurs
    ``l`` times, and a rest, which occurs ``r`` times; the score is a million times ``a * a / (l * r)``, rounded down, at the
    cut where it is lowest.  Phrases that mostly occur inside one longer phrase are left out.  ``n`` counts
    the language's words.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    counted = count_phrases(docs, text, lang, min_count).checkpoint()
    phrases = counted.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def joined(low, length):
        return F.array_join(F.slice("words", low, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words",
                          F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                       joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    first = counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = "CAST(1000000 AS DECIMAL(38,0)) * a * a div (CAST(l AS DECIMAL(38,0)) * r)"
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", F.expr(exact))
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    inner = F.array(joined(F.lit(1), F.lit(2)), joined(F.lit(2), F.lit(2)))
    around = (phrases.where(F.size("words") == 3).select("lang", "f", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    kept = (worst.join(around, ["lang", "phrase"], "left").select("lang", "phrase", "cut.*", "around")
            .where(100 * F.coalesce("around", F.lit(0)) < ABSORBED_PERCENT * F.col("a")))
    best = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for of in (["lang", "share"], ["lang"]):  # first within each share, so that no task sorts a whole language
        order = Window.partitionBy(*of).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words_of = counted.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    return best.join(words_of, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(read(spark, tables_dir, "documents"))
