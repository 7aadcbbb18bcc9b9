"""Likelihood of texts under word counts backed by a lattice of subwords.

A word is drawn from the training corpus or spelled from pieces of an existing
vocabulary.  Spelling sums over all ways to cut the word into pieces with a forward
pass in log space; a piece's weight comes from its score in the vocabulary file and
from how often training words use it.  The share of words that are spelled is the
absolute discount on the corpus counts, so the probabilities of all words sum to one.

A text has a word distribution of its own, drawn around that of the corpus, as texts keep
to a language and a subject.  It is integrated out, so a word grows likelier each time the
text uses it, and the score is the marginal probability of the whole text.

Word probabilities stay on Spark, worked out once per word.  Only words that make up more than
a 2**20th of the corpus, of which there are fewer than 2**20, are sent to the tasks; all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language import held_out
from strata.llm.pieces import MARK, Lattice, PieceVocabulary
from strata.llm.tables import read
from strata.llm.workers import LEARNT_WORDS, REMEMBERED_WORDS, Shipped, plain_words, prepare, tokenizer_file
from strata.session import checkpoint_root

#: Stands for the end of a text among words; no word holds white space.
END = b"\n"
#: A word is frequent if it makes up more than one in this many tokens.
FREQUENT = 1 << 20
#: Log10 shares of words and ends among what is spelled.
LOG_WORD, LOG_END = math.log10(0.99), math.log10(0.01)
#: Uses that the vocabulary's own scores count for beside those in training words.
SCORE_WEIGHT = 1000.0
#: Words of a text after which its own words weigh as much as the corpus.
CONCENTRATION = 2000.0


def word_counts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``(word, n)``: how often ``training`` texts use each word of all texts, and their ends.

    Null texts are empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for value, trained in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for words in chain(plain_words(value), [[END]]):
                    if trained:
                        counts.update(words)
                    else:
                        counts.update({w: 0 for w in words if w not in counts})
                    if len(counts) > REMEMBERED_WORDS:
                        yield rows(counts)
                        counts = Counter()
        if counts:
            yield rows(counts)

    return (docs.select(text, F.coalesce(training, F.lit(False))).mapInArrow(count, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Spelling:
    """Probability of words as sequences of pieces of a vocabulary.

    The first piece carries the mark of a word's start.  After each piece the word goes on with
    probability ``more``.  Characters without a piece share a small probability.
    """

    def __init__(self, vocabulary: PieceVocabulary, uses: np.ndarray, more: float):
        self._vocabulary, self._stop = vocabulary, math.log(1 - more)
        n = len(vocabulary.pieces)
        weight, marked = np.zeros(n), np.zeros(n, dtype=bool)
        for rank, piece in enumerate(sorted(vocabulary.ids, key=lambda p: -vocabulary.scores[p]), 1):
            weight[vocabulary.ids[piece]] = 1 / rank
            marked[vocabulary.ids[piece]] = piece[0] == MARK
        weight = np.where(weight > 0, SCORE_WEIGHT * weight / weight.sum() + uses, 0)
        rare = 1e-6
        with np.errstate(divide="ignore"):
            first = np.log(weight * marked / weight[marked].sum())
            later = np.log(weight * ~marked / weight[~marked].sum() * more * (1 - rare))
        unknown = math.log(more * rare / 0x110000)  # one of all characters
        self._first = np.append(first, -np.inf)[:, None]
        self._later = np.append(later, unknown)[:, None]

    def _lattice(self, words: list[bytes]) -> Lattice:
        return Lattice([MARK + w.decode("utf-8", "replace") for w in words], self._vocabulary, len(self._vocabulary.pieces))

    def uses(self, words: list[bytes]) -> np.ndarray:
        """How often the sorted words use each piece; characters without one come last."""
        return self._lattice(words).expected_uses(self._later, self._first)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each of the sorted words."""
        lattice = self._lattice(words)
        return (lattice.forward(self._later, self._first)[:, 0] + self._stop) / math.log(10)


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in groups of many words, each sorted by ``word``."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(map(len, held)) >= LEARNT_WORDS):
            table = pa.Table.from_batches(held).sort_by("word")
            held = []
            if len(table):
                yield table


def piece_uses(counts: DataFrame, shipped: Shipped) -> tuple[np.ndarray, float]:
    """How often distinct words use each piece, and the chance that a word goes on after a piece.

    Segmentations count by their probability under the vocabulary's own scores.
    """

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shipped.get()
        n = len(vocabulary.pieces)
        spelling, uses = Spelling(vocabulary, np.zeros(n), 0.5), np.zeros(n + 2)
        for table in _sorted_groups(batches):
            words = [w for w in table["word"].to_pylist() if w != END]
            if words:
                uses[:-1] += spelling.uses(words)
                uses[-1] += len(words)
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], names=["piece", "n"])

    found = (counts.select("word").mapInArrow(use, "piece bigint, n double")
             .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    uses = np.zeros(len(shipped.get().pieces) + 2)
    uses[found["piece"]] = found["n"]
    pieces, words = uses[:-1].sum(), uses[-1]
    return uses[:-2], float((max(pieces - words, 0) + 1) / (pieces + 2))


def word_probabilities(counts: DataFrame, spelling_of: Callable[[], Spelling], tokens: int, discount: float,
                       spelled: float) -> DataFrame:
    """``(word, c, log_p)``: corpus counts and log10 probabilities, each word spelled once.

    ``spelled`` is the share of words that are spelled, which ``discount`` takes from each corpus count.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = spelling_of()
        for table in _sorted_groups(batches):
            words, c = table["word"].to_pylist(), table["c"].to_numpy()
            log_p = np.where([w == END for w in words], LOG_END, spelling.log10(words) + LOG_WORD) + math.log10(spelled)
            seen = c > 0
            log_p[seen] = np.log10((c[seen] - discount) / max(tokens, 1) + 10.0 ** log_p[seen])
            yield from table.append_column("log_p", pa.array(log_p)).combine_chunks().to_batches()

    return counts.select("word", F.col("n").alias("c")).mapInArrow(weigh, "word binary, c bigint, log_p double")


def _log_gamma(z, log: Callable):
    """Logarithm of the gamma function from 1 on, by Stirling's series seven steps further up."""
    steps = z * (z + 1) * (z + 2) * (z + 3) * (z + 4) * (z + 5) * (z + 6)
    y = z + 7
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (y * y)) / (y * y)) / (y * y)) / y
    return (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series - log(steps)


def log10_uses(log_weight, n, weight, log: Callable = np.log):
    """Log10 of ``weight * (weight + 1) * ... * (weight + n - 1)``, for numbers, arrays or columns.

    It is what ``n`` uses of a word add to a text.  ``log_weight`` is the weight's log10, which
    counts where the weight itself is too small for a double.
    """
    return log_weight + (_log_gamma(weight + n, log) - _log_gamma(weight + 1, log)) / math.log(10)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                model: str | None = None, concentration: float = CONCENTRATION) -> DataFrame:
    """Scores of every row of ``docs`` under a model of the rows where ``training`` holds.

    ``doc_id``; ``n_tokens``, words and one end; ``n_known``, those in training texts; ``train_tokens``;
    ``base_score``, log10 likelihood under add-one word counts; ``score``, log10 probability under the
    model of this module.  Words stand between ASCII white space, with A-Z in lower case.  Null texts
    are empty.  Repeated rows get a row each.  Without training texts all words are spelled.
    """
    spark = docs.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    counts = word_counts(docs, training, text).checkpoint()
    tokens, known, once, twice = (x or 0 for x in counts.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spelled = discount * known / tokens if tokens else 1.0
    shipped = Shipped(spark, tokenizer_file("piece_bpe_32k.model", model), PieceVocabulary)
    uses, more = piece_uses(counts.where("n > 0"), shipped)
    probabilities = word_probabilities(counts, lambda: Spelling(shipped.get(), uses, more), tokens, discount, spelled).checkpoint()
    frequent = probabilities.where(F.col("c") * FREQUENT > tokens).toPandas()
    sent = spark.sparkContext.broadcast((
        {bytes(w): k for k, w in enumerate(frequent["word"])}, frequent["c"].to_numpy(float), frequent["log_p"].to_numpy(float)))
    log_concentration, unseen = math.log10(concentration), math.log10(1 / (tokens + known + 1))
    schema = "doc_id bigint, text_hash bigint, word binary, n bigint, known bigint, score double, base double"

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with each text's frequent words summed up, and one for each of its other words."""
        places, corpus, log_p = sent.value
        for batch in batches:
            whole: list[tuple] = []
            rare: list[tuple[int, int, list[bytes], np.ndarray]] = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                used = Counter([END])
                for words in plain_words(value):
                    used.update(words)
                at = np.fromiter(map(places.get, used, repeat(-1)), dtype=np.int64, count=len(used))
                n = np.fromiter(used.values(), dtype=np.int64, count=len(used))
                often = at >= 0
                k, times = at[often], n[often]
                total, text_hash = int(n.sum()), xxhash.xxh64_intdigest((value or "").encode("utf-8", "replace")) - (1 << 63)
                score = log_concentration * len(k) + log_p[k].sum() - log10_uses(log_concentration, total, concentration)
                again = times > 1
                weight = log_concentration + log_p[k[again]]
                score += (log10_uses(weight, times[again], 10.0 ** weight) - weight).sum()
                # No word: a space and the text's hash, which spreads these rows in the join.
                whole.append((doc, text_hash, b" %d" % text_hash, total, int(times.sum()), score,
                              float((times * (np.log10(corpus[k] + 1) + unseen)).sum())))
                if len(k) < len(used):
                    words = list(used)
                    others = np.flatnonzero(~often)
                    rare.append((doc, text_hash, [words[i] for i in others.tolist()], n[others]))
            names = [c.split()[0] for c in schema.split(", ")]
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            if whole:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*whole, strict=True), types, strict=True)], names=names)
            if rare:
                sizes = [len(r[2]) for r in rare]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r, k in zip(rare, sizes, strict=True) for _ in range(k)], pa.int64()),
                    pa.array(np.repeat(np.array([r[1] for r in rare], dtype=np.int64), sizes)),
                    pa.array([w for r in rare for w in r[2]], pa.binary()), pa.array(np.concatenate([r[3] for r in rare])),
                    *(pa.nulls(sum(sizes), t) for t in types[4:])], names=names)

    tallied = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(tally, schema)
    is_word = F.col("base").isNull()
    weight = F.col("log_p") + log_concentration
    of_word = F.when(F.col("n") == 1, weight).otherwise(log10_uses(weight, F.col("n"), F.pow(F.lit(10.0), weight), F.log))
    scored = tallied.join(probabilities, "word", "left").select(
        "doc_id", "text_hash", F.when(~is_word, F.col("n")).alias("n_tokens"),
        F.when(is_word, F.when(F.col("c") > 0, F.col("n")).otherwise(0)).otherwise(F.col("known")).alias("n_known"),
        F.when(is_word, F.col("n") * (F.log10(F.col("c") + 1) + unseen)).otherwise(F.col("base")).alias("base_score"),
        F.when(is_word, of_word).otherwise(F.col("score")).alias("score"))
    copies = F.count("n_tokens")  # of rows with the same id and text
    per_text = scored.groupBy("doc_id", "text_hash").agg(
        copies.alias("copies"), (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum("n_known") / copies).cast("long").alias("n_known"),
        (F.sum("base_score") / copies).alias("base_score"), (F.sum("score") / copies).alias("score"))
    return (per_text.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    is_held_out = held_out(F.col("doc_id"), 7)
    scores = score_texts(read(spark, tables_dir, "documents"), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
