"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood in a language is the sum over all ways to cut it into pieces,
found by a forward pass over the shared prefixes of the words; a text's is the
product over its words, in lower case.  Training counts pieces per language on Spark, and the
model's size depends on the vocabulary and the number of languages alone.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.encoding import Segmenter
from strata.llm.pieces import MARK, Lattice, PieceVocabulary
from strata.llm.tables import read
from strata.llm.workers import (
    Shipped,
    WordMemory,
    kept,
    marked_words,
    prepare,
    tokenizer_file,
    word_groups,
)

#: Distinct texts of each language that its piece probabilities are fitted on; more are sampled down to about this many.
TRAINING_TEXTS = 20_000
#: Added to every piece's count, so that no language rules a piece out.
SMOOTHING = 0.5
#: Predicted for texts that are null or have no letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``log_p[piece, language]``; the last row is for characters without a piece."""

    languages: list[str]
    log_prior: np.ndarray
    log_p: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang", model: str | None = None,
          max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Piece probabilities per language from the rows whose text and language are known.

    A language with more than about ``max_texts`` distinct texts is sampled down to these, one
    with fewer is learned from all, and copies count once.  The sample is drawn by a hash of the
    text, so it is the same in every run and does not follow the order of rows.  How likely a
    language is before a text is seen follows from all its rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    path = tokenizer_file("piece_bpe_32k.model", model)
    shipped = Shipped(spark, path, Segmenter)
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    totals = sorted(known.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("text")).collect())
    scale = 1 << 30
    shares = spark.createDataFrame([(name, min(scale, scale * max_texts // max(texts, 1))) for name, _, texts in totals],
                                   "lang string, share long")
    sample = (known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(scale)) < F.col("share"))
              .select("text", "lang").distinct())

    def count_pieces(batches):
        segmenter = shipped.get()
        memory, n = segmenter.memory, len(segmenter.vocabulary.pieces)
        counts = defaultdict(lambda: np.zeros(n, dtype=np.int64))
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, words in word_groups(map(str.lower, batch.column(0).to_pylist()), marked_words, memory):
                ids = np.frombuffer(b"".join(map(memory.__getitem__, words)), dtype=np.int32)
                counts[langs[row]] += np.bincount(ids, minlength=n)
        for name, count in counts.items():
            pieces = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(pieces), "piece": pa.array(pieces, pa.int32()), "n": pa.array(count[pieces])})

    counted = (sample.mapInArrow(count_pieces, "lang string, piece int, n bigint")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = [name for name, _, _ in totals]
    n_pieces = len(PieceVocabulary(open(path, "rb").read()).pieces)
    n = np.zeros((n_pieces + 1, len(languages)))
    column = {name: i for i, name in enumerate(languages)}
    docs_of = np.array([rows for _, rows, _ in totals], dtype=float)
    for name, piece, k in counted.itertuples(index=False):
        n[piece, column[name]] += k
    n += SMOOTHING
    return LanguageModel(languages, np.log(docs_of / docs_of.sum()) if len(languages) else docs_of,
                         np.log(n / n.sum(axis=0)))


def _word_scores(vocabulary: PieceVocabulary, log_p: np.ndarray) -> WordMemory:
    """Log likelihoods of words, for each one value per language as 64-bit floats."""

    def score(words: list[str]) -> list[bytes]:
        lattice = Lattice([w.replace(" ", MARK) for w in words], vocabulary, len(vocabulary.pieces))
        return [row.tobytes() for row in lattice.forward(log_p)]

    return WordMemory(score)


def predict(docs: DataFrame, fitted: LanguageModel, text: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` among the learned languages.

    Only the text is looked at.  Null texts, texts without a letter and all texts
    under a model without languages get ``und`` and 0.  Existing columns of these names are
    replaced; rows stay as they are.
    """
    spark = docs.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("piece_bpe_32k.model", model), PieceVocabulary)
    sent = spark.sparkContext.broadcast(fitted)

    @F.pandas_udf("lang string, p double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        m, vocabulary = sent.value, shipped.get()
        memory = kept(("word scores", crc32(m.log_p.tobytes())), lambda: _word_scores(vocabulary, m.log_p))
        for texts in batches:
            total = np.tile(m.log_prior, (len(texts), 1))
            texts = [t.lower() if t and any(map(str.isalpha, t)) and m.languages else None for t in texts]
            for row, words in word_groups(texts, marked_words, memory):
                likelihoods = np.frombuffer(b"".join(map(memory.__getitem__, words)))
                total[row] += likelihoods.reshape(len(words), -1).sum(axis=0)
            if m.languages:
                p = np.exp(total - total.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                top = p.argmax(axis=1)
                found = [(m.languages[k], float(p[i, k])) if texts[i] else (UNDETERMINED, 0.0)
                         for i, k in enumerate(top)]
            else:
                found = [(UNDETERMINED, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang", "p"])

    guessed = docs.withColumn("lang_pred", guess(F.col(text)))
    return guessed.withColumn("score", F.col("lang_pred.p")).withColumn("lang_pred", F.col("lang_pred.lang"))


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept for testing: remainder 2 of its id's CRC-32 by ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    fitted = train(docs.where(~held_out(F.col("doc_id"), 4)))
    return (predict(docs.select("doc_id", "text"), fitted)
            .select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score"))
