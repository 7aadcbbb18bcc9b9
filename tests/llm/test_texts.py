"""Text operators against brute force, tokenizer libraries and held-out rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import encoding, language, packing, passages, scoring, simhash, token_counts, workers
from strata.llm.pieces import PieceVocabulary
from strata.llm.workers import tokenizer_file

SCHEMA = "doc_id long, text string, n int"
SYLLABLES = "ba de fi go lu mar nes pol qui ros tan vel".split()


def words(n, seed, syllables=SYLLABLES):
    """Invented prose."""
    r = random.Random(seed)
    return ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n)]


LONG = " ".join(words(300, 1))
# Made-up odd rows: null, empty, blank, control strings, one very long word, repeats, a null id.
ROWS = [(1, None), (2, ""), (3, " \n "), (4, "a  b </s> <|endoftext|> ²x é漢🙂.\r\n"), (5, "x" * 30_000), (6, LONG),
        (6, LONG), (7, LONG.replace("ba", "BA")), (8, LONG + " end"), (None, "no id"), (9, "one two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_counts_are_those_of_the_library(docs, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = encoding.decode(encoding.encode(token_counts.count_tokens(docs)), out="decoded").collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        want = library.encode(r["text"] or "")
        assert r["n_tokens"] == len(want)
        assert (r["ids"] or []) == want
        assert r["decoded"] == r["text"]


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, length=128).collect()
    want = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in ROWS)
    tokens = Counter()
    for (i, ids), n in want.items():
        tokens.update({(i, k, x): n for k, x in enumerate(ids)})
    got, sequences = Counter(), {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        got.update((r["doc_id"], r["start"] + k, x) for k, x in enumerate(ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert got == tokens
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.array([random.Random(k).randint(1, 50) for k in range(200)])
    room, want = [], []
    for k in np.argsort(-lengths, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= lengths[k]), len(room))
        if at == len(room):
            room.append(64)
            want.append([])
        room[at] -= lengths[k]
        want[at].append(k)
    assert packing.first_fit_decreasing(lengths, 64) == want


def test_simhash_by_definition():
    text = "The cat  SAT on\tthe mat the cat sat"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" ") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_near_fingerprints_are_all_found(spark, max_bits):
    r = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        v = r.getrandbits(64)
        values |= {v, *(v ^ sum(1 << b for b in r.sample(range(64), k)) for k in (1, 2, 3, 4))}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & ((1 << 64) - 1)).count("1") <= max_bits}
    assert {tuple(x) for x in found} == want
    assert len(found) == len(want)


def test_one_near_copy_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 9]


def test_repeated_passages_go_and_clean_texts_stay(spark):
    shared = words(60, 5)
    changed = [*shared[:20], "other", *shared[21:45], *shared[46:]]
    clean = [" ".join(words(200, k)) for k in range(10, 14)]
    texts = {1: clean[0] + " " + " ".join(shared), 2: " ".join(shared) + " " + clean[1],
             3: clean[2] + "\n" + " ".join(changed), 4: clean[3], 5: " ".join(shared), 6: None, 7: "", 8: " ".join(shared[:30])}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(4, clean[3], 0), (None, clean[3], 0)], SCHEMA)
    left = {}
    for r in passages.remove_repeats(docs).collect():
        left.setdefault(r["doc_id"], []).append(r["text"])
    assert left[1] == [texts[1]] and left[4] == [clean[3]] * 2 and left[None] == [clean[3]]
    assert left[6] == [None] and left[7] == [""] and left[8] == [texts[8]]
    assert left[2][0].split() == clean[1].split()
    assert len(left[3][0].split()) <= 205 and left[3][0].startswith(clean[2][:900])
    assert 5 not in left


@pytest.mark.parametrize("frequent", [0.005, 0.0])
def test_lightly_changed_passages_go(spark, monkeypatch, frequent):
    """Two of 60 words differ, so no 24 words in a row are the same.  With every seed frequent, all are dealt into shares."""
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    rows = []
    for k in range(40):
        shared = words(60, 100 + k)
        changed = [*shared[:20], "other", *shared[21:40], "other", *shared[41:]]
        rows += [(k, " ".join(words(80, 200 + k) + shared), 0), (100 + k, " ".join(changed + words(80, 300 + k)), 0)]
    left = {r["doc_id"]: r["text"].split() for r in passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [k for k in range(40) if len(left[k]) != 140 or len(left[100 + k]) > 85] == []


@pytest.mark.parametrize(("length", "step"), [(5, 1), (12, 12)])
def test_copies_made_of_common_phrases_go(spark, length, step):
    """Earlier documents hold every phrase of the passage, but none holds the passage."""
    shared = words(60, 7)
    rows = [(k, " ".join(w for n in range(30) for w in shared[k:k + length] + words(20, 1000 * k + n + 200)), 0)
            for k in range(0, 61 - length, step)]
    own = {k: words(80, k) for k in (150, 190)}
    rows += [(150, " ".join(own[150] + shared), 0), (190, " ".join(shared + own[190]), 0)]
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {k: t for k, t, _ in rows} | {190: " ".join(own[190])}


def test_passages_are_whole_and_short_quotes_are_none(spark):
    first, second, quote = words(40, 21), words(40, 22), words(30, 23)
    texts = {1: words(50, 24) + first + words(50, 25), 2: second + words(50, 26), 3: words(20, 27) + first + second + words(9, 28),
             4: quote + words(50, 29), 5: words(50, 30) + quote}
    rows = passages.repeated_passages(spark.createDataFrame([(k, " ".join(t), 0) for k, t in texts.items()], SCHEMA)).collect()
    assert [(r["doc_id"], r["start_word"], r["end_word"]) for r in rows] == [(3, 20, 100)]
    assert [(s["source_doc_id"], s["source_start_word"], s["source_end_word"], s["similarity"]) for s in rows[0]["sources"]] == [
        (1, 50, 90, 1.0), (2, 0, 40, 1.0)]


def test_scores_follow_their_definition(docs):
    rows = scoring.score_texts(docs, docs["doc_id"] != 8).collect()

    def split(t):
        return [*(t or "").encode().lower().split(), b"\n"]

    counts = Counter(w for i, t in ROWS if i not in (8, None) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or 0, len(split(t)), sum(counts[w] > 0 for w in split(t)),
                   sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(t))) for i, t in ROWS)
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["base_score"]) for r in rows)
    assert [x[:3] for x in got] == [x[:3] for x in want]
    assert np.allclose([x[3] for x in got], [x[3] for x in want])
    assert all(r["train_tokens"] == n and -math.inf < r["score"] < 0 for r in rows)


def test_repeated_words_grow_likelier(docs):
    for weight, n in [(1e-9, 3), (0.4, 1), (7.0, 500), (2000.0, 20_000)]:
        want = sum(math.log10(weight + k) for k in range(n))
        assert math.isclose(scoring.log10_uses(math.log10(weight), n, weight), want, abs_tol=1e-8)
    rows = docs.sparkSession.createDataFrame([(1, "fi go mar nes"), (2, "tan"), (3, "vel vel vel vel"), (4, "vel ros pol qui")],
                                             "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in scoring.score_texts(rows, rows["doc_id"] < 3, concentration=5.0).collect()}
    assert got[3] > got[4]


def test_spelled_words_share_one_unit_of_probability(model):
    with open(model, "rb") as f:
        vocabulary = PieceVocabulary(f.read())
    spelling = scoring.Spelling(vocabulary, np.zeros(len(vocabulary.pieces)), 0.5)
    short = sorted({a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in ["", *"abcdefghijklmnopqrstuvwxyz"]})
    assert 0 < (10 ** spelling.log10([w.encode() for w in short])).sum() < 1


def test_language_of_unseen_texts(spark):
    other = "schi ung der wel ten keit zu ach ein lich ver gen".split()
    rows = [(k, " ".join(words(30, k, other if k % 2 else SYLLABLES)), "bb" if k % 2 else "aa") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = language.train(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 ² !", None)], docs.schema)
    got = {r["doc_id"]: r for r in language.predict(docs.where("doc_id >= 60").unionByName(odd), fitted).collect()}
    assert all(got[k]["lang_pred"] == lang and got[k]["score"] > 0.9 for k, _, lang in rows[60:])
    assert all(got[k]["lang_pred"] == "und" and got[k]["score"] == 0 for k in (-1, -2, -3))
    empty = language.train(docs.where("false"))
    assert {r["lang_pred"] for r in language.predict(docs, empty).collect()} == {"und"}


def test_rare_languages_and_copies_in_the_training_sample(spark):
    other = "schi ung der wel ten keit zu ach ein lich ver gen".split()
    rows = [(" ".join(words(30, k)), "aa") for k in range(600)] + [(" ".join(words(30, k, other)), "bb") for k in range(5)]
    once = language.train(spark.createDataFrame(rows, "text string, lang string"), max_texts=60)
    rare = language.train(spark.createDataFrame(rows[600:], "text string, lang string"))
    assert once.languages == ["aa", "bb"] and np.allclose(once.log_p[:, 1], rare.log_p[:, 0])
    few = spark.createDataFrame(rows[590:], "text string, lang string")
    copies = spark.createDataFrame(rows[590:591] * 300, few.schema)
    assert np.allclose(language.train(few).log_p, language.train(few.unionByName(copies)).log_p)


def test_held_out_share(spark):
    rows = spark.range(50).withColumn("h", language.held_out(F.col("id"), 7)).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 7 == 2) for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(none).count() == 0
    null = spark.createDataFrame([(1, None, 0), (2, None, 0)], SCHEMA)
    assert sorted((r["doc_id"], r["length"]) for r in packing.pack(null).collect()) == [(1, 1), (2, 1)]
    assert [r["ids"] for r in encoding.encode(null).collect()] == [None, None]
    assert simhash.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert scoring.score_texts(none, none["doc_id"] > 0).count() == 0
    assert encoding.encode(token_counts.count_tokens(none)).count() == 0


def test_expected_uses_average_all_segmentations(model):
    with open(model, "rb") as f:
        vocabulary = PieceVocabulary(f.read())
    spelling = scoring.Spelling(vocabulary, np.zeros(len(vocabulary.pieces)), 0.5)
    found = [sorted([b"mar"]), sorted([b"mar", b"marnes", b"nes"])]
    for some in found:
        uses = spelling.uses(some)
        lengths = np.array([len(p) for p in vocabulary.pieces] + [1])
        assert math.isclose((uses * lengths).sum(), sum(len(w) + 1 for w in some))

    def cuts(rest, first=True):
        if not rest:
            yield 1.0, []
        for k in range(1, len(rest) + 1):
            if (piece := vocabulary.ids.get(rest[:k])) is not None:
                p = math.exp((spelling._first if first else spelling._later)[piece, 0])
                yield from ((p * q, [piece, *more]) for q, more in cuts(rest[k:], False))

    ways = list(cuts("▁mar"))
    want = np.zeros(len(vocabulary.pieces) + 1)
    for p, pieces in ways:
        np.add.at(want, pieces, p / sum(q for q, _ in ways))
    assert np.allclose(spelling.uses([b"mar"]), want)


def test_packed_ids_equal_the_library_on_odd_signs(spark):
    """Made-up texts of letters, signs, apostrophes, marks and spaces in any order."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    r = random.Random(1)
    signs = [*"ab'.,sStT é×É—́ 1²İΣ\n\t$\x1c<>|", "</s>", "</S>", "<|endoftext|>"]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 14))) for _ in range(4000)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    ids = {}
    for row in rows:
        ids[row["doc_id"]] = ids.get(row["doc_id"], b"") + row["ids"]
    assert all(np.frombuffer(ids[k], "<u4").tolist() == [*library.encode(t, add_special_tokens=False).ids, packing.END_ID] for k, t in enumerate(texts))


def test_equal_words_have_equal_hashes():
    long = "x" * 3_000_000
    texts = ["Ab c ab", None, f"{long} AB {'c ' * 900_000}", f"ab\t{long}", "é É", ""]
    one, none, three, four, accents, empty = passages.hashed_texts(texts)
    assert one[0] == one[2] == three[1] == four[0] != one[1] == three[2] == three[-1]
    assert three[0] == four[1] and accents[0] != accents[1]
    assert [len(h) for h in (none, three, empty)] == [0, 900_002, 0]
    many = words(30_000, 3)
    assert len(set(passages.hashed_texts([" ".join(many)])[0].tolist())) == len(set(many))


def test_words_are_looked_up_together(model, monkeypatch):
    """Words go through the vocabulary in a few steps for all, not one by one."""
    with open(model, "rb") as f:
        segmenter, steps = encoding.Segmenter(f.read()), []
    go_on = PieceVocabulary.go_on
    monkeypatch.setattr(PieceVocabulary, "go_on", lambda *a: steps.append(1) or go_on(*a))
    words = sorted(f" {a}{b}é日" for a in "abcdefgh" for b in ("", "thing", "ß" * 30))
    together = segmenter.encode(words)
    assert 0 < len(steps) <= segmenter.vocabulary.longest
    assert together == [segmenter.encode([w])[0] for w in words]


def test_frequent_words_are_worked_out_once():
    seen = Counter()
    memory = workers.WordMemory(lambda words: seen.update(words) or words, limit=100)
    for k in range(50):
        memory.learn(["often", *(f"rare {k} {i}" for i in range(20))])
        assert memory["often"] == "often" and len(memory) <= 50
    assert seen["often"] == 1


def test_a_table_keeps_frequent_words_and_its_bound():
    seen = Counter()
    table = workers.WordTable(lambda words: seen.update(words) or words, limit=100)
    for k in range(50):
        asked = pa.array([b"often", *(b"rare %d %d" % (k, i) for i in range(20))], pa.binary())
        assert table.values_of(asked).equals(asked) and len(table) <= 100
    assert seen[b"often"] == 1


def test_repeated_words_are_looked_up_once():
    """Made-up texts with the same words in each: a tokenizer's table is asked for each word of a slice once."""
    texts = [b"one two, (two) \xc3\xa9t\xc3\xa9.", b"", b" two\n\none two"] * 1000
    asked = []

    class Table:
        def values_of(self, words):
            asked.extend(words.to_pylist())
            return words

    got = [bytes(x) for _, x in workers.looked_up(enumerate(texts), workers.Cutter("(),.", "\n"), Table())]
    assert got == texts
    assert len(asked) == len(set(asked)) and set(asked) >= {b"one", b" two", b",", " été".encode(), b"\n"}


def test_words_of_a_long_tail_are_encoded_once(model):
    """More distinct words than a dictionary of the same memory would hold."""
    with open(model, "rb") as f:
        segmenter, seen = encoding.Segmenter(f.read()), Counter()
    segmenter.table._compute = lambda words: seen.update(words) or words
    for at in [*range(0, 200_000, 50_000)] * 2:
        segmenter.table.values_of(pa.array([b"%d" % k for k in range(at, at + 50_000)], pa.binary()))
    assert len(seen) == 200_000 and set(seen.values()) == {1}
