"""Phrase mining against plain counting."""

import re
from collections import Counter

import pytest

from strata.llm import phrases

# Made-up texts: breaks, tabs, capital letters with accents, rare words and repeated rows.
TEXTS = [("en", "the old mill. The old mill stood by the river, the old mill by the lake\tby the sea"),
         ("en", "by the river: by the lake; new york city new york city! new york is not new jersey"),
         ("en", None), ("en", ""), (None, "É é É é solo\nsolo  É é"), ("de", "a,b a b"), ("de", " . ")]


def _counted(rows):
    found = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und", ""] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    found[lang or "und", " ".join(words[at:at + size])] += 1
    return found


def _mined(rows, least, top):
    f = _counted(rows)
    candidates = {key: n for key, n in f.items() if " " in key[1] and n >= least}
    best = {}
    for (lang, phrase), a in candidates.items():
        words = phrase.split(" ")
        if any(100 * n >= 50 * a and len(other.split(" ")) > len(words) and f" {phrase} " in f" {other} "
               for (of, other), n in candidates.items() if of == lang):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, rest = f[lang, " ".join(words[:k])], f[lang, " ".join(words[k:])]
            cuts.append((10**6 * a * a // (left * rest), k, left, rest))
        score, _, left, rest = min(cuts)
        best.setdefault(lang, []).append((-score, -a, phrase.encode(), left, rest))
    return {(lang, rank, p.decode(), -a, left, rest, f[lang, ""], -score)
            for lang, found in best.items() for rank, (score, a, p, left, rest) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("least, top", [(2, 100), (1, 7)])
def test_phrases_equal_plain_counting(spark, monkeypatch, least, top):
    for name, small in {"SLICE_WORDS": 5, "BURST_ENTRIES": 3, "TASK_ENTRIES": 20, "PART_WORDS": 20, "RUN_PHRASES": 4}.items():
        monkeypatch.setattr(phrases, name, small)
    rows = TEXTS * 3
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    got = [tuple(r) for r in phrases.collocations(docs, min_count=least, top=top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _mined(rows, least, top)


def test_long_text_is_counted_across_slices():
    text = "ab cd " * 400_000  # made up; longer than two slices
    trie = phrases.PhraseTrie()
    for tokens in phrases._tokens(text):
        trie.add(tokens)
    trie.finish()
    found = {p: n for _, run in trie.spill(3) for p, n in zip(*(c.to_pylist() for c in run.columns))}
    assert found == {b"": 800_000, b"ab": 400_000, b"cd": 400_000, b"ab cd": 400_000, b"cd ab": 399_999,
                     b"ab cd ab": 399_999, b"cd ab cd": 399_999}


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
