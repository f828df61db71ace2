"""Frequent phrases and collocations, counted anew in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import jobs, phrases


def plain_counts(rows, least):
    """{language: (words, {phrase: places})}."""
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found[lang or "und"].update(" ".join(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return {lang: (totals[lang], {p: n for p, n in found[lang].items() if n >= least}) for lang in totals}


def plain_collocations(counts):
    rows = []
    for lang, (total, f) in counts.items():
        for phrase, a in f.items():
            w = phrase.split(" ")
            cuts = [(2000000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            inside = [p for p in f if f" {phrase} " in f" {p} " and p != phrase and 100 * f[p] >= 80 * a]
            if cuts and not inside:
                score, k = min(cuts)
                rows.append((lang, phrase, a, f[" ".join(w[:k])], f[" ".join(w[k:])], total, score))
    return rows


def made_up_rows(seed):
    """Texts made up of few words, so that phrases repeat, with odd characters between them."""
    rng = random.Random(seed)
    words = ["The", "the", "cat", "ÉA", "éa", "b\x00b", "x" * 30, "sat", "on", "日本", "b", "bb"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "!", "\r\n"]
    return [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 80))))
            for _ in range(120)] + [("en", None), ("fr", ""), ("en", " , "), ("fr", "cat" * 4000), ("en", "on the cat " * 3000)]


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_and_collocations(spark, bits):
    """With fingerprints of 9 bits nearly all phrases collide."""
    rows = made_up_rows(bits)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.frequent_phrases(table, least=5, bits=bits)
    want = plain_counts(rows, 5)
    assert Counter((r.lang, r.phrase, r.n) for r in found.collect() if r.words or r.n) == Counter(
        (lang, p, n) for lang, (total, f) in want.items() for p, n in [(None, total), *f.items()] if n)
    assert Counter(map(tuple, phrases.collocations(found).collect())) == Counter(plain_collocations(want))


def test_words_in_blocks_and_with_equal_hashes(monkeypatch):
    rows = [t.encode() for _, t in made_up_rows(3) if t]
    data, starts = np.frombuffer(b"".join(rows), "uint8"), np.cumsum([0, *map(len, rows)])[:-1]
    whole = phrases.Words(data, starts)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    cut = phrases.Words(data, starts)
    for name in ("starts", "ends", "hashes"):
        assert (getattr(whole, name) == getattr(cut, name)).all()
    assert (np.diff(whole.pieces) > 0).tolist() == (np.diff(cut.pieces) > 0).tolist()
    cut.hashes = cut.hashes & np.uint64(3)
    number, pointer = cut.distinct()
    texts = [cut.text(i, 1) for i in range(len(number))]
    assert len(set(zip(texts, number.tolist()))) == len(set(texts)) == len(pointer)
    assert [texts[i] for i in pointer[number]] == texts


def test_tables(spark, sf001, docs, no_docs, odd_docs):
    held = jobs.phrase_collocations(spark, sf001).collect()
    want = plain_collocations(plain_counts([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 30))
    best = defaultdict(list)
    for lang, phrase, a, l, r, n, score in sorted(want, key=lambda x: (x[0], -x[6], -x[2], x[1].encode())):
        if len(best[lang]) < 2000:
            best[lang].append((lang, len(best[lang]) + 1, phrase, a, l, r, n, score))
    assert sorted(map(tuple, held)) == [x for lang in sorted(best) for x in best[lang]]
    assert phrases.collocations(phrases.frequent_phrases(no_docs)).count() == 0
    assert phrases.frequent_phrases(odd_docs, least=2997).where("phrase = 'word word word word'").first().n == 2997
