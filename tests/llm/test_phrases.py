"""Phrase mining against a brute-force count. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from boletim.llm import phrases


def expected(rows, least, percent, top):
    """The same rules, phrase by phrase, in plain Python."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for m in range(1, 5):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in long.items():
            around = [b for q, b in long.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= percent * a for b in around):
                cuts = [(2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def texts():
    rng = random.Random(5)
    words = ["a", "The", "of", "é", "x y", "zz", "new", "york", "city", "-", "Q"]
    rows = []
    for i in range(400):
        line = "".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 60)))
        rows.append((line + " new york city" * rng.randint(0, 2), rng.choice(["en", "en", "pt", None, "und"]), i))
    return rows + [(None, "en", 1), ("", None, 2), ("to be " * 3000, "fr", 3), ("to be " * 3000, "fr", 3)]


def test_phrases_match_a_plain_count(spark, monkeypatch):
    documents = spark.createDataFrame(texts(), "text string, lang string, words int").repartition(3)
    rows = [(t, lang) for t, lang, _ in texts()]
    for stripe, top in ((1 << 20, 2000), (50, 7)):  # the second cuts the stripes of common words
        monkeypatch.setattr(phrases, "STRIPE_WORDS", stripe)
        found = phrases.mine_phrases(documents, least=12, percent=80, top=top).collect()
        assert sorted(map(tuple, found)) == expected(rows, 12, 80, top)


def test_no_texts_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.mine_phrases(empty).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
