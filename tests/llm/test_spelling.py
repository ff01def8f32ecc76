import random
import re
from collections import Counter

from ratecast.llm import spelling

ALPHABET = "abcdefghijklmnopqrstuvwxyzàéüß"


def edits(word):
    """Every text one inserted, deleted or replaced character away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cut for c in ALPHABET}
    found |= {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in ALPHABET}
    return found - {word}


def plain_variants(counts):
    found = {}
    for word, n in counts.items():
        near = [(-counts[w], w) for w in edits(word) if w in counts]
        best = min(near, default=None)
        found[word] = (best[1], -best[0]) if near and -best[0] >= 2 * n else (None, None), len(near)
    rows = set()
    for word, ((form, form_n), n_near) in found.items():
        root = word
        while found[root][0][0]:
            root = found[root][0][0]
        rows.add((word, form, root, counts[word], n_near, form_n))
    return rows


def test_same_as_trying_every_edit(spark):
    pick = random.Random(3)
    counts = {}
    for _ in range(150):
        word = "".join(pick.choice(ALPHABET) for _ in range(pick.randint(5, 9)))
        for _ in range(pick.randint(1, 9)):
            counts[word] = pick.choice([3, 4, 4, 9, 20, 50, 120, 300])
            word = pick.choice([w for w in sorted(edits(word)) if len(w) >= 5])
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 48, "aaaaaaaaaa": 96}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = list(map(tuple, spelling.variants(table).collect()))
    assert len(found) == len(counts)
    assert set(found) == plain_variants(counts)


def test_words_of_texts(spark, documents):
    found = Counter(map(tuple, spelling.word_runs(documents).collect()))
    expected = Counter()
    for r in documents.collect():
        runs = re.findall(r"[A-Za-zÀ-ÿ]+", r["text"] or "")
        expected.update((r["doc_id"], "".join(c.lower() if c.isascii() else c for c in run)) for run in runs)
    assert found == expected
    row = spark.createDataFrame([(1, "ÀB ÀB àb×C 𝄞DE naïve")], "doc_id int, text string")
    assert [r["word"] for r in spelling.word_runs(row).collect()] == ["Àb", "Àb", "àb×c", "de", "naïve"]


def test_vocabulary_takes_long_and_frequent_words(spark, documents):
    words = Counter(r["word"] for r in spelling.word_runs(documents).collect())
    assert ({tuple(r) for r in spelling.vocabulary(spelling.word_runs(documents)).collect()}
            == {(w, n) for w, n in words.items() if len(w) >= 5 and n >= 3})


def test_no_words(spark, no_documents):
    assert spelling.variants(spelling.vocabulary(spelling.word_runs(no_documents))).collect() == []
