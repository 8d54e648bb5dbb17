"""Spelling variants against a plain comparison of all words, on made-up texts."""

import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from estateflow.llm.spelling import count_words, latin_words, near_words, spelling_groups

DOCS = "doc_id long, text string, word string, n string, form string"
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_counts(texts, one_in):
    found = Counter()
    for i, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            check = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if one_in and check % one_in == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            found[word] += 1
    return found


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_words_of_odd_texts_lose_letters_as_told():
    rng = random.Random(1)
    texts = [None, "", "é", "×÷ÿÀ", "a" * 70_000, "ÀÉ" * 50 + "Ax", "日本語Wort😀wört̀"]
    texts += ["".join(rng.choice("aBcéÀ .-ø日1\n") for _ in range(rng.randint(0, 300))) for _ in range(300)]
    for one_in in (0, 1, 3):
        found = latin_words(pa.array(texts), [f"{i}:" for i in range(len(texts))], one_in, 1).to_pylist()
        plain = plain_counts(enumerate(texts), one_in)
        plain.pop("", None)
        assert Counter(w.decode("latin-1") for w in found) == plain


def test_groups_match_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(300)] + ["aaaaaaa", "aaaaaaaa", "b" * 90, "b" * 91]
    rows = [(i, " ".join(rng.choice(words[: rng.choice([3, 40, 304])]) for _ in range(60)), "own", "own", "own") for i in range(200)]
    rows += [(None, "Wwwwwww wwwwwww", None, None, None), (7, None, None, None, None), (7, "b" * 90 + "-" + "b" * 91, "", "", "")] * 2
    n = {w: c for w, c in plain_counts([r[:2] for r in rows], 5).items() if len(w) >= 7 and c >= 2}
    found = spelling_groups(count_words(spark.createDataFrame(rows, DOCS), drop_one_in=5), times=3).collect()
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 3 * n[w]}
    assert len(found) == len(n) and len(form) > 50
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        f = form.get(r.word)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (f, root, n[r.word], len(near[r.word]), n.get(f))


def test_many_words_with_one_frame(spark):
    letters = [chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)]]
    words = [f"pre{a}{b}fix".encode("latin-1") for a in letters for b in letters[:40]]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word binary, n long")).collect()
    assert len(found) == len(words) and {r.n_near for r in found} == {len(letters) - 1 + 39}


def test_no_words(spark):
    for rows in ([], [(1, None, "", "", ""), (2, "short words only", "", "", "")]):
        assert spelling_groups(count_words(spark.createDataFrame(rows, DOCS))).collect() == []
