"""Corpus operations against plain, slow versions of themselves, on small made-up rows."""

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from estateflow.llm import archives, decontamination, embeddings, jaccard, language, main_text, paragraphs, pieces, secrets, token_files
from estateflow.llm.components import connected_components
from estateflow.llm.texts import slices
from estateflow.session import new_run_dir, work_root

DOCS = "doc_id long, text string, secrets string, passages int, part string"
ODD = [None, "", "   ", "\n", "A.", "word " * 3000, "ein Satz über Äpfel,", "\x00 odd \x85 é́ 日本語😀", "same text here", "same text here"]
WORDS = [f"w{i}" for i in range(3000)]


def rows(texts):
    """Documents with columns named like those that operations add or use inside."""
    return [(i, t, "own", 7, "x") for i, t in enumerate(texts)]


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(500 + i, 501 + i) for i in range(40)] + [(3, 3), (None, 4)]
    of = {x: x for link in links for x in link if x is not None}
    for _ in range(400):
        for a, b in links:
            if a is not None and b is not None:
                of[a] = of[b] = min(of[a], of[b])
    linked = {x for a, b in links for x in (a, b) if a is not None and a != b}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: of[x] for x in linked} and len(found) == len(linked)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    rng = random.Random(1)
    texts = ODD + [" " * 9000 + "x"] + ["".join(rng.choice("aabthein  \n▁éñ日😀.,=<>0x") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    found = pieces.encode_decode(spark.createDataFrame(rows(texts), DOCS), model("piece_bpe_32k.model")).collect()
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.piece_ids == ids and r.decoded_text == library.decode(ids)


def test_token_files_give_back_the_library_s_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(model("word_bpe_49k.json"))
    rng = random.Random(4)
    bits = ["don't", "'s", "''s", "a", "B", "é", "1", "23", " ", "\n", "<|endoftext|>", "|", ">", "́", "ΑΣ ", "-", "&&", "the cat "]
    texts = ODD + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    shards = token_files.write_token_files(spark.createDataFrame(rows(texts), DOCS), new_run_dir(spark, "token-test"), model("word_bpe_49k.json"), end_id=1)
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(found, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_part_of_a_document_is_read_without_the_rest(tmp_path):
    rng = np.random.default_rng(3)
    docs = [np.tile(rng.integers(0, 50, 7), 200) for _ in range(9)]
    with open(tmp_path / "shard", "wb") as out:
        token_files.save_shard(out, list(range(9)), np.concatenate([np.append(d + 1, 0) for d in docs]), end_id=1)
    with open(tmp_path / "shard", "rb") as source:
        shard = token_files.Shard(source)
    assert len(shard.rules) and len(shard.symbols) < 9 * 700
    for k, d in enumerate(docs):
        assert shard.read(k).tolist() == [*d.tolist(), 1]
        assert shard.read(k, 13, 800).tolist() == d[13:800].tolist()


def test_long_repeats_are_compressed_until_no_pair_is_frequent():
    passage = np.random.default_rng(4).integers(1, 500, 300)
    symbols, rules, first = token_files.compress(np.append(np.tile(passage, 1000), 0))
    pairs = np.unique(np.column_stack([symbols[:-1], symbols[1:]]), axis=0, return_counts=True)[1]
    assert pairs.max() < token_files.LEAST_COUNT
    whole = {}
    for k, (a, b) in enumerate(rules.tolist()):
        whole[first + k] = whole.get(a, [a]) + whole.get(b, [b])
    assert [x for s in symbols.tolist() for x in whole.get(s, [s])] == [*passage.tolist() * 1000, 0]


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(2)
    items = [(1, " ".join(rng.choices(WORDS, k=40))), (2, "Short Item-of five words"), (3, None), (4, "..."), (5, "a a a a a a a a a a a a")]
    texts = ODD + [" ".join(rng.choices(WORDS, k=20)) + " " + items[0][1][rng.randint(0, 60) :] for _ in range(30)] + ["so SHORT item of, five words!", "a " * 15]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, text in items:
        w = find(lower(text or ""))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    for block_bytes in (1 << 20, 150):
        found = decontamination.find_benchmark_passages(
            spark.createDataFrame(rows(texts), DOCS), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes
        )
        for r in found.select("*", decontamination.words_in_passages().alias("n_hit")).collect():
            w = find(lower(texts[r.doc_id] or ""))
            hits = [(k, n) for n in (5, 10) for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows]
            assert r.n_words == len(w) and r.n_hit == len({x for k, n in hits for x in range(k, k + n)})
            assert {p.item_id for p in r.passages} == {i for k, n in hits for i in windows[tuple(w[k : k + n])]}


def test_secrets_match_regular_expressions(spark):
    # The credentials are made up for this test.
    base = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
        (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    rng = random.Random(2)
    bits = ["token", "TOKEN", "api_key", "passwd", "=", ":", " ", "'", "abc", "abcdef12", "AKIA", "ABCDEFGH12", "0123456789abcdef", "é", "\n", "===="]
    texts = ODD + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 14))) for _ in range(5000)]
    for r in secrets.find_secrets(spark.createDataFrame(rows(texts), DOCS), redact=True).collect():
        want = sorted((m.start(), k, m.end()) for k, (p, keep) in enumerate(base) for m in p.finditer(texts[r.doc_id] or "") if keep(m))
        assert [tuple(s) for s in r.secrets] == [(secrets.RULES[k].kind, a, b) for a, k, b in want]
        assert (r.text == texts[r.doc_id]) == (not want)


def test_redaction_leaves_nothing_of_a_private_key(spark):
    # The keys are random characters, made up for this test.
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts, want = [], []
    for kind in ("", "RSA ", "OPENSSH "):
        begin, end = (f"-----{x} {kind}PRIVATE KEY-----" for x in ("BEGIN", "END"))
        lines = ["".join(rng.choices(letters, k=64)) for _ in range(12)] + ["".join(rng.choices(letters, k=21)) + "Q=="]
        for gap in ("\n", "\r\n", "\\n", "\n    ", " ", '\\n" +\n  "', "<br>\n"):
            body = gap.join([begin, *lines])
            for key in (body + gap + end, body):
                texts.append(f"Vor dem Schlüssel: {key}\n\nThe text goes on, é.")
                want.append("Vor dem Schlüssel: [private_key]\n\nThe text goes on, é.")
        texts.append(f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{lines[0]}\n{lines[1][:30]}")
        want.append("[private_key]")
        texts.append(f"{begin}\n{lines[0]}\nab\n{begin}\n{lines[1]}\n{end} and {begin} alone.")
        want.append("[private_key]\n[private_key] and [private_key] alone.")
    found = secrets.find_secrets(spark.createDataFrame(rows(texts), DOCS), redact=True).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)] == want
    for r in found:
        assert all(texts[r.doc_id][s.start :].startswith("-----BEGIN") for s in r.secrets if s.kind == "private_key")


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a b", "<p>é</p>"), (2, None, None), (3, "u", ""), (5, "u", "<p>é</p>"), (4, "u", "<p>é</p>"), (None, "u", "x"), (6, "u", "long " * 90_000)]
    pages += [(10 + i, "u", f"<html><p>page {i} of many</p></html>") for i in range(200)]
    folder = archives.archive_folder(spark, work_root(spark))
    found = archives.read_archives(archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)).collect()
    first = {"<p>é</p>": 1, "": 2}
    assert len(found) == len(pages)
    by_id = {r.page_id: r for r in found}
    for page, _, html in pages:
        r, html = by_id[page], html or ""
        refers_to = first.get(html) if first.get(html) != page else None
        assert (r.record_type, r.refers_to, r.payload_bytes) == ("revisit" if refers_to else "response", refers_to, len(html.encode()))
        assert r.payload == (None if refers_to else html)


def plain_components(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    of = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return [(len(s), c) for s, c in zip(sets, of)]


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_jaccard_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("estateflow.llm.similar_sets.BLOCK_SHINGLES", block)
    rng = random.Random(3)
    base, texts = rng.choices(WORDS, k=80), list(ODD)
    for _ in range(150):
        text = list(base)
        for _ in range(rng.randint(0, 8)):
            text[rng.randrange(80)] = rng.choice(WORDS)
        texts.append(" ".join(text[: rng.randint(60, 80)]))
    found = jaccard.jaccard_components(spark.createDataFrame(rows(texts), DOCS), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(plain_components(texts, 3, 90)))


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("estateflow.llm.embeddings.BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    vectors = [(centre + rng.standard_normal(16) * 0.2).tolist() for _ in range(250)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    found = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = [np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None for v in vectors]
    links = [[j for j, b in enumerate(unit) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9] for i, a in enumerate(unit)]
    got = {r.vec_id: r for r in found}
    assert len(found) == len(vectors)
    assert sum(r.n_links for r in found) >= 0.98 * sum(map(len, links))
    assert all(got[i].n_links <= len(x) for i, x in enumerate(links))
    assert all((r.component_id == r.vec_id) == r.kept for r in found)
    assert {got[i].component_id for i in range(254, 258)} == {254, 255, 256, 257} - {0} or all(got[i].n_links == 0 for i in range(253, 258))


def test_search_of_many_texts_holds_few_of_them_at_once():
    items = decontamination.BenchmarkSuffixes(pa.array([1]), pa.array(["a b c d e f g h i j k"]), 10)
    batch = pa.RecordBatch.from_pydict({"text": ["the house was sold for more than we had thought " * 40] * 8000})
    tracemalloc.start()
    for part in slices([batch], "text"):
        decontamination.match_shard(part.column("text"), items)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80e6


def test_passages_inside_other_texts_are_found(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(n))

    passage = prose(8)
    texts = ODD + [prose(12) for _ in range(20)] + [prose(rng.randint(1, 6)) + " " + passage + " " + prose(5) for _ in range(12)]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows(texts), DOCS)).collect()
    assert {r.doc_id for r in found} == set(range(30, 42))
    for r in found:
        assert len(texts[r.doc_id][r.start : r.end].split()) == r.n_words
    assert {r.doc_id for r in found if r.kept} == {30}


def test_passages_without_plain_sentence_ends_are_found(spark):
    rng = random.Random(12)

    def running(n):
        return " ".join(rng.choices(WORDS, k=n))

    def sentences(n, end):
        return " ".join(running(15) + end for _ in range(n))

    # Each passage stands in two texts that are different otherwise.
    texts = [running(30)]
    for passage in [running(300) for _ in range(10)] + [running(80) for _ in range(10)]:
        texts += [f"{running(rng.randint(20, 400))} {passage} {running(200)}" for _ in range(2)]
    for end in ("।", '."', "?”", ".)", "。", "!»", "؟"):
        passage = sentences(3, end)
        texts += [f"{sentences(rng.randint(1, 5), end)} {passage} {sentences(4, end)}" for _ in range(2)]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows(texts), DOCS)).collect()
    assert {r.doc_id for r in found} == set(range(1, len(texts)))
    for r in found:
        assert len(texts[r.doc_id][r.start : r.end].split()) == r.n_words
    # Of long passages, only the words at their edges are missed.
    for i in range(1, 21):
        assert sum(r.n_words for r in found if r.doc_id == i) > 250


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    parts = {"aa": ["ing", "the", "ou", "sh"], "bb": ["ung", "sch", "ei", "zu"], "cc": ["eau", "qu", "é", "ment"]}

    def text(k):
        return " ".join("".join(rng.choices(parts[k], k=rng.randint(1, 4))) for _ in range(60))

    train = [(text(k), k) for k in parts for _ in range(60)] + [(None, "aa"), ("x", None)]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(train, "text string, lang string"))
    known = [(i, text(k), k) for i, k in enumerate(k for k in parts for _ in range(40))]
    found = language.identify_language(spark.createDataFrame([*known, (900, None, None), (901, "12 34!", None)], "doc_id long, text string, score string"), dictionaries)
    got = {r.doc_id: r for r in found.collect()}
    assert sum(got[i].lang_pred == k for i, _, k in known) >= 118
    assert all(got[i].lang_pred == "und" and not got[i].accepted for i in (900, 901))


def test_copies_of_a_training_text_are_received_once(spark, monkeypatch):
    received, letters = [], language.letters
    monkeypatch.setattr(language, "letters", lambda text: received.append(text) or letters(text))
    train = spark.range(20_000).selectExpr("concat('text ', repeat('abc ', id % 200)) as text", "'aa' as lang")
    assert language.learn_dictionaries(train, rows=2_000)["aa"]
    assert 0 < len(received) == len(set(received))


def test_article_is_taken_without_its_surroundings():
    page = (
        "<html><head><title>x</title></head><body><nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> --><div class='ad'>Buy this, now.</div>"
        "<article><h1>A title</h1><p>First <b>para</b>graph,\n with words &amp; marks, and more.<p>Short.</p></article>"
        "<div id=comments><p>I like this very much, thank you, and so on and on.</p></div><script>var t='</p>';</script><footer>&copy;</footer>"
    )
    assert main_text.main_text(page) == "A title First paragraph, with words & marks, and more. Short."
    assert [main_text.main_text(x) for x in ("", "<p></p>", "a < b", "<nav>x</nav>")] == ["", "", "a < b", ""]


def test_article_inside_an_element_with_a_listed_name_is_kept():
    story = "<h1>A title</h1><p>A long first paragraph, with words and marks.</p><p>A second one, as long as the first, and more.</p>"
    text = "A title A long first paragraph, with words and marks. A second one, as long as the first, and more."
    menu, teaser = "<nav><a>Home</a></nav>", "<div class='related'><article><p>Read this, too.</p></article></div>"
    comments = f"<div id='comments'>{'<article><p>I like this very much, thank you, and so on.</p></article>' * 9}</div>"
    for start in ("<div class='has-sidebar'>", "<div class='x no-sidebar'>", "<body id='nav-open'><section class=nav-open>", "<form action='/'>"):
        for inner in ("<main>{}</main>", "<article>{}</article>", "<div>{}</div>"):
            assert main_text.main_text(start + menu + inner.format(story)) == text
        assert main_text.main_text(f"{start}{menu}<article>{story}</article>{teaser}{comments}") == text
    assert main_text.main_text(f"<article>{story}</article><div id='comments'>{'<p>I like this very much, thank you.</p>' * 20}</div>") == text


def test_title_and_short_blocks_of_an_article_are_kept():
    long = "<p>A long paragraph, with words and marks, which goes on and on, and on, until it ends.</p>" * 6
    text = " ".join(["Title", *["A long paragraph, with words and marks, which goes on and on, and on, until it ends."] * 6, "Ann"])
    for tag in ("article", "main"):
        page = f"<div><a>Home</a></div><{tag}><h1>Title</h1><div>{long}</div><div><span>Ann</span></div></{tag}><div>Imprint</div>"
        assert main_text.main_text(page) == text
    assert main_text.main_text(f"<main><div>More</div><article><h1>Title</h1><div>{long}</div><div>Ann</div></article></main>") == text


def test_text_behind_a_self_closed_drawing_is_kept():
    for drawing in ("<svg/>", "<svg class='x' viewBox=\"0 0 1 1\" />", "<svg><path d='M0'/><text>no</text></svg>", "<svg a='/'><text>no</text></svg>"):
        assert main_text.main_text(f"<article><p>One, two.</p>{drawing}<p>Three, four.</p></article>") == "One, two. Three, four."


def test_word_encoder_equals_the_library_on_odd_characters():
    with pytest.raises(ValueError):
        token_files.WordEncoder(model("byte_bpe_50k.json"))
    encoder = token_files.WordEncoder(model("word_bpe_49k.json"))
    rng = random.Random(8)
    parts = ["H\u0331", "h\u0331", "T\u0308", "E\u0301", "\u0301", "\u00a0", "\x85", "Σ", "ΑΣ", "\u212a", "İ", "ß", "日本", "😀", " ", "  ", "\n", "\t", "\x1c", "\x00"]
    parts += ["It's", "'S", "'", "LL", "don'T", "7", "42", ".", "...", "-", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "Word", "word", "A", "é", "É"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    values, at = encoder.encode(pa.array([*texts, None]))
    for k, text in enumerate(texts):
        assert values[at[k] : at[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert at[-1] == at[-2] == len(values)


def test_path_scores_find_the_article_without_names(monkeypatch):
    story = "".join(f"<p>Sentence {i} of a story, which has commas, and goes on for a while.</p>" for i in range(9))
    menu = "<div><ul>" + "<li><a>Some entry</a></li>" * 12 + "</ul></div>"
    page = f"{menu}<div>Buy this now. Really.</div><div><h2>Title</h2>{story}</div><div>An imprint</div>"
    text = " ".join(["Title", *[f"Sentence {i} of a story, which has commas, and goes on for a while." for i in range(9)]])
    assert main_text.main_text(page) == text
    monkeypatch.setattr(main_text, "path_scores", lambda found: np.ones(len(found)))
    assert main_text.main_text(page) != text


def test_names_are_not_needed_around_an_article(spark, data_root):
    pages = [r.html or "" for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()]
    bare = [re.sub(r"""\s(?:class|id|role)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", "", p) for p in pages]
    equal = sum(main_text.main_text(p) == main_text.main_text(b) for p, b in zip(pages, bare))
    assert equal >= 0.98 * len(pages)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        jaccard.jaccard_components(docs),
        paragraphs.repeated_passages(docs),
        secrets.find_secrets(docs),
        decontamination.find_benchmark_passages(docs, items),
        pieces.encode_decode(docs, model("piece_bpe_32k.model")),
        language.identify_language(docs, language.learn_dictionaries(docs, language="part")),
        embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")),
    ]
    folder = new_run_dir(spark, "empty-test")
    results.append(token_files.read_token_files(token_files.write_token_files(docs, folder, model("word_bpe_49k.json"), end_id=1)))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results.append(archives.read_archives(archives.write_archives(pages, archives.archive_folder(spark, work_root(spark)))))
    assert [r.count() for r in results] == [0] * len(results)
