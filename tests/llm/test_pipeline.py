"""Stages of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline as P
from estateflow.llm.language import Classifier, letters
from estateflow.session import new_run_dir

# Columns named like those that the operations add.
SCHEMA = "doc_id long, text string, lang string, n_chars long, score double, n_words string, passages string, secrets string, own string"
WORDS = {
    "en": "the house was sold for more than we had thought and they moved away in spring with all of their things".split(),
    "de": "das haus wurde im frühling verkauft und wir sind mit allen unseren sachen in eine andere stadt gezogen".split(),
}


def row(i, text, lang=None):
    return (i, text, lang, None if text is None else len(text), -5.0, "a", "b", "c", "d")


def prose(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture
def folder(spark):
    path = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, "what is the tallest tower that stands in the old harbour of the northern capital today"), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def run(stage, spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and found.schema["score"].dataType == docs.schema["score"].dataType
    assert stage(spark, docs.limit(0), folder).collect() == []
    return sorted(map(tuple, found.collect()), key=str)


def test_known_languages_stay(spark, folder):
    rng = random.Random(1)
    rows = [row(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 40)] + [row(99, prose(rng, "en"))]
    odd = [row(100, None), row(101, ""), row(102, "½ ² 17", "en")]
    assert run(P.keep_known_languages, spark, folder, [*rows, *odd]) == sorted(rows, key=str)
    unlabelled = [(*r[:2], None, *r[3:]) for r in rows]
    assert run(P.keep_known_languages, spark, folder, unlabelled) == sorted(unlabelled, key=str)


def test_numerals_are_no_letters():
    assert letters("½ Ⅷ ²") == b"" and Classifier({"en": b" the "}).classify("½")[0] == "und"


def test_one_row_of_each_group_stays(spark, folder):
    rng = random.Random(2)
    text = prose(rng, "en", 200)
    alone = [row(3, prose(rng, "de")), row(4, None), row(5, ""), row(None, text)]
    rows = [row(7, text), row(7, text), row(9, text + " end"), row(8, text), row(4, None), *alone]
    assert run(P.keep_one_of_each_group, spark, folder, rows) == sorted([row(7, text), *alone], key=str)


def test_documents_with_benchmark_passages_go(spark, folder):
    rng = random.Random(3)
    clean = [row(1, prose(rng, "en")), row(2, None), row(2, None), row(3, "")]
    leaked = row(4, "so What is the tallest tower that stands in the old harbour of the northern capital today, he asked")
    assert run(P.drop_benchmark_passages, spark, folder, [*clean, leaked]) == sorted(clean, key=str)


def test_secrets_are_replaced(spark, folder):
    # The credential is made up for this test.
    found = run(P.redact_secrets, spark, folder, [row(1, "my password: hunter2hunter2 ok"), row(2, None), row(3, "no more")])
    assert "hunter2" not in found[0][1] and found[0][3] == len(found[0][1]) and found[0][4:] == row(1, "")[4:]
    assert found[1][0] == 2 and not found[1][1] and found[2] == row(3, "no more")


def test_run_goes_on_after_the_last_complete_stage(spark, folder, monkeypatch):
    rng = random.Random(4)
    rows = [row(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    calls = []

    def fails_once(spark, docs, sf_dir):
        calls.append(docs.count())
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return P.redact_secrets(spark, docs, sf_dir)

    def never_again(spark, docs, sf_dir):
        assert not calls
        return P.keep_one_of_each_group(spark, docs, sf_dir)

    stages = dict(P.STAGES) | {"near_duplicates": never_again, "secrets": fails_once}
    monkeypatch.setattr(P, "STAGES", list(stages.items()))
    with pytest.raises(RuntimeError):
        P.run(spark, folder, f"{folder}/job")
    found = P.run(spark, folder, f"{folder}/job").collect()
    assert calls == [40, 40] and sorted(r.doc_id for r in found) == list(range(40)) and all(r.n_tokens == len(r.piece_ids) for r in found)
