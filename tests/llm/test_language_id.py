from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from balancete.llm.language_id import held_out, identify_languages, keep_identified, learn_languages
from balancete.llm.tables import read_table

# Common words of each language, from which the test makes up texts.
WORDS = {
    "en": "the of and with which there should would people through water house thinking nothing always".split(),
    "de": "der die und nicht werden zwischen schon immer wasser haus gedanken menschen durch welche sollte".split(),
    "ru": "и не что человек вода дом всегда между который думать ничего люди через должен".split(),
}


def text(lang, size, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=size))


@pytest.fixture(scope="module")
def model(documents):
    return learn_languages(documents([(i, text(lang, 40, i), "s", lang) for i, lang in enumerate(list(WORDS) * 30)]))


def test_mixed_text_gets_a_span_for_each_language(model):
    parts = [text("en", 30, 1), text("de", 20, 2), text("ru", 10, 3), text("en", 30, 4)]
    whole = " -- ".join(parts)
    [(lang, share, spans)] = model.predict([whole])
    assert lang == "en" and 0.5 < share < 0.8
    assert [s["lang"] for s in spans] == ["en", "de", "ru", "en"]
    for part, span in zip(parts, spans):
        start = whole.index(part)
        assert abs(span["start"] - start) < 20 and abs(span["end"] - start - len(part)) < 20


def test_texts_do_not_influence_each_other(model):
    texts = [text(lang, size, size) for lang in WORDS for size in (1, 3, 50, 400)] + ["", "123 !?", "İİ the and of"]
    together = model.predict(texts)
    assert together == [model.predict([one])[0] for one in texts]


def test_odd_rows(documents, model):
    rows = [(1, None), (2, ""), (3, "12 %"), (4, text("de", 30_000, 5)), (5, "水水水"), (5, "the and of")]
    found = identify_languages(documents(rows).withColumnRenamed("n_chars", "score"), model).collect()
    by_id = {r.row.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == 6 and by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4] == ("de", 1.0) and by_id[5][0] in WORDS


def test_texts_in_no_learned_language_are_dropped(documents, model):
    finnish = "hallitus hyväksyi uuden koululain ja kansalaiset pyysivät lisää tietoa asiasta " * 5
    rows = [(i, text(lang, 40, 100 + i)) for i, lang in enumerate(WORDS)] + [(3, text("en", 30, 7) + " " + text("ru", 20, 8))]
    rows += [(10, "政府批准了新的教育法 公民要求更多信息 " * 5), (11, "水水水"), (12, finnish), (13, "123 --"), (14, None)]
    kept = keep_identified(documents(rows), model)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_marks_belong_to_words_only_after_a_letter(documents, model):
    rows = [(1, "❤️ 100%"), (2, "☎️ 555-1234"), (3, "\u0301"), (4, "❤️ the and of"), (5, "\U00030001")]
    found = {r.row.doc_id: r.lang_pred for r in identify_languages(documents(rows), model).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] == "en" and found[5] != "und"
    plain, marked = (model.predict([text])[0][2] for text in ("e\u0301te\u0301 x", "\u0301 e\u0301te\u0301 x"))
    assert len(plain) == len(marked)


def test_nothing_to_learn_from(documents):
    empty = learn_languages(documents([]))
    assert [r.lang_pred for r in identify_languages(documents([(1, "some text")]), empty).collect()] == ["und"]


def test_held_out_accuracy(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = learn_languages(docs.filter(~held_out()))
    found = identify_languages(docs.filter(held_out()), model)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("double"))).first()[0] > 0.97
