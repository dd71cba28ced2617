import random
import zlib

import pytest

from clickstrata.llm import languages, quality, toxicity

# All texts here are invented for the tests; the marker words stand in for insults.
WORDS = {"en": "the of and house water green run".split(), "de": "der und das haus wasser schön läuft".split(),
         "fr": "le et des maison eau verte où".split(), "es": "el y los casa agua verde año".split()}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        lang = rng.choice(list(WORDS))
        words = sentence(rng, lang, rng.randint(5, 60)).split()
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["blorg", "snarfle"])
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words[:5] for _ in range(12)]
        docs.append((i, " ".join(words), lang, "s"))
        labels.append((i, good, toxic))
    docs += [(700, None, None, None), (701, "", "en", None), (702, "12 34 !?", "en", "x"), (703, "the " * 400_000, "en", "x"),
             (3, "the house", "en", "s"), (None, "el agua", "es", "s")]
    labels += [(700, None, 1), (701, 1, None), (702, 1, 0), (None, 1, 1), (9999, 0, 0)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string")
    docs = docs.selectExpr("*", "'x' AS label", "'x' AS score", "'x' AS features").repartition(3)
    return docs.cache(), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").cache()


def held_out(folds, fold):
    return {i for i in range(600) if zlib.crc32(str(i).encode()) % folds == fold}


def test_languages_on_held_out_rows(labelled):
    docs, _ = labelled
    got = languages.document_languages(docs, languages.fit_languages(docs)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    truth = {r.doc_id: r.lang for r in docs.collect()}
    judged = [r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in held_out(5, 0)]
    assert sum(judged) >= 0.95 * len(judged) > 50
    assert {r.lang_pred for r in got if r.doc_id in (700, 701, 702)} == {"und"}


def test_toxicity_on_held_out_rows(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    got = toxicity.toxicity_scores(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.toxicity <= 1 for r in got)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    judged = [(r.toxicity >= 0.7) == truth[r.doc_id] for r in got if r.doc_id in held_out(3, 1)]
    assert sum(judged) >= 0.95 * len(judged) > 50
    assert len(model.features) < 2000


def test_quality_on_held_out_rows(labelled):
    docs, labels = labelled
    got = quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()
    assert len(got) == docs.count() and all(0 <= r.quality <= 1 for r in got)
    truth = {r.doc_id: r.quality for r in labels.collect()}
    judged = [(r.quality >= 0.3) == truth[r.doc_id] for r in got if r.doc_id in held_out(5, 0)]
    assert sum(judged) >= 0.9 * len(judged) > 50


def test_nothing_to_learn_from(labelled):
    docs, labels = labelled
    empty, no_labels = docs.limit(0), labels.limit(0)
    assert toxicity.toxicity_scores(empty, toxicity.fit_toxicity(empty, no_labels)).count() == 0
    assert quality.quality_scores(empty, quality.fit_quality(empty, no_labels)).count() == 0
    assert languages.document_languages(empty, languages.fit_languages(empty)).count() == 0
    few = docs.limit(5)
    assert {r.lang_pred for r in languages.document_languages(few, languages.fit_languages(empty)).collect()} == {"und"}
    assert max(r.toxicity for r in toxicity.toxicity_scores(few, toxicity.fit_toxicity(few, no_labels)).collect()) < 0.01
    assert max(r.quality for r in quality.quality_scores(few, quality.fit_quality(few, no_labels)).collect()) < 0.01
