import random

from pyspark.sql import functions as F

from zonedispatch.llm.language_id import identify, in_known_languages, train

WORDS = {
    "en": "the house is near water and they think that light from this window makes every morning warm".split(),
    "de": "das haus steht nahe wasser und sie denken dass licht durch dieses fenster jeden morgen erwärmt".split(),
    "fi": "talo on lähellä vettä ja he ajattelevat että valo tästä ikkunasta lämmittää jokaisen aamun".split(),
}


def rows(n, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 60))), lang, "a") for i in range(n) for lang in [rng.choice(list(WORDS))]]


def test_held_out_accuracy_and_rejection(documents):
    model = train(documents(rows(400, 1)))
    new = rows(300, 2) + [(900, None, "en", "a"), (901, "", "en", "a"), (902, "12 34 !!", "en", "a"), (903, "the house is near " * 40_000, "en", "a")]
    df = documents(new).withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in identify(df, model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, _ in new[:300]]
    assert sum(right) >= 297 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].accepted for i in range(300)) >= 290
    assert [(got[i].lang_pred, got[i].score, got[i].accepted) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert got[903].lang_pred == "en"


def test_foreign_script_is_rejected(documents):
    table = documents(rows(400, 3) + [(1000, "Это совсем другой язык, и модель его не знает", None, "a")])
    kept = {r.doc_id for r in in_known_languages(table).collect()}
    assert 1000 not in kept and len(kept) >= 395


def test_without_labels_nothing_is_known(documents):
    table = documents([(1, "some text", None, "a")])
    assert identify(table, train(table)).first().lang_pred == "und"
    assert in_known_languages(documents([])).collect() == []
