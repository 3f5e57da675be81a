import random

import numpy as np

from tests.llm.rows import documents, empty_documents, odd_documents
from trigon.llm.language_id import LENGTH, ByteTagger, Stretches, identify_languages, train_tagger

SYLLABLES = {"aa": ["the", "ing", "er", "wh"], "bb": ["ö", "sch", "ung", "ein"], "cc": ["ción", "os", "rr", "el"]}


def made_up(lang, rnd):
    """A text of invented words in an invented language."""
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 3))) for _ in range(60))


def test_gradients_equal_differences():
    tagger = ByteTagger(["a", "b", "c"], units=4)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    cut, labels = Stretches(["ab", "hello, you 2", "x"], 5, 2), np.array([0, 1, 1, 1, 2])
    data, own = cut.side_by_side(np.arange(5))

    def loss():
        right = tagger.label(data)[1][labels, :, np.arange(5)]
        return -np.log(right.T[own]).mean()

    found = tagger.gradients(data, own, labels)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        below = loss()
        weight[at] += 1e-3
        assert abs((above - below) / 2e-3 - found[name][at]) < 1e-4


def test_every_byte_is_labelled_once_in_its_context():
    rnd = random.Random(3)
    texts = ["", "a", None, "É" * LENGTH, "".join(rnd.choice("ab 1,ß語") for _ in range(3000)), "x" * LENGTH]
    cut = Stretches(texts)
    data, own = cut.side_by_side(np.arange(len(cut.owner)))
    for i, text in enumerate(texts):
        coded = (text or "").lower().encode()
        mine = np.flatnonzero(cut.owner == i)
        assert data.T[mine][own.T[mine]].tobytes() == coded
        for k, column in zip(mine, data.T[mine]):
            before = coded[: cut.start[k] - cut.text_start[k]]
            assert column.tobytes().startswith((b" " * cut.context + before)[-cut.context :])
    sums = ByteTagger(["a", "b"]).text_sums(texts).sum(1)
    assert np.allclose(sums, [len((t or "").lower().encode()) for t in texts], rtol=1e-4)


def test_held_out_texts_are_recognised(spark):
    rnd = random.Random(6)
    training = None
    for lang in SYLLABLES:
        rows = documents(spark, [made_up(lang, rnd) for _ in range(15)], lang=lang)
        training = rows if training is None else training.union(rows)
    tagger = train_tagger(training, steps=60)
    for lang in SYLLABLES:
        found = identify_languages(documents(spark, [made_up(lang, rnd).upper() for _ in range(10)]), tagger).collect()
        assert [r.lang_pred for r in found] == [lang] * 10 and all(0 < r.score <= 1 for r in found)
    odd = identify_languages(odd_documents(spark), tagger).collect()
    assert len(odd) == 11 and sum(r.lang_pred == "und" and r.score == 0 for r in odd) == 4
    assert train_tagger(empty_documents(spark)) is None
    assert identify_languages(odd_documents(spark), None).filter("lang_pred = 'und'").count() == 11


def test_long_words_and_running_text_without_blanks(spark):
    rnd = random.Random(9)
    # The invented languages share all characters; only their order tells them apart.
    forms = {"aa": "日月山川", "bb": "川山月日"}

    def text(lang, blank):
        return blank.join(forms[lang] * rnd.randint(5, 9) for _ in range(12))

    training = documents(spark, [text("aa", "") for _ in range(15)], lang="aa").union(documents(spark, [text("bb", " ") for _ in range(15)], lang="bb"))
    tagger = train_tagger(training, steps=150)
    for lang in forms:
        found = identify_languages(documents(spark, [text(lang, "") for _ in range(5)] + [text(lang, "") * 200]), tagger)
        assert [r.lang_pred for r in found.collect()] == [lang] * 6
