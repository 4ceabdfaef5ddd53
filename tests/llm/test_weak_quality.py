import random

import numpy as np

from ratepress.llm import weak_quality as quality


def made_up(rng, poor):
    words = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(80)]
    if poor == 0:
        return " ".join(w.upper() + "!!" for w in words)
    if poor == 1:
        return " ".join([words[0]] * 75 + words[:5])
    if poor == 2:
        return " ".join(w + rng.choice(["$$$", "%%%"]) for w in words)
    return " ".join(words).capitalize() + "."


def test_good_and_poor_texts_are_told_apart(documents):
    rng = random.Random(3)
    kinds = [rng.choice([0, 1, 2, *[None] * 12]) for _ in range(1500)]
    docs = documents([made_up(rng, k) for k in kinds])
    got = {r["doc_id"]: r["kept"] for r in quality.score_documents(docs, quality.train(docs)).collect()}
    right = np.mean([got[i] == (k is None) for i, k in enumerate(kinds)])
    assert right > 0.98


def test_clean_texts_without_spaces_between_words_are_kept(documents):
    # Made-up texts: a third are random Chinese letters in sentences, some with a Latin acronym.
    rng = random.Random(8)
    sentence = lambda: "".join(chr(rng.randint(0x4E00, 0x5200)) for _ in range(rng.randint(12, 40))) + "。"
    chinese = lambda: "\n".join(sentence() + rng.choice(["", "GDP"]) for _ in range(rng.randint(1, 20)))
    kinds = [rng.choice([0, 1, 2, *["zh"] * 12, *[None] * 21]) for _ in range(1500)]
    docs = documents([chinese() if k == "zh" else made_up(rng, k) for k in kinds])
    got = {r["doc_id"]: r["kept"] for r in quality.score_documents(docs, quality.train(docs)).collect()}
    assert np.mean([got[i] for i, k in enumerate(kinds) if k == "zh"]) > 0.99
    assert np.mean([got[i] == (k in ("zh", None)) for i, k in enumerate(kinds)]) > 0.98


def test_no_poor_votes_for_clean_texts_in_other_scripts():
    for text in ("ภาษาไทยไม่มีช่องว่างระหว่างคำในประโยคเดียวกัน", "日本語の文章には単語の間に空白がありません。", "საქართველოს დედაქალაქი თბილისია",
                 "தமிழ்நாட்டின் தலைநகரம் சென்னையாகும்", "Сегодня в городе NATO " + "обсуждает новые важные вопросы мира и труда " * 2):
        assert "-" not in quality.vote(quality.statistics(text.encode()))
    assert quality.vote(quality.statistics("买$$$买%%%".encode() * 20))[0] == "-"


def test_accuracies_follow_agreement():
    # The third heuristic calls texts poor at random; the first two agree on a tenth of them.
    rng = random.Random(1)
    counts: dict = {}
    for _ in range(20_000):
        poor = rng.random() < 0.1
        votes = "".join("-" if rng.random() < p else "+" for p in ((0.8, 0.8, 0.02) if poor else (0.001, 0.001, 0.02)))
        counts[votes] = counts.get(votes, 0) + 1
    good, says_poor = quality.estimate_accuracies(counts)
    assert good["+++"] > 0.9 and good["--+"] < 0.1
    assert says_poor[0, 0] > 0.5 > says_poor[2, 0]


def test_odd_rows(documents):
    docs = documents([None, "", "  \n", "word", "ok " * 100_000, (3, "word")])
    weights = quality.train(docs)
    scores = [tuple(r) for r in quality.score_documents(docs, weights).collect()]
    assert len(scores) == 6 and all(0 <= s[1] <= 1 for s in scores) and all(s[2] for s in scores[:3])
    assert quality.keep_good(docs).columns == docs.columns
    empty = documents([])
    assert quality.score_documents(empty, quality.train(empty)).count() == 0
