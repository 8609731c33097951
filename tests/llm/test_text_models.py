"""Language model and toxicity scores. The rude words are made up for the tests."""

import math
import random
import zlib
from collections import Counter

from orbitload.llm import ngram_lm, toxicity

from .rows import documents, odd_documents, prose

LEARN = "crc32(CAST(doc_id AS STRING)) % 7 != 2"


def held_out(doc_id, parts=7, rest=2):
    return zlib.crc32(str(doc_id).encode()) % parts == rest


def test_language_model(spark):
    texts = [prose(i, 60).replace("river", "river bank of").replace(",", "") + (" unique" + str(i)) for i in range(150)] + [None, "", "A a"]
    rows = {r.doc_id: r for r in ngram_lm.score_documents(documents(spark, texts), LEARN).collect()}
    words = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if not held_out(i) for w in ws)
    total, distinct = counts.total(), len(counts)
    for i, ws in enumerate(words):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), rel_tol=1e-9)
    unseen = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    texts = [prose(i, 30) for i in range(40)]
    vocabulary = sorted({w for t in texts for w in t.split()})
    # Scores of one-word texts, less those of the end token alone after each word, need no model internals.
    probe = documents(spark, [*texts, *vocabulary, "never-seen"])
    scores = {r.doc_id: r.score for r in ngram_lm.score_documents(probe, "doc_id < 40").collect()}
    assert all(s < 0 for s in scores.values())
    assert sum(10 ** scores[40 + i] for i in range(len(vocabulary) + 1)) <= 1 + 1e-6


def test_all_word_pairs_are_learned(spark):
    # Every word is rare, and each has its own successor.
    pairs = [f"left{i} right{i}" for i in range(1500)]
    texts = [" ".join(random.Random(seed).sample(pairs, 1500)) for seed in range(4)]
    swapped = " ".join(f"left{i} right{(i + 1) % 1500}" for i in range(1500))
    rows = ngram_lm.score_documents(documents(spark, [*texts, " ".join(pairs), swapped]), "doc_id < 4").orderBy("doc_id").collect()
    assert math.isclose(rows[4].base_score, rows[5].base_score)
    assert rows[4].score > rows[5].score + 1500

    read = [t.split() + ["\n"] for t in texts]
    words = Counter(w for ws in read for w in ws)
    seen = Counter(p for ws in read for p in zip([ws[-1], *ws], ws))
    for row, text in zip(rows[3:], [texts[3], " ".join(pairs), swapped], strict=True):
        ws = text.split() + ["\n"]
        alone = lambda w: (words[w] + 1) / (words.total() + len(words) + 1)
        chance = lambda a, b: (seen[a, b] + ngram_lm.PRIOR * alone(b)) / (words[a] + ngram_lm.PRIOR)
        assert math.isclose(row.score, sum(math.log10(chance(a, b)) for a, b in zip([ws[-1], *ws], ws)), rel_tol=1e-9)


def test_language_model_on_odd_rows(spark):
    docs = odd_documents(spark)
    assert ngram_lm.score_documents(docs, LEARN).count() == docs.count()
    assert ngram_lm.score_documents(docs, "false").agg({"score": "max"}).first()[0] == 0
    assert ngram_lm.score_documents(docs.limit(0), LEARN).count() == 0


def test_toxicity(spark):
    draw = random.Random(5)
    rude = [i % 4 == 0 for i in range(400)]
    texts = []
    for i, bad in enumerate(rude):
        words = prose(i, 80).split()
        for _ in range(3 * bad):
            words.insert(draw.randrange(len(words)), "you " + draw.choice(["blorfing", "snarkoid", "grumptious"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(rude)], "doc_id long, quality int, toxic int")
    rows = toxicity.score_documents(documents(spark, [*texts, None, ""]), labels, "crc32(CAST(doc_id AS STRING)) % 3 != 1").collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == rude[r.doc_id] for r in tested) >= 0.97 * len(tested)


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = odd_documents(spark)
    assert {r.score for r in toxicity.score_documents(docs, labels, "true").collect()} == {0.0}


def test_toxicity_learned_from_two_documents(spark):
    docs = documents(spark, [prose(1, 50), "you rude " * 20 + prose(2, 50), "", None])
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels, "true").collect()}
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores.values()) and scores[1] >= scores[0]
