"""The text classifiers on held-out documents and on odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamfold.llm import queries
from streamfold.llm.language import best_labels, identify, train_languages
from streamfold.llm.quality import quality_column, score_quality, train_quality
from streamfold.llm.samples import labelled_texts
from streamfold.llm.texts import blocks, find_words, word_hashes
from streamfold.llm.toxicity import WIDTHS, toxicity_column, train_toxicity, word_buckets

ODD_TEXTS = [None, "", " \n\t", "?!", "x", "word " * 30_000, "a\x00b", "\U0001F600", "é́"]
NO_ROWS = pd.DataFrame({"text": [], "label": []})


@pytest.fixture(scope="module")
def languages():
    """Made-up sentences in two languages and one in another script."""
    return pd.DataFrame([("the quick brown fox jumps over the lazy dog and the cat", "en"),
                         ("der schnelle braune fuchs springt über den faulen hund und die katze", "de"),
                         ("быстрая коричневая лиса прыгает через ленивую собаку", "ru")] * 5,
                        columns=["text", "label"])


def accuracy(rows, truth, column):
    joined = rows.where("held_out").join(truth, "doc_id").where(F.col(column).isNotNull())
    predicted = "lang_pred" if column == "lang" else "predicted"
    return joined.agg(F.avg((F.col(predicted) == F.col(column)).cast("double"))).first()[0]


def test_held_out_documents_are_classified(spark, sf_large):
    docs, labels = (spark.read.parquet(f"{sf_large}/{name}.parquet") for name in ("documents", "labels"))
    toxicity = queries.toxicity_scores(spark, sf_large)
    assert toxicity.count() == docs.count()
    assert accuracy(toxicity, labels, "toxic") > 0.95
    assert accuracy(queries.quality_scores(spark, sf_large), labels, "quality") > 0.98
    assert accuracy(queries.document_languages(spark, sf_large), docs.select("doc_id", "lang"), "lang") > 0.98


def test_odd_documents_get_a_result(spark, odd_dir):
    count = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for query in (queries.toxicity_scores, queries.quality_scores, queries.document_languages):
        rows = query(spark, odd_dir)
        assert rows.count() == count
        assert rows.where("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_odd_texts_score_alone_as_in_company(spark, languages):
    toxicity = train_toxicity(pd.DataFrame({"text": ["bad word here"] * 9 + ["good word"] * 9,
                                            "label": [1] * 9 + [0] * 9}), languages)
    weights = train_quality(pd.DataFrame({"text": ["fine text", "x## y##"] * 9, "label": [1, 0] * 9}))
    texts = [text or "" for text in ODD_TEXTS]
    for score in (toxicity.score, lambda t: score_quality(weights, t)):
        assert np.allclose(score(texts), np.concatenate([score([text]) for text in texts]), atol=1e-5)
    table = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    for column in (toxicity_column(toxicity), quality_column(weights)):
        assert table.select(column(F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == len(texts)
        assert table.limit(0).select(column(F.col("text")).alias("s")).count() == 0


def test_toxicity_equals_a_pass_over_single_words(languages):
    model = train_toxicity(pd.DataFrame({"text": ["bad word here now"] * 9 + ["good word"] * 9,
                                         "label": [1] * 9 + [0] * 9}), languages, epochs=2)
    texts = ["bad", "", "good bad word", "now here word bad unseen now", "!", "word"]

    def slow_logit(text):
        vectors = []
        for word in text.split():
            rows = model.rows[word_buckets(find_words([word]), len(model.rows))[:, 0]]
            vectors.append(model.embeddings[rows[0]] + model.embeddings[rows[1]])
        filters = len(model.filter_bias) // len(WIDTHS)
        pooled = np.maximum(model.filter_bias, 0)
        column = 0
        for k, width in enumerate(WIDTHS):
            kernel = model.kernel[:, column:column + width * filters].reshape(-1, width, filters)
            for start in range(len(vectors)):
                window = sum(vector @ kernel[:, place]
                             for place, vector in enumerate(vectors[start:start + width]))
                units = slice(k * filters, (k + 1) * filters)
                pooled[units] = np.maximum(pooled[units], window + model.filter_bias[units])
            column += width * filters
        return pooled @ model.output + model.output_bias

    expected = [slow_logit(text.replace("!", "")) for text in texts]
    assert np.allclose(model.logits(find_words(texts)), expected, atol=1e-5)


def test_every_letter_of_a_long_word_counts(languages):
    long = "字" * 100
    assert len({word_hashes(find_words([long + end]))[0] for end in "甲乙丙"}) == 3
    weights = train_quality(pd.DataFrame({"text": [long + "甲", long + "乙"] * 9, "label": [1, 0] * 9}))
    good, bad = score_quality(weights, [long + "甲", long + "乙"])
    assert good > 0.5 > bad


def test_signs_are_no_letters(languages):
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E0065\U000E006E\U000E0067\U000E007F"
    found = identify(train_languages(languages), ["❤️", "5️⃣ !", flag, "❤️ fox"]).to_pylist()
    assert [row["lang"] for row in found] == ["und", "und", "und", "en"]
    assert find_words(["𠀀𪚥"]).length.tolist() == [2]


def test_training_without_both_classes(languages):
    assert train_toxicity(NO_ROWS, languages).score(["x"])[0] < 0.5
    assert train_toxicity(pd.DataFrame({"text": ["a"], "label": [1]}), NO_ROWS).score(["x"])[0] > 0.5
    assert score_quality(train_quality(NO_ROWS), ["x", ""]).tolist() == [0.5, 0.5]
    assert identify(train_languages(NO_ROWS), ["word", ""]).to_pylist()[0]["lang"] == "und"


def test_spans_of_a_mixed_text(languages):
    text = ("the lazy dog jumps over the quick fox and the brown cat, "
            "der faule hund springt über den schnellen fuchs und die katze. быстрая лиса!")
    (found,) = identify(train_languages(languages), [text]).to_pylist()
    parts = [(s["lang"], text[s["start"]:s["start"] + s["length"]]) for s in found["spans"]]
    assert [lang for lang, _ in parts] == ["en", "de", "ru"]
    assert parts[2][1] == "быстрая лиса"
    assert found["lang"] == "de"
    empty = identify(train_languages(languages), ["", "12 ?!"]).to_pylist()
    assert empty == [{"lang": "und", "score": 0.0, "spans": []}] * 2


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    count = [0, 5, 1, 6, 0]
    first = np.concatenate([[0], np.cumsum(count)])
    scores = rng.normal(size=(sum(count), 3)).astype(np.float32)
    labels = best_labels(scores, first, 0.8)

    def total(start, path):
        return (sum(scores[start + k, label] for k, label in enumerate(path))
                - 0.8 * sum(a != b for a, b in itertools.pairwise(path)))

    for start, end in itertools.pairwise(first):
        best = max(total(start, path) for path in itertools.product(range(3), repeat=end - start))
        assert total(start, labels[start:end]) == pytest.approx(best, abs=1e-5)


def test_words_and_blocks():
    words = find_words(["Éa b2c", "", "B"])
    assert words.first.tolist() == [0, 3, 3, 4]
    hashes = word_hashes(words)
    assert hashes[1] == hashes[3] != hashes[2]
    assert word_hashes(words, 1)[0] != hashes[0]
    assert [len(b) for b in blocks(["ab", None, "c" * 9, "d"], 4)] == [2, 1, 1]


def test_sample_is_bounded_and_balanced(spark):
    docs = spark.range(300).selectExpr("id", "CAST(id AS STRING) AS text", "id % 3 = 0 AS good")
    sample = labelled_texts(docs.union(docs), docs, "id", "text", "good", 20)
    assert sample["label"].value_counts().to_dict() == {True: 20, False: 20}
    assert sample.equals(labelled_texts(docs.repartition(7), docs, "id", "text", "good", 20))


def test_toxic_phrase_of_neutral_words():
    # Made up for the test: both words stand in every text, and only their order tells the classes apart.
    rng = np.random.default_rng(3)
    texts = [" ".join([*(f"w{k}" for k in rng.integers(40, size=6)), *(("alpha", "beta")[::1 if n % 2 else -1])])
             for n in range(1600)]
    labels = np.arange(1600) % 2
    model = train_toxicity(pd.DataFrame({"text": texts[:1200], "label": labels[:1200]}), NO_ROWS)
    assert ((model.score(texts[1200:]) >= 0.5) == labels[1200:]).mean() > 0.95
