import numpy as np
import pytest

from dqkit.llm import attention, scoring
from dqkit.llm.subwords import tokenizer_spec


def test_rarer_words_count_with_their_frequency(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60).checkpoint()
    scores = []
    for frequent in (100_000, 20):
        monkeypatch.setattr(scoring, "FREQUENT", frequent)
        scores.append({r["doc_id"]: r["score"] for r in scoring.score_texts(docs, docs, tokenizer_spec()).collect()})
    assert scores[1] == pytest.approx(scores[0], rel=1e-6)


def test_more_training_texts_change_the_weights(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text")
    spec = tokenizer_spec()
    sample = scoring.sample_windows(docs.limit(40), spec)
    size = scoring.encoder(spec).tokenizer.get_vocab_size()
    classes = attention.group_subwords(sample, np.bincount(sample[sample >= 0], minlength=size))
    model = attention.train(sample, classes, np.ones((attention.CLASSES + 1, size)), epochs=1)
    texts = [scoring.subwords(spec, r["text"]) for r in docs.collect()]
    loss = lambda m: -m.score(texts).mean()
    some, more = (scoring.improved(model, part, spec, one_in=1) for part in (docs.limit(100), docs))
    assert any((some.weights[name] != more.weights[name]).any() for name in model.weights)
    assert loss(more) < loss(model)
    assert scoring.improved(model, docs.limit(0), spec) is model


def test_all_texts_give_the_classes_and_train_the_weights(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text").limit(150).checkpoint()
    spec = tokenizer_spec()
    size = scoring.encoder(spec).tokenizer.get_vocab_size()
    texts = [scoring.subwords(spec, r["text"]) for r in docs.collect()]
    rows = np.full((len(texts), max(map(len, texts))), -1)
    for row, ids in zip(rows, texts):
        row[: len(ids)] = ids
    classes = attention.group_subwords(rows, np.bincount(np.concatenate(texts), minlength=size))
    seen, train, improved = [], attention.train, scoring.improved
    monkeypatch.setattr(attention, "train", lambda sample, classes, counts: seen.append(classes) or train(sample, classes, counts, epochs=1))
    monkeypatch.setattr(scoring, "improved", lambda model, *rest: seen.extend([model, improved(model, *rest)]) or seen[-1])
    monkeypatch.setattr(scoring, "SAMPLE_TEXTS", 5)
    scoring.score_texts(docs.selectExpr("1 AS doc_id", "text").limit(1), docs, spec)
    assert (seen[0] == classes).all()
    whole = improved(seen[1], docs, spec, one_in=1)
    for name, value in whole.weights.items():
        assert seen[2].weights[name] == pytest.approx(value, abs=1e-5)


def test_texts_are_encoded_once_for_all_that_is_learned(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(30).checkpoint()
    seen, coded = [], scoring.coded
    monkeypatch.setattr(scoring, "coded", lambda *given: seen.append("coded") or coded(*given))
    monkeypatch.setattr(scoring, "improved", lambda model, texts, spec: seen.append((texts.columns, texts.storageLevel.useDisk)) or model)
    assert scoring.score_texts(docs, docs, tokenizer_spec()).count() == 30
    assert seen == ["coded", (["ids"], True)]


def test_nothing_to_learn_from(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(5).checkpoint()
    rows = scoring.score_texts(docs, docs.limit(0), tokenizer_spec()).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in rows] == [(0, 0)] * 5
    assert all(np.isfinite(r["score"]) for r in rows)
