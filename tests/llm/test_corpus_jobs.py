"""Each corpus job against a plain-Python version of its result, over small and dirty tables."""

import hashlib
import os

import pytest

from dqkit.llm import jobs
from tests.llm import brute


@pytest.fixture
def documents(spark, tables):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_contamination(spark, tables, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    expected = sorted((i, *row) for (i, _), row in zip(documents, brute.contamination(documents, items)))
    assert sorted(tuple(r)[:6] for r in jobs.benchmark_contamination(spark, tables).collect()) == expected
    assert any(row[5] for row in expected)


def test_near_duplicate_groups(spark, tables, documents):
    prints = [brute.fingerprint(text) for _, text in documents]
    groups = brute.components([i for i, _ in documents], prints)
    expected = sorted((i, f"{p:016x}", g) for (i, _), p, g in zip(documents, prints, groups))
    assert sorted(tuple(r) for r in jobs.near_duplicate_groups(spark, tables).collect()) == expected
    assert len(set(groups)) < len(documents)


def test_packed_pieces(spark, tables, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in jobs.packed_pieces(spark, tables).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in documents:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), brute.checksum(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 4096 or number == max(sequences)


def test_document_shards(spark, tables, documents):
    rows = jobs.document_shards(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in documents)
    assert {r["shard"] for r in rows} <= set(jobs.SHARDS)


def test_personal_data_spans(spark, tables, documents):
    found = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, tables).collect()}
    for i, text in documents:
        spans = brute.personal_data(text)
        row, listed = found[i], [":".join(map(str, s)) for s in spans]
        assert row["base_sha256"] == sha(",".join(listed))
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert set(listed) <= set(row["spans"].split(",")) | {""}


def test_document_licenses(spark, tables, documents):
    found = {r["doc_id"]: r for r in jobs.document_licenses(spark, tables).collect()}
    for i, text in documents:
        count, places = brute.phrases(text)
        row, labels = found[i], sorted({label for _, label in places})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (count, len(places), ",".join(labels))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(labels) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])


def test_nearest_vectors(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in jobs.nearest_vectors(spark, tables).collect()}
    assert found == brute.top_k(rows)


def test_document_languages_on_held_out_rows(spark, tables):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, tables).collect() if r["held_out"] and truth[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_document_quality_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in jobs.document_quality(spark, tables).collect() if r["held_out"] and r["doc_id"] in truth]
    for label in (0, 1):
        some = [r for r in rows if truth[r["doc_id"]] == label]
        assert sum(r["predicted"] == label for r in some) >= 0.8 * len(some)


def test_document_likelihoods(spark, tables, documents):
    expected = brute.word_scores(documents)
    rows = jobs.document_likelihoods(spark, tables).collect()
    assert len(rows) == len(documents)
    for r in rows:
        *exact, base = expected[r["doc_id"]]
        assert [r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]] == exact
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0
