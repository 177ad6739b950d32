"""All pipeline stages in a row over small made-up tables with awkward column names."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import chunk_dedup, quality, words

_WORDS = ["".join(random.Random(i).choices("aeioulnrst", k=3 + i % 7)) for i in range(4000)]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(w.capitalize() + "." if i % 12 == 0 else w for i, w in enumerate(rng.choices(_WORDS, k=n)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose (even ids) and junk (odd ids), one copy, one shared passage, one benchmark leak."""
    rng = random.Random(8)
    texts = {i: _prose(rng, 120) if i % 2 == 0 else "@#$ %% 00 " * 40 + str(i) for i in range(200)}
    passage, item = _prose(rng, 90), _prose(rng, 30)
    texts[202] = texts[10] + " more"
    texts[204], texts[206] = (f"{_prose(rng, 100)} {passage} {_prose(rng, 100)}" for _ in range(2))
    texts[208] = f"{_prose(rng, 60)} {item} {_prose(rng, 60)}"
    rows = [(i, t, 7, 8, 0.5, 1, "x") for i, t in texts.items()] + [(210, None, 7, 8, 0.5, 1, None)]
    columns = "doc_id long, text string, _row_key int, removed_bytes int, score double, predicted int, _repeated string"
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame(rows, columns),
        "labels": spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_stages_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, single, cut, clean = kept
    prose = {*range(0, 200, 2), 202, 204, 206, 208}
    assert good.keys() - {210} == prose
    assert single.keys() - {210} == prose - {202}
    assert cut.keys() == single.keys()
    assert {i for i in cut if cut[i]["text"] != single[i]["text"]} == {206}
    assert clean.keys() == cut.keys() - {208}
    assert all(tuple(r)[2:6] == (7, 8, 0.5, 1) for r in clean.values())
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in placed.select("doc_id").collect()} == clean.keys()


def test_added_columns_replace_their_namesakes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = chunk_dedup.remove_repeats(docs)
    assert sorted(cut.columns) == sorted(docs.columns)
    assert cut.where("doc_id = 206").first()["removed_bytes"] > 300
    assert cut.where("doc_id = 204").first()["removed_bytes"] == 0
    scored = quality.score_quality(docs, quality.AttentionModel())
    assert scored.columns == ["doc_id", "_row_key", "removed_bytes", "_repeated", "score", "predicted"]
    assert scored.where(F.col("score").between(0, 1)).count() == docs.count()


def test_passages_of_long_texts_are_no_longer():
    text = "one two three four " * 25_000
    (texts,) = words.text_slices(pa.array([text]))
    signs, bounds = quality.passage_signs(texts)
    assert bounds.tolist() == [0, -(-100_000 // 64)]
    assert signs[:-1, 0].min() == signs[:-1, 0].max()


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
