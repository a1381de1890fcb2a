"""Encoding against the tokenizers library, and held-out accuracy of both classifiers."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orchard.llm import bpe, quality, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_decoded_text_equal_the_tokenizers_library(spark):
    known, rng = Tokenizer.from_file(VOCABULARY), random.Random(5)
    letters = "aeio thnsrABC'12 .,!\n\t\r\x0b\x1c\x85\xa0​éß漢😀#$%|<>"
    texts = ["", None, "<|endoftext|>", "a<|endoftext|> b<|endoftext", "rrrrrrr", "x" * 5000, " " * 300]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    rows = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).collect()
    for row in rows:
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert len(rows) == len(texts)


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_of_held_out_texts(tables):
    documents, labels = tables
    network = quality.fit_quality(documents, labels)
    rows = quality.score_quality(documents.join(labels, "doc_id").where(quality.held_out()), network).select("quality", "score").toPandas()
    right = (rows.score >= quality.THRESHOLD) == (rows.quality == 1)
    assert right.mean() > 0.97 and right[rows.quality == 0].mean() > 0.9
    odd = network.score(pa.array([None, "", "a", "ab" * 100_000]))
    assert odd[0] == odd[1] and ((odd >= 0) & (odd <= 1)).all()


def test_long_texts_are_scored_to_their_end():
    network = quality.ByteNetwork()
    start = "plain words here. " * 5000
    scores = network.score(pa.array([start, start + "##$ !!"]))
    assert scores[0] != scores[1]
    texts = [start, "", "a", "!!", None, "x" * 255, "y" * 256]
    alone = [network.score(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(network.score(pa.array(texts)), alone)


def test_toxicity_of_held_out_texts(tables):
    documents, labels = tables
    labels = labels.withColumn("english", F.col("toxic") * F.lit(1)).select("doc_id", "english", "toxic")
    chain = toxicity.fit_toxicity(documents.where("doc_id % 4 != 0"), labels, ["english", "toxic"])
    scored = toxicity.score_toxicity(documents.where("doc_id % 4 = 0"), chain, ["p0", "p1"]).join(labels, "doc_id").toPandas()
    found = scored.p1 >= toxicity.THRESHOLD
    assert found[scored.toxic == 1].mean() > 0.75 and found[scored.toxic == 0].mean() < 0.01


def test_models_without_labels(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()} == {0.5}
    assert {r["toxic"] for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels, ["toxic"]), ["toxic"]).collect()} == {0.5}


def test_pipeline_keeps_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[:2] == ["doc_id", "n_tokens"] and 0.7 * docs.count() < result.count() < docs.count()


def test_rows_that_repeat_an_id_are_learnt_from_once(spark):
    """The texts are made up for the test."""
    rows = [(i, "good plain words" if i % 2 else "#$% !! ##") for i in range(40)]
    names, labels = "doc_id long, text string", [(i, i % 2, i % 2) for i in range(40)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    once, often = spark.createDataFrame(rows, names), spark.createDataFrame(rows + [rows[1]] * 500, names)
    networks = [quality.fit_quality(d, labels) for d in (once, often)]
    assert all(np.array_equal(networks[0].parts[k], networks[1].parts[k]) for k in networks[0].parts)
    chains = [toxicity.fit_toxicity(d, labels, ["toxic"]) for d in (once, often)]
    assert np.array_equal(chains[0][0].words, chains[1][0].words)
