"""From raw documents to token ids: the stages of a training corpus, in order.

``STAGES`` lists (name, function) pairs. Each function takes the Spark session, the documents
that the stage before kept, and the folder of the other tables (``labels``, ``benchmark``). All
but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bpe import encode_texts
from orchard.llm.columns import free_name
from orchard.llm.decontaminate import find_overlaps
from orchard.llm.line_chunks import remove_repeated_chunks
from orchard.llm.near_duplicates import join_similar
from orchard.llm.quality import THRESHOLD, fit_quality, score_quality
from orchard.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "_score")
    return score_quality(docs, network, name=score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that an earlier one has; those with nothing else go."""
    removed = free_name(docs, "removed_lines")
    changed = remove_repeated_chunks(docs, count=removed).where((F.col(removed) == 0) | (F.trim("text") != ""))
    columns = [F.char_length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return changed.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar ones."""
    own = free_name(docs, "_kept")
    kept = join_similar(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias(own))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(own)), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item. Those without an id cannot be told apart and stay."""
    found = find_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
