"""From raw documents to token ids for training, in five stages.

Rejected documents go, one of every group of near copies stays, secrets are masked, sources
are mixed to their target weights, and the texts of the mix are encoded. Every stage reads
what the one before has written, so a stopped stage can be run again by itself. All but the
last keep the columns of the documents; empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from effortlens.llm import mixing, near_copies, pieces, quality, secrets
from effortlens.llm.words import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_copies.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the documents in `data_dir`."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
