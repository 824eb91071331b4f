"""Prepare a corpus for training: drop poor text, near copies and leaked secrets, balance the sources, pack sequences.

Each stage takes the documents that the one before kept. ``run`` does all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.llm.mixing import mix_sources
from tallystack.llm.near_duplicates import near_duplicate_groups
from tallystack.llm.packing import default_tokenizer, pack_documents
from tallystack.llm.quality import THRESHOLD, quality_model, with_scores
from tallystack.llm.secrets import labelled_samples, mask_secrets, train_ratios
from tallystack.settings import new_run_id, shared_dir
from tallystack.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject. Each row is judged by its text alone, whatever its id."""
    score = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    return with_scores(docs, quality_model(spark, sf_dir), score).where(F.col(score) >= THRESHOLD).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows with one id, one stays. Rows without an id are compared with none and all stay.
    """
    known = docs.where("doc_id is not null")
    firsts = near_duplicate_groups(known).where("doc_id = group_id").select("doc_id")
    return known.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, every secret in their texts replaced by a mark; ``n_chars`` follows the text. Null texts stay null."""
    masked = mask_secrets(docs, train_ratios(labelled_samples(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order, repeated or left out so that all sources weigh the same; no source is one too."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all rows and their places in the training sequences; a null text is an empty document."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", hide_secrets),
    ("mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns in the shared folder; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus/{new_run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
