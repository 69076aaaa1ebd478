"""From raw documents to training sequences, in five stages.

Low-quality texts go, then exact copies, then near copies; the rest is mixed to target
shares of domains and packed. Each stage writes Parquet that the next one reads, so a
lost executor never costs more than a stage.

In every stage a NULL text is an empty one, texts of any length count whole, an empty table
gives an empty result and columns beyond id and text are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.exact import drop_exact_duplicates
from shoplake.llm.mixing import document_rates
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import judge_quality, quality_model
from shoplake.llm.queries import TARGETS, domain_model, vocabulary_path
from shoplake.llm.simhash import near_duplicates
from shoplake.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. NULL and very short texts go."""
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, model, name="_judged").where("_judged.kept").drop("_judged")


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group. Rows
    without an id stay, and rows that share the smallest id."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by rates (one at most) that meet the target shares of domains.
    The main domain stays whole; rows without an id stay."""
    model = domain_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rates = document_rates(docs, model, TARGETS, most=1.0)
    return docs.join(rates.where("copies = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all pieces in sequences of 2048 tokens, with their tokens."""
    return pack_documents(docs, vocabulary_path(), max_tokens=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_domains", mix_domains),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; the result of the last one."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
