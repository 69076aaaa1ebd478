"""The corpus operators on a folder of tables (``documents``, ``pages``, ``labels``,
``embeddings``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.exact import exact_duplicates
from shoplake.llm.language import identify_language, language_model
from shoplake.llm.lexical import rank_documents
from shoplake.llm.licences import find_licences
from shoplake.llm.mixing import document_rates
from shoplake.llm.packing import pack_documents
from shoplake.llm.page_text import extract_text, train_extractor
from shoplake.llm.quality import judge_quality, quality_model
from shoplake.llm.secret_scan import find_secrets, secret_digests
from shoplake.llm.simhash import near_duplicates
from shoplake.llm.textmodel import TextClassifier, fit_classifier, labelled_sample
from shoplake.llm.vector_graph import near_duplicate_vectors

LANGUAGES = ["en", "de", "fr", "es"]
#: Shares of tokens wanted from each domain.
TARGETS = {"clean": 0.95, "toxic": 0.01, "junk": 0.04}
DOMAIN_SAMPLE_ROWS = 4000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def domain_model(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Tells clean, toxic and junk texts apart, from rows with both labels."""
    label = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return fit_classifier(labelled_sample(docs, labels.select("doc_id", label.alias("label")), DOMAIN_SAMPLE_ROWS), list(TARGETS))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary_path(), max_tokens=2048, with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs.select("doc_id", "text"), quality_model(docs, _table(spark, folder, "labels"))).select("doc_id", "judged.*")


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be read to meet the target shares of domains."""
    docs = _table(spark, folder, "documents")
    return document_rates(docs, domain_model(docs, _table(spark, folder, "labels")), TARGETS)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train_extractor()).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with the evidence for it."""
    return identify_language(_table(spark, folder, "pages"), language_model(_table(spark, folder, "documents"), LANGUAGES))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secret_digests(find_secrets(_table(spark, folder, "documents")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in every document."""
    return find_licences(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
