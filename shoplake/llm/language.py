"""The language of web pages, from all evidence at once.

A page's text speaks for some languages; so do the language that its markup declares,
the address (a path such as /fr/ or an ending such as .fr) and what else its host
publishes. Bayes' rule adds them up: how far a declaration or an address can be trusted
is counted over all pages, and so are the languages of hosts. A host with few pages
leans on its domain, and a domain with few pages on all pages.
"""

from __future__ import annotations

import html

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shoplake.llm.markup import without_markup
from shoplake.llm.rows import group_values, with_text_column
from shoplake.llm.textmodel import TextClassifier, fit_classifier, labelled_sample
from shoplake.operators.lineage import checkpoint
from shoplake.session import shared_root

#: Pages' worth of belief that a host takes over from its domain, and a domain from all.
PRIOR_PAGES = 5.0
#: Pages' worth of belief that a declaration or an address names the page's language.
PRIOR_TRUST = 8.0


def language_model(docs: DataFrame, languages: list[str], sample_rows: int = 3000) -> TextClassifier:
    """Fitted on at most ``sample_rows`` documents with a known ``lang``."""
    labels = docs.select("doc_id", F.col("lang").alias("label")).where(F.col("lang").isin(languages))
    return fit_classifier(labelled_sample(docs, labels, sample_rows), languages)


def _trust(rows: DataFrame, evidence: str, languages: list[str]) -> Column:
    """Per language the log probability that a page of it shows the value of
    ``evidence``, from counts over all pages and ``PRIOR_TRUST``; 0 where there is none.
    The values are the languages themselves, so the table has a row for each."""
    counted = {r[evidence]: np.array(r["sums"], float) for r in rows.where(F.col(evidence).isNotNull()).groupBy(evidence).agg(
        F.array(*[F.sum(F.col("likely")[i]) for i in range(len(languages))]).alias("sums")).collect()}
    total = sum(counted.values(), np.zeros(len(languages))) + len(languages) + PRIOR_TRUST
    shown = F.lit(None)
    for k, value in enumerate(languages):
        logs = np.log((counted.get(value, 0) + 1 + PRIOR_TRUST * (np.arange(len(languages)) == k)) / total)
        shown = F.when(F.col(evidence) == value, F.array(*map(F.lit, logs.tolist()))).otherwise(shown)
    return F.coalesce(shown, F.array(*[F.lit(0.0)] * len(languages)))


def identify_language(pages: DataFrame, model: TextClassifier, id_col: str = "page_id") -> DataFrame:
    """One row per page (``url``, ``html``): id, ``lang``, its ``probability``, and the
    evidence: ``text_lang``, ``declared`` and ``addressed`` (NULL if none or unknown).

    NULL pages and addresses give no evidence, so such a page takes the languages of its
    host. Repeated pages each count. Pages count whole, in time proportional to their length;
    an empty table gives an empty result. ``pages`` must come from files or a table.
    """
    shared_root(pages.sparkSession)
    languages = model.classes
    many = range(len(languages))

    def compute(sources: list[bytes | None]) -> pa.Array:
        found = []
        for source in sources:
            text = html.unescape(without_markup(source or b"").decode("utf-8", "replace")).strip()
            odds = model.probabilities(text.encode()) if text else np.ones(len(languages))
            found.append(odds / odds.sum())
        return pa.array(found, pa.list_(pa.float64()))

    known = "|".join(languages)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(F.lower("url"), rf"^[a-z]+://[^/?#]+/({known})(?:[/?#_-]|$)", 1)
    suffix = F.regexp_extract(F.lower("url"), rf"^[a-z]+://[^/?#:]+\.({known})(?:[/?#:]|$)", 1)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), rf"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?({known})\b", 1))
    rows = pages.select(F.col(id_col).alias("id"), "url", "html").withColumns({
        "host": host, "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), "declared": F.nullif(declared, F.lit("")),
        "addressed": F.coalesce(F.nullif(path, F.lit("")), F.nullif(suffix, F.lit(""))), "row": F.monotonically_increasing_id()})
    rows = checkpoint(with_text_column(rows, "html", "likely", ArrayType(DoubleType()), compute).drop("html", "url"))

    def sums(of: str) -> dict[str, Column]:
        return {f"{of}_{i}": F.sum(F.col("likely")[i]) for i in many} | {f"{of}_pages": F.count(F.lit(1))}

    overall = rows.agg(*[F.avg(F.col("likely")[i]) for i in many]).first()
    grouped = checkpoint(group_values(rows, ["domain"], sums("domain"), "row").drop("_frequent"))
    grouped = group_values(grouped, ["host"], sums("host"), "row")
    # A page's own text is left out of its host's prior, or it would count twice.
    total = F.array(*[F.lit(float(x or 1 / len(languages))) for x in overall])
    logs = []
    for i in many:
        own = F.col("likely")[i]
        domain = (F.col(f"domain_{i}") - own + PRIOR_PAGES * total[i]) / (F.col("domain_pages") - 1 + PRIOR_PAGES)
        prior = (F.col(f"host_{i}") - own + PRIOR_PAGES * domain) / (F.col("host_pages") - 1 + PRIOR_PAGES)
        logs.append(F.log(F.greatest(own, F.lit(1e-6))) + F.log(F.greatest(prior, F.lit(1e-6)))
                    + _trust(rows, "declared", languages)[i] + _trust(rows, "addressed", languages)[i])
    scored = grouped.withColumn("scores", F.array(*logs)).withColumn("most", F.array_max("scores"))
    names = F.array(*map(F.lit, languages))

    def best(values: Column) -> Column:
        return names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]

    weight = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("most")))
    return scored.select(F.col("id").alias(id_col), best(F.col("scores")).alias("lang"), (1 / weight).alias("probability"),
                         best(F.col("likely")).alias("text_lang"), "declared", "addressed")
