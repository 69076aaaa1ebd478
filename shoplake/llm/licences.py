"""Licence notices in texts, by a trained paragraph classifier.

A logistic regression on single words and word pairs takes every paragraph for a
notice of some licence family, for a notice of an unknown one, or for prose. The least
probability that counts is calibrated on notices held out from training. A family is
reported only if the paragraph also gives one of its names, unless as a part of another
family's longer name, or holds most word pairs of one of its known wordings. Everything
else that speaks of a licence counts as unknown.

Training and scoring run in Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.licence_notices import COMMON_WORDS, DENIALS, FRAMES, NAMES, OTHER, OTHER_NAMES, PROSE, WORDINGS

PROSE_CLASS, UNKNOWN = "prose", "unknown"
#: Versions of each training text, each with other words left out; the last one is held out.
VERSIONS = 4
#: Share of a wording's word pairs that a paragraph of its family must hold.
LEAST_OVERLAP = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def _terms(words: Column) -> Column:
    """The words and all pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def _training_texts() -> list[tuple[str, str]]:
    """(class, text) of all notices and other sentences."""
    texts = [(family, frame.format(name)) for family, names in NAMES.items() if family != "All rights reserved" for name in names for frame in FRAMES]
    texts += [(family, text) for family, known in WORDINGS.items() for text in known for _ in range(4)]
    texts += [(UNKNOWN, frame.format(name)) for name in OTHER_NAMES for frame in FRAMES]
    texts += [(UNKNOWN, text.format(names[0])) for text in OTHER for names in NAMES.values()]
    draw = random.Random(3)
    texts += [(PROSE_CLASS, " ".join(draw.choice(COMMON_WORDS) if draw.random() < 0.5 else "x" for _ in range(draw.randint(1, 50)))) for _ in range(2000)]
    return texts + [(PROSE_CLASS, text) for text in PROSE for _ in range(10)]


def train_licence_model(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, the names of its classes in their order and the least probability for a
    family, which 95% of held-out notices reach."""
    classes = [PROSE_CLASS, UNKNOWN, *NAMES]
    rows = spark.createDataFrame([(float(classes.index(c)), text) for c, text in _training_texts()], "label double, text string")
    versions = rows.withColumn("version", F.explode(F.sequence(F.lit(0), F.lit(VERSIONS - 1))))
    # Words of names always stay: without them a notice would be of another family.
    words = F.filter(_words(F.col("text")), lambda w: (F.col("version") == 0) | (F.length(w) < 5) | (F.pmod(F.xxhash64(w, "version"), F.lit(8)) > 0))
    made = versions.withColumn("terms", _terms(words)).repartition(8).cache()
    terms = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(made)
    fitted = LogisticRegression(regParam=1e-4, maxIter=40, family="multinomial").fit(terms.transform(made.where(f"version < {VERSIONS - 1}")))
    model = PipelineModel([terms, fitted])
    held = model.transform(made.where(f"version = {VERSIONS - 1} and label > 1"))
    own = F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1)
    least = held.agg(F.percentile(own, F.lit(0.05))).first()[0]
    made.unpersist()
    return model, classes, min(0.9, max(0.3, least))


def _confirmed(family: Column, words: Column) -> Column:
    """Whether the words bear out the family that the classifier named."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def holds(name: str, within: Column = text) -> Column:
        return F.contains(within, F.lit(f" {name} "))

    def any_of(found: list[Column]) -> Column:
        return F.greatest(F.lit(False), F.lit(False), *found)

    sure = F.lit(False)
    terms = F.array_distinct(_terms(words))
    for own, names in NAMES.items():
        by_name = []
        for name in names:
            # The text without longer names of other families that this one is a part of.
            left = text
            for longer in sorted((x for other, known in NAMES.items() if other != own for x in known if f" {name} " in f" {x} "), key=len, reverse=True):
                left = F.replace(left, F.lit(f" {longer} "), F.lit(" "))
            by_name.append(holds(name, left))
        by_wording = []
        for wording in WORDINGS.get(own, []):
            pairs = [" ".join(p) for p in zip(wording.split(), wording.split()[1:])]
            by_wording.append(F.size(F.array_intersect(terms, F.array(*map(F.lit, pairs)))) >= LEAST_OVERLAP * len(pairs))
        sure = F.when(family == own, any_of(by_name + by_wording)).otherwise(sure)
    return sure & ~any_of([holds(x) for x in DENIALS])


def _paragraphs(text: Column) -> Column:
    """The lines of a text with wrapped ones joined (``whole``), and the wrapped lines each on its
    own, in case what looks wrapped are single statements. A line is wrapped where it ends
    without a mark and the next one is not blank."""
    joined = F.split(F.regexp_replace(text, r"([^\s.:;!?])[ \t\r]*\n(?=[ \t]*\S)", "$1 "), "\n")
    return F.concat(F.transform(joined, lambda p: F.struct(p.alias("text"), F.lit(True).alias("whole"))),
                    F.transform(F.array_except(F.split(text, "\n"), joined), lambda p: F.struct(p.alias("text"), F.lit(False).alias("whole"))))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``licences`` (families found, sorted, each once) and
    ``n_unknown``, paragraphs that speak of licences or copyright but match no family.

    Every paragraph of the whole text is scored, however long. NULL and empty texts have no
    paragraphs; an empty table gives an empty result. Repeated rows are each returned, other
    columns are ignored. ``docs`` must come from files or a table.
    """
    model, classes, least = train_licence_model(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.monotonically_increasing_id())
    # One row stays for a document without paragraphs, so that it is returned too.
    parts = rows.select("row", "id", F.explode_outer(_paragraphs(F.col("text"))).alias("part")).select("row", "id", "part.*")
    scored = model.transform(parts.withColumn("words", F.coalesce(_words(F.col("text")), F.array())).withColumn("terms", _terms(F.col("words"))))
    chance = vector_to_array("probability")
    family = F.when(F.array_max(chance) >= least, F.array(*map(F.lit, classes))[F.col("prediction").cast("int")])
    notice = (F.col("prediction") > 0) & (1 - chance[0] >= least)
    named = scored.select("row", "id", "text", "whole", "words", F.when(notice, F.coalesce(family, F.lit(UNKNOWN))).alias("family"))
    judged = named.withColumn("sure", F.when(F.col("family").isNotNull(), _confirmed(F.col("family"), F.col("words"))).otherwise(False))
    found = judged.groupBy("row").agg(
        F.first("id").alias("id"), F.array_sort(F.collect_set(F.when(F.col("sure"), F.col("family")))).alias("licences"),
        F.collect_set(F.when(F.col("sure"), F.col("text"))).alias("known"),
        F.collect_list(F.when(F.col("whole") & F.col("family").isNotNull() & ~F.col("sure"), F.col("text"))).alias("open"))
    unknown = F.filter("open", lambda p: ~F.exists("known", lambda line: F.contains(p, line)))
    return found.select(F.col("id").alias(id_col), "licences", F.size(unknown).cast("long").alias("n_unknown"))
