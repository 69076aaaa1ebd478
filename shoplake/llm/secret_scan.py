"""Finding secrets in texts, with credentials whose parts stand apart.

Some strings are secrets by their form. Others (a long random string, a user name, an
address) mean little alone: they are reported only where parts that complete a
credential lie within a few lines of each other. Parts are joined to the parts in
their scope by a range over positions, which never pairs them up one by one.

All work is done by Spark's own functions. The text does not leave the scan: only
positions of matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts and its least length. A match that is
#: too short is dropped but still uses up its characters.
SECRETS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Parts of credentials that are weak on their own.
PARTS = [
    ("account", r"""(?i:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    ("key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"""(?i:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 12),
]
#: Characters between the starts of two parts of one credential, at most.
SCOPE_CHARS = 300


def _matches(kind: str, pattern: str, group: int) -> Column:
    """Matches in ``text`` in order: the characters before each since the last one, its
    own and those of ``group``. An empty array unless there is a match."""
    found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("part"))
    one = F.transform(F.filter(found, lambda m: m["all"].isNotNull()), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"),
        F.length(m["part"]).alias("counted")))
    return F.when(F.col("text").rlike(pattern), one).otherwise(F.array().cast("array<struct<kind:string,at:int,gap:int,size:int,counted:int>>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per row of ``docs``: id and ``spans``, an array of ``kind``, ``start`` and
    ``end`` (code points, end exclusive) by start, then kind as listed above.

    A weak key needs an access identifier, account or endpoint in its scope; a weak
    account needs a secret, and an endpoint both an identifier and a secret. NULL is
    an empty text without spans. Texts are searched whole, however long; an empty table
    gives an empty result, repeated rows are each returned and other columns are ignored.
    ``docs`` must come from files or a table.
    """
    kinds = [*SECRETS, *PARTS]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("row", F.monotonically_increasing_id())
    marks = rows.select("row", "id", F.explode_outer(F.concat(*[_matches(k, p, g) for k, p, g, _ in kinds])).alias("m")) \
        .select("row", "id", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    least = F.create_map(*[F.lit(x) for k, _, _, n in kinds for x in (k, n)])
    order = F.create_map(*[F.lit(x) for i, (k, *_) in enumerate(kinds) for x in (k, i)])
    # A row without a match stays, with a NULL kind, so that every document is returned.
    spans = (marks.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
             .withColumn("kind", F.when(F.col("counted") >= least[F.col("kind")], F.col("kind"))))
    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-scope_chars, scope_chars)

    def near(*names: str) -> Column:
        return F.coalesce(F.max(F.col("kind").isin(*names)).over(scope), F.lit(False))

    identifier, secret = near("access", "account"), near("assign", "hex", "key")
    linked = (F.when(F.col("kind") == "key", identifier | near("endpoint")).when(F.col("kind") == "account", secret)
              .when(F.col("kind") == "endpoint", identifier & secret).otherwise(True))
    kept = spans.withColumn("linked", linked)
    span = F.struct("start", order[F.col("kind")].alias("order"), "kind", "end")
    found = kept.groupBy("row").agg(F.first("id").alias("id"), F.array_sort(F.collect_list(
        F.when(F.col("linked") & F.col("kind").isNotNull(), span))).alias("spans"))
    return found.select(F.col("id").alias(id_col), F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def secret_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind of secret, ``base_sha256`` over the spans of ``SECRETS`` and all
    ``spans`` as text: ``kind:start:end``, joined by commas."""
    names = [k for k, *_ in SECRETS]

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*names))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, *map(count, names), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
