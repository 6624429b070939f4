"""Secrets in documents, judged by who owns them across the corpus.

Patterns find credentials that say what they are: assignments, access keys and
long hexadecimal runs. Long mixed runs without such a context are candidates. For
each distinct value the corpus is asked how many repositories and owners hold it.
One that many owners or very many repositories hold is a copied example; any other
is specific to its owner and looks live. Every reported secret carries this class
and both counts. Candidates are reported unless many owners hold them. Values are
hashed where they are found, so that no secret is written anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import cut, table

# Kind, pattern, the group that holds the value, the least length of that value. The hexadecimal pattern has the
# length built in, which finds the same runs.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (("assign", ASSIGN, 1, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16))
# Twenty or more characters of which at least one is a digit and one a letter.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"
HELD = "array<struct<class:string,owners:bigint,repositories:bigint>>"
# A value that more owners or more repositories hold is a copied example.
MOST_OWNERS, MOST_REPOSITORIES = 1, 20


def matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans, in characters, of the leftmost matches that do not overlap, if their value has ``least`` characters."""
    between = F.split(text, pattern, -1)
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(between.alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.sha2(part["value"].cast("binary"), 256).alias("value"))
        found = F.when(F.char_length(part["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.cast("bigint").alias("at"), found.cast(SPAN).alias("found"))

    spans = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: str = "doc_id",
                 owner: str = "source", most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """(id_col, base, spans, held) for every row: pattern spans, all spans with the candidates of few owners, and who holds them.

    The first two are arrays of (start, rank, kind, end, value) in order of start, then kind; ``value`` is the secret's
    SHA-256. ``held`` has (class, owners,
    repositories) for each of ``spans``; the class is ``copied`` or ``owner``. Repositories of different owners differ,
    whatever their names. A null text has no spans; a null owner or repository is one of its own. Repeated rows have
    equal results. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*[matches(text, p, g, n, kind, i) for i, (kind, p, g, n) in enumerate(KINDS)]))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col, repository, owner).alias("mark"),
                       F.struct(F.col(repository)).alias("repository"), F.struct(F.col(owner)).alias("owner"),
                       base.alias("base"), matches(text, MIXED, 0, 20, "live", len(KINDS)).alias("mixed"))
    rows = cut(rows.withColumn("mixed", F.filter("mixed", lambda m: ~F.exists(
        "base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))))

    # Values count wherever they stand, with a context or without.
    every = F.concat("base", "mixed")
    places = rows.select("repository", "owner", F.explode(F.transform(every, lambda s: s["value"])).alias("value")).distinct()
    per_owner = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    counts = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    copied = (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories)
    judged = cut(counts.select(F.col("value").alias("held_value"), "owners", F.struct(
        F.when(copied, "copied").otherwise("owner").alias("class"), "owners", "repositories").alias("held")))
    spans = rows.select("id", "mark", F.explode(every).alias("span"))
    known = cut(spans.join(judged, F.col("span.value") == F.col("held_value"))
                .where((F.col("span.kind") != "live") | (F.col("owners") <= most_owners))
                .groupBy("id", "mark").agg(F.array_sort(F.collect_set(F.struct("span", "held"))).alias("known"))
                .toDF("known_id", "known_mark", "known"))
    found = rows.join(known, rows["id"].eqNullSafe(known["known_id"]) & (rows["mark"] == known["known_mark"]), "left")
    return found.select(F.col("id").alias(id_col), "base", F.coalesce("known.span", F.array().cast(SPAN)).alias("spans"),
                        F.coalesce("known.held", F.array().cast(HELD)).alias("held"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents; a document is a repository and its source the owner."""
    def of(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *[of(kind) for kind, *_ in KINDS],
        F.sha2(as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
        F.array_join(F.transform("held", lambda h: F.concat_ws(
            ":", h["class"], h["owners"].cast("string"), h["repositories"].cast("string"))), ",").alias("held"))
