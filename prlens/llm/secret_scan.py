"""Find secrets in texts, and tell copied examples from live credentials by who has them.

Patterns find candidates: values assigned to a telling name, access key ids, long
hexadecimal strings and mixed tokens. How a candidate looks says little about its
worth, how far it has spread says more: a value that several owners have was copied
from a manual or a template, one that a single owner has may open a door.
Mixed tokens are too common to be reported for their looks alone, so they count
only when they belong to one owner.

Everything is a DataFrame expression. Values leave their task as SHA-256 digests only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.hot_values import join_facts
from prlens.llm.stored import stored

#: Patterns by kind, in the order in which spans of one start are listed, and the group that holds the value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 1),
    "access": (r"AKIA[A-Z0-9]{14,}+", 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", 0),
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
              r"[A-Za-z0-9+/_-]{24,200}+(?![A-Za-z0-9+/_-])", 0),
}
BASE = ("assign", "access", "hex")
LEAST_VALUE = 12           # characters of an assigned value
COPIED = 3                 # owners that make a value a copied example
_EXAMPLE = r"(?i)example|sample|changeme|dummy|your|test|x{4}|1234567|abcdef"


def _matches(text: Column, kind: str) -> Column:
    """Matches of a kind, in order: text since the match before, length, digest and looks of the value."""
    pattern, group = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), F.length)

    def live(v: Column) -> Column:
        return v.rlike("[0-9]") & v.rlike("[A-Za-z]") & ~v.rlike(_EXAMPLE) & (
            F.size(F.array_distinct(F.split(v, ""))) >= 8)

    return F.when(text.rlike(pattern), F.transform(F.arrays_zip(
        gaps.alias("gap"), F.transform(whole, F.length).alias("length"), values.alias("value")), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), x["gap"].alias("gap"), x["length"].alias("length"),
            F.length(x["value"]).alias("value_length"), F.sha2(x["value"], 256).alias("digest"),
            live(x["value"]).alias("live"))))


def secret_spans(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The rows of ``docs`` with the secrets in their texts.

    Adds ``spans``, an array of (start, kind, end, verdict) by start and then by kind, in code points, the end
    exclusive. The verdict is ``copied`` for a value that ``COPIED`` owners or more have,
    ``live`` for one that fewer have and that looks random, else ``weak``. Spans of the kinds in ``BASE`` are
    all reported, mixed tokens only when live, of one owner and not inside another span.
    A null owner is an owner of its own kind; a repository counts once for each of its owners.
    Null and empty texts have no spans; every row is kept, repeated ones too. The text and any column
    named ``spans`` are left out.
    """
    kept = [c for c in docs.columns if c not in (text, "spans")]
    found = F.flatten(F.array_compact(F.array(*(_matches(F.col(text), kind) for kind in PATTERNS))))
    rows = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.col(repository).cast("string").alias("repository"), found.alias("found")).withColumn(
            "number", F.monotonically_increasing_id()))
    so_far = Window.partitionBy("number", "kind").orderBy("place")
    matches = rows.select("number", "owner", "repository", F.inline("found")).withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn("start", F.col("end") - F.col("length"))
    matches = stored(matches.filter((F.col("kind") != "assign") | (F.col("value_length") >= LEAST_VALUE)).select(
        "number", "owner", "repository", "kind", "start", "end", "digest", "live"))
    spread = matches.groupBy("digest", "owner", "repository").agg(F.count("*").alias("held")) \
        .groupBy("digest", "owner").agg(F.sum("held").alias("held"), F.count("*").alias("repositories")) \
        .groupBy("digest").agg(F.sum("held").alias("held"), F.sum("repositories").alias("repositories"),
                               F.count("*").alias("owners"))
    verdict = F.when(F.col("owners") >= COPIED, "copied").when(F.col("live"), "live").otherwise("weak")
    judged = join_facts(matches, stored(spread), "digest", "held").withColumn("verdict", verdict)
    listed = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    before = Window.partitionBy("number").orderBy("start", listed).rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("kind").isin(*BASE)
    inside = F.coalesce(F.max(F.when(base, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    reported = judged.withColumn("inside", inside).filter(
        base | ((F.col("verdict") == "live") & (F.col("owners") == 1) & ~F.col("inside")))
    spans = reported.groupBy("number").agg(F.array_sort(F.collect_list(
        F.struct("start", listed.alias("listed"), "kind", "end", "verdict"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint,verdict:string>>")
    return rows.select("row", "number").join(spans, "number", "left").select("row.*", F.coalesce(F.transform(
        "spans", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
                                    x["verdict"].alias("verdict"))), none).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
