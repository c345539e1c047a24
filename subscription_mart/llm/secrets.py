"""Secrets in texts, judged by how many owners hold them.

Four kinds of candidates are searched: values assigned to names such as
``password``, cloud access keys, long hexadecimal strings, and opaque strings
that mix upper case, lower case and digits.  Every candidate value is hashed,
and the whole corpus tells how many repositories and owners hold each hash.
A value that many owners hold is a copied example; a value that few hold looks
like a live credential.  Opaque strings have nothing else to show for
themselves, so only those with few owners are reported.

Everything is an expression or join of Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_mart.llm.text import stored

# Pattern of each kind, in the order in which kinds are listed.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
KINDS = list(PATTERNS)
ASSIGN, OPAQUE = "assign", "opaque"
SHORTEST_VALUE = 6
# Different characters that an opaque string needs to look random.
VARIETY = 10
# Owners up to which a value counts as their own; copies of a page reach a second owner now and then.
FEW_OWNERS = 2


def _candidates(text: Column) -> Column:
    """One struct per kind: the matches, and the lengths of the text before each match and after the last."""
    return F.array(*[F.struct(
        F.lit(number).alias("kind"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
        F.transform(F.split(text, pattern), F.length).alias("gaps")) for number, pattern in enumerate(PATTERNS.values())])


def _located(found: DataFrame) -> DataFrame:
    """(row, repository, owner, kind, start, end, value) of every candidate; positions follow from running sums."""
    each = (found.select("row", "repository", "owner", F.explode("found").alias("f"))
            .where(F.size("f.matches") > 0)
            .select("row", "repository", "owner", "f.kind", F.posexplode(F.arrays_zip("f.matches", "f.gaps")).alias("at", "m"))
            .where(F.col("m.matches").isNotNull())  # the text after the last match
            .select("row", "repository", "owner", "kind", "at", F.col("m.matches").alias("match"), F.col("m.gaps").alias("gap")))
    so_far = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row", "kind").orderBy("at"))
    value = F.when(F.col("kind") == KINDS.index(ASSIGN), F.regexp_extract("match", PATTERNS[ASSIGN], 2)).otherwise(F.col("match"))
    random = (F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
              & (F.size(F.array_distinct(F.split("value", ""))) >= VARIETY))
    return (each.withColumn("end", so_far.cast("long")).withColumn("start", F.col("end") - F.length("match"))
            .withColumn("value", value)
            .where((F.length("value") >= SHORTEST_VALUE) & ((F.col("kind") != KINDS.index(OPAQUE)) | random))
            .select("row", "repository", "owner", "kind", "start", "end", F.xxhash64("value").alias("value")))


def _ownership(candidates: DataFrame) -> DataFrame:
    """(value, repositories, owners): how many different ones hold each value."""
    holders = candidates.groupBy("value", "repository", "owner").agg(F.count("*").alias("times"))
    return holders.groupBy("value").agg(F.count_distinct("repository").alias("repositories"),
                                        F.count_distinct("owner").alias("owners"))


def _without_repeats(judged: DataFrame) -> DataFrame:
    """Drop opaque strings that overlap a candidate of another kind in the same text."""
    opaque = F.col("kind") == KINDS.index(OPAQUE)
    forward = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    backward = (Window.partitionBy("row").orderBy(F.col("start").desc(), F.col("kind").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    covered = ((F.coalesce(F.max(F.when(~opaque, F.col("end"))).over(forward), F.lit(0)) > F.col("start"))
               | F.coalesce(F.min(F.when(~opaque, F.col("start"))).over(backward) < F.col("end"), F.lit(False)))
    return judged.withColumn("covered", covered).where(~(opaque & F.col("covered")))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``.

    ``secrets`` lists kind, start, end (in code points, end exclusive),
    repositories, owners and live (few owners hold the value) of each secret,
    by start and then kind.  Matches of one kind never overlap.  Assigned
    values, access keys and hexadecimal strings are all reported; opaque
    strings only if they are live and overlap none of the others.

    Null and empty texts have an empty list.  Repeated rows each get their own
    result, but count as one holder.  Rows with a null repository or owner add
    no holder.  Texts of any length are searched whole, and an empty table
    gives no rows.
    """
    found = stored(docs.select(F.col(doc_id).alias("doc_id"), repository.alias("repository"), owner.alias("owner"),
                               _candidates(F.coalesce(F.col(text), F.lit(""))).alias("found"),
                               F.monotonically_increasing_id().alias("row")), "secret-candidates")
    candidates = stored(_located(found), "located-candidates")
    judged = candidates.join(_ownership(candidates), "value").withColumn("live", F.col("owners") <= FEW_OWNERS)
    reported = _without_repeats(judged.where(F.col("live") | (F.col("kind") != KINDS.index(OPAQUE))))
    secret = F.struct("start", "kind", "end", "repositories", "owners", "live")
    listed = reported.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    named = F.transform(F.coalesce("secrets", F.array()), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
        *[s[c].alias(c) for c in ("start", "end", "repositories", "owners", "live")]))
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", named.alias("secrets"))
