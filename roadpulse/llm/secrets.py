"""Credentials in texts, told apart by who uses them.

Patterns find assigned secrets, access keys and long hexadecimal strings; long strings that mix cases and
digits are candidates too. A hash of each candidate is counted over the whole corpus by distinct owners and
repositories. A value that many owners or many repositories have is a copied example; one that stays with few looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import count_of, listed, no_spans, spans
from roadpulse.session import shared_dir

#: A value found with more owners than this is an example that people copy.
LIVE_OWNERS = 2
#: So is one in more repositories than this, whoever owns them.
LIVE_REPOSITORIES = 5

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
_ACCESS = r"AKIA[A-Z0-9]{14,}+"
_HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
_OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}"


def secret_spans(text: Column) -> Column:
    """Spans of kind assign, access and hex."""
    assigned = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    return F.concat(
        F.when(assigned, spans(text, _ASSIGN, "assign", 0, lambda v: F.length(v) >= 12, group=1)).otherwise(no_spans()),
        F.when(F.contains(text, F.lit("AKIA")), spans(text, _ACCESS, "access", 1)).otherwise(no_spans()),
        spans(text, _HEX, "hex", 2),
    )


def _opaque_spans(text: Column) -> Column:
    """Long strings of mixed letters and digits, which may be credentials of any make."""
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Z]") & v.rlike("[a-z]")
    return F.when(text.rlike("[A-Za-z0-9+/_-]{24}"), spans(text, _OPAQUE, "live", 3, mixed)).otherwise(no_spans())


def secrets(docs: DataFrame, owner: str | Column, repository: str | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, base spans (patterns), all spans, n_live and n_copied.

    Opaque strings outside the patterns' matches are added, with kind ``live``, when at most LIVE_OWNERS own
    them and at most LIVE_REPOSITORIES hold them. ``n_live`` and ``n_copied`` count the candidates of each sort. Null texts count as empty; a null
    owner or repository is one of its own. Repeated rows stay repeated. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    column = lambda c: F.col(c) if isinstance(c, str) else c
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.xxhash64(column(owner)).alias("owner"), F.xxhash64(column(repository)).alias("repository"),
    )
    found = rows.select("doc_id", "owner", "repository", F.xxhash64("text").alias("text_key"), secret_spans(F.col("text")).alias("base"), _opaque_spans(F.col("text")).alias("opaque"))
    fresh = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    found = found.withColumn("opaque", fresh).checkpoint()
    held = found.where("size(base) + size(opaque) > 0").select("text_key", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("s"))
    held = held.withColumn("value", F.xxhash64("s.value"))
    places = held.groupBy("value", "owner", "repository").agg(F.count("*").alias("times"))
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    judged = held.select("text_key", "s", "value").distinct().join(owners, "value")
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    by_text = judged.groupBy("text_key").agg(
        F.collect_list(F.when(live & (F.col("s.kind") == "live"), F.col("s"))).alias("more"),
        F.count_if(live).alias("n_live"),
        F.count_if(~live).alias("n_copied"),
    )
    zero = F.lit(0).cast("long")
    return found.join(by_text, "text_key", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("more", no_spans())).alias("spans"),
        F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_copied", zero).alias("n_copied"),
    )


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the patterns' spans and the list of all spans, for each document.

    A document's source owns it; the source's documents in one language are a repository.
    """
    base = F.col("base")
    return secrets(docs, "source", F.struct("source", "lang")).select(
        "doc_id",
        *(count_of(base, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
    )
