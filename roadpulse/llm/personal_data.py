"""Personal data in texts, and the words around it that give it away.

Patterns find mail addresses, network addresses, card numbers and phone numbers. Each distinct value is a
protected entity. A word that shares several documents with an entity may reveal it even where the entity
itself is masked; how much it reveals is their pointwise mutual information over all documents, as a share
of the entity's own information. Words above one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import blanked, count_of, listed, no_spans, replaced, spans
from roadpulse.session import shared_dir

GENERALISE = 0.8
REMOVE = 0.95
#: Documents in which a word and an entity have to meet before their counts say anything.
LEAST_TEXTS = 3
#: Up to so many rows, a table of counts goes to every task; a longer one is joined by sorting.
_FEW_ROWS = 200_000

_NAME = r"[A-Za-z0-9._%+-]"
# A match can only begin where a run begins or the match before it ended, so long runs are read once.
_MAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_ADDRESS_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Whole runs of 14 to 19 digits with single spaces or hyphens between them.
_CARD = r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LETTER = r"\p{L}\p{M}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]+", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Spans of kind email, ip, card and phone."""
    none = no_spans()
    return F.concat(
        F.when(F.contains(text, F.lit("@")), spans(text, _MAIL, "email", 0)).otherwise(none),
        spans(text, _ADDRESS, "ip", 1, lambda v: v.rlike(rf"^{_ADDRESS_PART}(?:\.{_ADDRESS_PART}){{3}}$")),
        spans(text, _CARD, "card", 2, _luhn),
        F.when(F.contains(text, F.lit("+")), spans(text, _PHONE, "phone", 3, lambda v: F.length(_digits(v)).between(10, 15))).otherwise(none),
    )


def _plain(text: Column, found: Column) -> Column:
    """The text in lower case without its personal data; every character left keeps its place."""
    # This capital alone would become two characters.
    return F.lower(F.translate(F.when(F.size(found) > 0, blanked(text, found)).otherwise(text), "\u0130", "i"))


def _words(plain: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(plain, rf"[^{_LETTER}]++")), "")


def _share(together: Column, of_entity: Column, of_term: Column, total: int) -> Column:
    """The pointwise mutual information of an entity and a word, as a share of the entity's information."""
    own = F.log(F.lit(float(total)) / of_entity)
    return F.when(own > 0, F.log(together * float(total) / of_entity / F.greatest(of_term, together)) / own).otherwise(0.0)


def _to_all(rows: DataFrame) -> DataFrame:
    """A table to join with: a short one goes to every task."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= _FEW_ROWS else rows


def disclosing_words(texts: DataFrame, everything: DataFrame, total: int) -> DataFrame:
    """(text_key, term, share): the words of each text that disclose one of its entities, and how much of it.

    ``texts`` has (text_key, copies, plain, entities) for each distinct text with entities, ``everything`` the
    ``plain`` text of all ``total`` documents. Each copy of a text counts. Words and entities that meet in fewer
    than LEAST_TEXTS documents are left out. Entities of the same texts share their counts and are judged as one.
    """
    held = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    sets = held.groupBy("entity").agg(F.sum("copies").alias("of_entity"), F.bit_xor("text_key").alias("texts")).where(F.col("of_entity") >= LEAST_TEXTS)
    groups = held.join(_to_all(sets), "entity").select("text_key", "texts", "of_entity").distinct().checkpoint()
    words = texts.join(groups.select("text_key").distinct(), "text_key", "left_semi").select("text_key", "copies", F.explode(_words(F.col("plain"))).alias("term"))
    most = groups.agg(F.max("of_entity")).head()[0] or 1
    # A word's count among these texts bounds its share from above, so most common words need no pairs.
    may = lambda together, of_entity: _share(together, of_entity, F.col("seen"), total) >= GENERALISE - 1e-9
    seen = words.groupBy("term").agg(F.sum("copies").alias("seen")).where(F.col("seen") >= LEAST_TEXTS)
    seen = seen.where((F.col("seen") <= most) | may(F.lit(most), F.lit(most)))
    pairs = words.join(_to_all(seen), "term").join(groups, "text_key").where(may(F.least("seen", "of_entity"), F.col("of_entity")))
    key = ["texts", "of_entity", "term"]
    met = pairs.groupBy(*key).agg(F.sum("copies").alias("together"), F.first("seen").alias("seen"))
    met = met.where((F.col("together") >= LEAST_TEXTS) & may(F.col("together"), F.col("of_entity"))).checkpoint()
    terms = _to_all(met.select("term").distinct())
    counts = everything.select(F.explode(_words(F.col("plain"))).alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("of_term"))
    shares = met.join(counts, "term").select(*key, _share(F.col("together"), F.col("of_entity"), F.col("of_term"), total).alias("share"))
    telling = _to_all(shares.where(F.col("share") >= GENERALISE))
    return pairs.join(telling, key).groupBy("text_key", "term").agg(F.max("share").alias("share"))


def _examined(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every row's personal spans, and by text key the spans of disclosing words."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text", personal_spans(F.col("text")).alias("base"))
    found = rows.select("doc_id", "text_key", "base").checkpoint()
    plain = _plain(F.col("text"), F.col("base"))
    entities = F.array_distinct(F.transform("base", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    texts = rows.where(F.size("base") > 0).select("text_key", plain.alias("plain"), entities.alias("entities"))
    texts = texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("plain").alias("plain"), F.first("entities").alias("entities")).checkpoint()
    risks = disclosing_words(texts, rows.select(plain.alias("plain")), found.count())
    listed_as = lambda holds: F.array_join(F.collect_list(F.when(holds, F.col("term"))), "|")
    risks = risks.groupBy("text_key").agg(listed_as(F.col("share") >= REMOVE).alias("removed"), listed_as(F.col("share") < REMOVE).alias("general"))

    def places(kind: str) -> Column:
        pattern = F.concat(F.lit(f"(?<![{_LETTER}])(?:"), kind, F.lit(f")(?![{_LETTER}])"))
        return F.when(F.col(kind) != "", spans(F.col("plain"), pattern, kind, 4)).otherwise(no_spans())

    return found, texts.join(risks, "text_key").select("text_key", F.concat(places("removed"), places("general")).alias("more"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, base spans (patterns) and all spans, as arrays of structs.

    Null texts count as empty and have no spans. Repeated rows stay repeated. Words within a pattern's match
    are no words of the text. Other columns are not read.
    """
    found, more = _examined(docs, id_col, text_col)
    joined = found.join(more, "text_key", "left")
    return joined.select("doc_id", "base", F.concat("base", F.coalesce("more", no_spans())).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the patterns' spans and the list of all spans, for each document."""
    base = F.col("base")
    return personal_data(docs).select(
        "doc_id",
        *(count_of(base, k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, telling words by [word] or by nothing.

    Rows without findings and null texts stay as they are, as do all other columns.
    """
    found, more = _examined(docs, id_col, text_col)
    base = found.where(F.size("base") > 0).groupBy("text_key").agg(F.first("base").alias("base"))
    spans_of = base.join(more, "text_key", "left").select(F.col("text_key").alias("__key"), F.concat("base", F.coalesce("more", no_spans())).alias("__spans"))
    instead = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "general", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    joined = docs.withColumn("__key", F.xxhash64(text_col)).join(spans_of, "__key", "left")
    clean = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(replaced(F.col(text_col), F.col("__spans"), instead))
    return joined.withColumn(text_col, clean).select(*docs.columns)
