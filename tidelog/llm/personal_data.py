"""Personal data in texts: what has a fixed form, and words that give it away.

Addresses, card numbers and the like are found by their form; each different one is an entity to
protect. A name or code beside it may tell as much. How much is estimated from the corpus: the
information a word leaves open about an entity is -log2 of the share of the texts with the word
in which it stands near the entity. A word that leaves open no more than a given number of bits discloses the
entity, and every occurrence of it is found and generalised too, wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import columns_of, written

KINDS = ["email", "ip", "card", "phone", "term"]
# The lookbehinds start a match only where a run of its characters starts, and runs are never given
# back (``++``). Both leave the matches as they are and keep very long runs from being read again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IN_WORD = r"[\p{L}\p{M}\p{N}]"
# A name or a code: a capital first, or letters with digits.
_TELLING = r"^(?:\p{Lu}[\p{L}\p{M}\p{N}]+|\p{L}[\p{L}\p{M}]*\p{N}[\p{L}\p{M}\p{N}]*)$"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of up to 20 digits is right."""
    even = F.lpad(digits, 20, "0")
    doubled = F.translate(F.regexp_replace(even, "(.)(.)", "$1"), "0123456789", "0246813579")
    each = F.split(F.concat_ws("", doubled, F.regexp_replace(even, "(.)(.)", "$2")), "(?!^)")
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0))) % 10 == 0


def is_valid(kind: Column, found: Column) -> Column:
    """Whether a match of the kind's pattern is such data."""
    n = F.length(_digits(found))
    return (F.when(kind == "ip", found.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"))
            .when(kind == "card", n.between(12, 19) & _luhn(_digits(found)))
            .when(kind == "phone", n.between(9, 15))
            .when(kind == "term", ~found.contains("@"))
            .otherwise(F.lit(True)))


def _matches(text: Column, kind: str, pattern: Column, around: int) -> Column:
    """All matches, and of the texts between them the length, the start and the end."""
    between = F.transform(F.split(text, pattern, -1), lambda part: F.struct(
        F.char_length(part).alias("n"), F.left(part, F.lit(around)).alias("head"), F.right(part, F.lit(around)).alias("tail")))
    return F.struct(F.lit(kind).alias("kind"), between.alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))


def _mentions(rows: DataFrame) -> DataFrame:
    """One row for each valid match with its place in the text, in code points, and what stands around it.

    ``rows`` has id, key and matches; rows equal in id and key have equal texts and count once.
    """
    each = rows.dropDuplicates(["id", "key"]).select("id", "key", F.explode("matches").alias("m"))
    each = each.select("id", "key", "m.kind", "m.between", F.posexplode("m.found").alias("at", "found"))
    each = each.select("id", "key", "kind", "at", "found", F.get("between", F.col("at")).alias("before"), F.get("between", F.col("at") + 1).alias("after"))
    so_far = Window.partitionBy("id", "key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("before.n") + F.char_length("found")).over(so_far).cast("int")
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("found"))
            .where(is_valid(F.col("kind"), F.col("found")))
            .select("id", "key", "kind", "found", "start", "end", F.col("before.tail").alias("before"), F.col("after.head").alias("after")))


def _words(text: Column) -> Column:
    """The names and codes of a text, without those inside addresses."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.filter(F.split(plain, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w.rlike(_TELLING)))


def disclosing_terms(texts: DataFrame, mentions: DataFrame, bits: float) -> DataFrame:
    """The words (term) that leave open at most ``bits`` bits about some entity.

    A word must stand near the entity in two texts, in surroundings that differ in most of their
    words, so that copies of one passage are no evidence.
    """
    entity = F.xxhash64("kind", F.when(F.col("kind") == "email", F.lower("found")).otherwise(_digits(F.col("found"))))
    surroundings = (mentions.select("id", "key", entity.alias("entity"), F.concat_ws(" ", "before", "after").alias("around"))
                    .groupBy("id", "key", "entity").agg(F.concat_ws(" ", F.collect_list("around")).alias("around")))
    passage = F.array_distinct(F.transform(F.split("around", r"[^\p{L}\p{M}\p{N}]+"), lambda w: F.hash(w)))
    near = written(surroundings.select("entity", passage.alias("passage"), F.explode(_words(F.col("around"))).alias("term")), "near")
    example = near.groupBy("entity", "term").agg(F.min("passage").alias("example"))
    same = 2 * F.size(F.array_intersect("passage", "example")) >= F.least(F.size("passage"), F.size("example"))
    linked = (near.join(example, ["entity", "term"]).groupBy("entity", "term")
              .agg(F.count("*").alias("near"), F.max(~same).alias("differ")).where("differ"))
    linked = written(linked.groupBy("term").agg(F.max("near").alias("near")), "linked")
    if linked.isEmpty():
        return linked.select("term")
    counts = texts.select(F.explode(_words(F.col("text"))).alias("term")).join(linked, "term").groupBy("term", "near").count()
    return written(counts.where(F.log2(F.col("count") / F.col("near")) <= bits).select("term"), "terms")


def _term_mentions(texts: DataFrame, terms: DataFrame) -> DataFrame:
    holding = (texts.select("id", "key", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
               .groupBy("id", "key").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms")))
    holding = written(holding, "holding").select(F.col("id").alias("_id"), F.col("key").alias("_key"), "terms")
    pattern = F.concat(F.lit(f"{PATTERNS['email']}|(?<!{_IN_WORD})(?:"), F.col("terms"), F.lit(f")(?!{_IN_WORD})"))
    found = texts.join(holding, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")))
    return _mentions(found.select("id", "key", F.array(_matches(F.col("text"), "term", pattern, 0)).alias("matches")))


@dataclass
class PersonalData:
    """``spans`` has one row for each row of the texts: id and spans, an array of (start, kind, end)
    in order; ``terms`` the words that disclose an entity."""

    spans: DataFrame
    terms: DataFrame


def find_personal_data(docs: DataFrame, bits: float = 1.0, around: int = 200, id_column: str = "doc_id", text_column: str = "text") -> PersonalData:
    """Finds addresses, card and phone numbers in every whole text, and the words that disclose them.

    ``around`` is how many characters on each side of an entity count as near it, up to the next
    match of its kind. Places are code points, the end exclusive; kinds are numbered as in KINDS.
    Null and empty texts have no spans. Repeated rows each get theirs; an empty table gives no rows.
    """
    texts = columns_of(docs, id=id_column, text=text_column).select("id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    text = F.col("text")
    matches = F.array_compact(F.array(*(F.when(text.rlike(p), _matches(text, kind, F.lit(p), around)) for kind, p in PATTERNS.items())))
    rows = written(texts.select("id", "key", matches.alias("matches")), "matches")
    mentions = written(_mentions(rows.where(F.size("matches") > 0)), "mentions")
    terms = disclosing_terms(texts, mentions, bits)
    found = mentions.select("id", "key", "kind", "start", "end")
    if not terms.isEmpty():
        found = found.union(_term_mentions(texts, terms).select("id", "key", "kind", "start", "end"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    spans = written(found.groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct("start", number.alias("kind"), "end"))).alias("spans")), "spans")
    spans = spans.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "spans")
    every = rows.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return PersonalData(every.select("id", F.coalesce("spans", none).alias("spans")), terms)


def generalised(text: Column, terms: list[str] = ()) -> Column:
    """The text with personal data replaced by its kind in brackets, and the given disclosing terms by ``[term]``."""
    patterns = dict(PATTERNS)
    if terms:
        patterns["term"] = rf"(?<!{_IN_WORD})(?:{'|'.join(terms)})(?!{_IN_WORD})"
    for kind, pattern in patterns.items():
        text = _generalised(text, kind, pattern)
    return text


def _generalised(text: Column, kind: str, pattern: str) -> Column:
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(is_valid(F.lit(kind), m), F.lit(f"[{kind}]")).otherwise(m))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda part, m: F.concat(part, F.coalesce(m, F.lit("")))), "")
