"""Finds benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, units after numbers, and capitalised words turn into placeholders
of their kind, all other words into lower case. A document holds a question if they share a window
of template words and the placeholders' values correspond one to one.

The documents are read once and only the hashes of their windows are compared with the questions'.
Documents that share one, which are few, are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import columns_of, written

# Placeholders are characters for private use, which are no letters and so never part of a word.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
SLOTS = 1 << 24
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l gal s sec min h hr ms hz khz mhz ghz b kb mb gb tb w kw mw v kv a ma "
         "c f k pa kpa bar j kj kcal cal usd eur gbp percent degrees dollars euros pounds cents meters metres kilometers "
         "kilometres centimeters miles feet inches yards grams kilograms tons ounces liters litres gallons seconds minutes "
         "hours days weeks months years").split()
_LETTER, _NUMBER = r"[\p{L}\p{M}]", r"\p{N}++(?:[.,:]\p{N}++)*+"
_MEASURE = rf"{_NUMBER}[^\p{{L}}\p{{M}}\p{{N}}]*+(?i:{'|'.join(UNITS)})(?!{_LETTER})"
_CAPITALISED = rf"\p{{Lu}}(?<!{_LETTER}\p{{Lu}}){_LETTER}*+"


def template_words(text: Column) -> Column:
    """The words of a text in order, with placeholders for numbers, units after numbers, and capitalised words."""
    text = F.when(text.rlike(f"[{NUMBER}{UNIT}{NAME}]"), F.translate(text, NUMBER + UNIT + NAME, "   ")).otherwise(text)
    for pattern, placeholder in ((_MEASURE, f"{NUMBER} {UNIT}"), (_NUMBER, NUMBER), (_CAPITALISED, NAME)):
        text = F.regexp_replace(text, pattern, f" {placeholder} ")
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}{NUMBER}{UNIT}{NAME}]+"), "")


def _values(text: Column) -> Column:
    """The same words as they are, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}+|{_NUMBER}"), F.lit(0))


def _windows(words: Column, length: int) -> Column:
    """(at, length, key) of every window of ``length`` words."""
    last = F.size(words) - length + 1
    each = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, F.lit(length))).alias("key")))
    return F.when(last > 0, each).otherwise(F.array().cast("array<struct<at:int,length:int,key:bigint>>"))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def _is_telling() -> Column:
    """Whether a window says enough without its placeholders' values: three plain words, and more than half."""
    plain = F.size(F.filter("words", lambda w: ~_is_placeholder(w)))
    return plain >= F.greatest(F.floor(F.col("length") / 2) + 1, F.lit(3))


def _templates(texts: DataFrame, name: str, lengths: list[int], near: str | None = None) -> DataFrame:
    """The windows of the column ``text`` with their template words and values; only those whose key is in the list ``near``, if given.

    ``link`` is what equal windows share: the template words, and unless they are telling, the values.
    """
    rest = [c for c in texts.columns if c != "text"]
    words = written(texts.select(*rest, template_words(F.col("text")).alias("words"), _values(F.col("text")).alias("values")), name)
    windows = F.concat(*(_windows(F.col("words"), n) for n in lengths))
    if near:
        windows = F.filter(windows, lambda w: F.array_contains(near, w.key))
    parts = [F.slice(c, F.col("w.at"), F.col("w.length")).alias(c) for c in ("words", "values")]
    each = words.withColumn("w", F.explode(windows)).select(*(c for c in rest if c != near), "w.*", *parts)
    return each.withColumn("link", F.when(_is_telling(), F.xxhash64("words")).otherwise(F.xxhash64("words", "values")))


def _question_windows(items: DataFrame, width: int) -> tuple[DataFrame, list[int]]:
    """The questions' windows, and their lengths. Each question also stands there in small letters and in
    capitals, as texts may quote it, since capitals decide what becomes a placeholder."""
    spelt = items.select("item_id", F.explode(F.array("text", F.lower("text"), F.upper("text"))).alias("text")).where("text is not null")
    sized = written(spelt.withColumn("length", F.least(F.size(template_words(F.col("text"))), F.lit(width))).where(F.col("length") >= 3), "questions")
    lengths = sorted(r.length for r in sized.select("length").distinct().collect())  # at most ``width`` numbers
    if not lengths:
        return sized, lengths
    windows = _templates(sized.withColumnRenamed("length", "own"), "question-words", lengths).where("length = own").drop("own")
    return written(windows.withColumnRenamed("at", "asked_at"), "question-windows"), lengths


def _maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``digest`` is in ``wanted``, with a few others; a bitmap of 2 MB at most goes to every task, so no row moves."""
    slot = F.pmod("digest", F.lit(SLOTS))
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = rows.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "part")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def find_questions(docs: DataFrame, benchmark: DataFrame, width: int = 8, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, windows, share) of every document that holds part of a benchmark text.

    ``windows`` counts the places of the document that match, ``share`` is the part of the
    question's windows that occur in it. A window is ``width`` words, or the whole question if it
    is shorter. If more than half of its words are no placeholders, three at least, the
    placeholders' values may differ, as long as each always stands for the same other one; else
    they must be equal. Questions of one or two words are not searched for, since any text may
    hold them. Null and empty texts hold nothing; rows that repeat an id are counted together.
    """
    questions, lengths = _question_windows(columns_of(benchmark, item_id=item_column, text=item_text_column), width)
    own = columns_of(docs, doc_id=id_column, text=text_column)
    if not lengths:
        return own.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(0).cast("long").alias("windows"),
                          F.lit(0.0).alias("share")).where("false")
    # A list of one list, taken apart again, makes Spark work out the words once and not for each window.
    text = F.xxhash64("text").alias("digest")
    words = own.where("text is not null").select(text, F.explode(F.array(template_words(F.col("text")))).alias("words"))
    keys = words.select("digest", F.explode(F.concat(*(_windows(F.col("words"), n) for n in lengths)).key).alias("key"))
    shared = keys.join(questions.select("key").distinct(), "key", "left_semi").groupBy("digest").agg(F.collect_set("key").alias("near"))
    shared = written(shared, "near")
    near = _maybe_among(own.withColumn("digest", text), shared).join(shared, "digest").drop("digest")
    held = _templates(near, "near-words", lengths, "near")
    both = held.drop("key").withColumnsRenamed({"words": "held", "values": "held_values"}).join(questions, ["length", "link"]).where("words = held")
    slots = F.array_distinct(F.transform(F.filter(F.arrays_zip("words", "values", "held_values"), lambda x: _is_placeholder(x.words)),
                                         lambda x: F.struct(x["values"].alias("a"), x.held_values.alias("b"))))
    one_to_one = (F.size(slots) == F.size(F.array_distinct(slots.a))) & (F.size(slots) == F.size(F.array_distinct(slots.b)))
    found = both.where((F.col("values") == F.col("held_values")) | (_is_telling() & one_to_one))
    sizes = questions.groupBy("item_id").agg(F.countDistinct("asked_at").alias("all"))
    return (found.groupBy("doc_id", "item_id").agg(F.countDistinct("at", "length").alias("windows"), F.countDistinct("asked_at").alias("some"))
            .join(sizes, "item_id").select("doc_id", "item_id", "windows", (F.col("some") / F.col("all")).alias("share")))
