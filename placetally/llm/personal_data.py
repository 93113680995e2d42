r"""Personal data in text: fixed formats, and what appears in their company.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. These seeds show which words stand before and after personal
data. Those words are lexical patterns; patterns and the strings they surround
form a graph, on which Spark scores both in turn: a pattern by the share of
known personal data among its known strings, a string by its best pattern.
Numbers too short to identify anyone, and strings written like a format whose own
check they fail, are known not to be personal data. Some
known strings are held out from learning; they show from which score on
strings are personal data. Other strings with many digits that reach it are
personal data too, of the kind their best pattern mostly shows if they could be
of that kind, and then support further patterns.

Positions are code points. Texts are matched in single passes without
backtracking over long runs.

Defined results: null texts are empty and hold nothing; equal rows get equal
results; no string is found by context where no pattern is sure enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.scratch import written

KINDS = ("email", "ip", "card", "phone")
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_FORMATS = {
    # \G: a match may begin right after the last one, in the middle of a run.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other strings that may be identifiers: a word, or short groups of digits with
#: single spaces between them, with this many digits. Those with fewer are plain numbers.
LEAST_DIGITS = 6
_GROUP = r"[(]?[0-9]{2,5}+[)]?(?:[.-][0-9]{2,5}+)*+"
_OTHER = rf"(?<!\S)(?:{_GROUP}(?:\x20{_GROUP}){{1,4}}+(?![^\s.,;:!?])|[^\s0-9]*+[0-9]\S*+)"
#: Rounds over the graph; the share of personal data among held-out strings from
#: which a score counts; and how many unknown strings every pattern is assumed to
#: surround besides the seen ones. One known string in HELD_OUT is held out.
ROUNDS, SURE, DOUBT, HELD_OUT = 3, 0.9, 5.0, 5

_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _refuted(value: Column) -> Column:
    """Whether a string is written like a format but fails that format's own check."""
    like = {"ip": r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$", "phone": r"^\+[0-9][\x20().0-9-]*$"}
    looks = F.lit(False)
    for kind, pattern in like.items():
        looks = looks | (value.rlike(pattern) & ~_valid(kind, value))
    return looks | (value.rlike(r"^[0-9](?:[\x20-]?[0-9])+$") & (F.length(_digits(value)) > 15))


def _fits(kind: Column, value: Column) -> Column:
    """Whether a string found by context could be of a kind at all: a phone
    number in another notation, a card number among other characters, an IP
    address of version 6, an e-mail address without a domain."""
    digits = F.length(_digits(value))
    return (
        F.when(kind == "phone", value.rlike(r"^[+(]?[0-9][\x20().0-9/-]*$") & digits.between(6, 15))
        .when(kind == "card", digits.between(16, 19) & _luhn(value))
        .when(kind == "ip", value.rlike("^[0-9A-Fa-f]*:[0-9A-Fa-f:.]+$"))
        .otherwise(value.contains("@"))
    )


def _spans(text: Column, kind: str, pattern: str, may: str) -> Column:
    """Valid matches of a pattern with the words around them.

    The text between matches gives their positions; ``may`` is a quick test
    that texts without any match fail.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"),
            F.lower(F.regexp_extract(F.right(item["gap"], F.lit(40)), r"(\S++)\s*$", 1)).alias("before"),
            F.lower(F.regexp_extract(F.substring(item["next"], 1, 40), r"^\s*(\S+)", 1)).alias("after"),
        )
        spans = F.when(_valid(kind, item["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    items = F.filter(
        F.arrays_zip(between.alias("gap"), F.slice(between, F.lit(2), F.size(between)).alias("next"), matches.alias("value")),
        lambda item: item["value"].isNotNull(),
    )
    none = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(items, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(may), found).otherwise(none)


def find_formats(text: Column) -> Column:
    """All spans of the fixed formats, by kind and position."""
    may = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -][0-9]", "phone": r"\+[0-9]"}
    return F.concat(*(_spans(text, kind, _FORMATS[kind], may[kind]) for kind in KINDS))


def _patterns(span: Column) -> Column:
    """The lexical patterns around a span: the word before, the word after."""
    return F.filter(
        F.array(F.concat(F.lit("<"), span["before"]), F.concat(F.lit(">"), span["after"])), lambda word: F.length(word) > 1
    )


def least_score(strings: DataFrame) -> int:
    """The score, in hundredths, from which held-out strings are personal data.

    Going down from the best score, strings are taken together until enough of
    them are personal data; 101 means that this never happens.
    """
    counts = strings.filter("personal IS NOT NULL").groupBy("score").agg(F.count_if("personal").alias("right"), F.count("*").alias("all"))
    least, right, seen = 101, 0, 0
    for row in sorted(counts.collect(), reverse=True):
        right, seen = right + row["right"], seen + row["all"]
        if right >= SURE * (seen + 1):
            least, right, seen = row["score"], 0, 0
    return least


def learn_from_context(spans: DataFrame) -> DataFrame:
    """Strings that are personal data by their context: value, kind.

    ``spans`` has arrays ``known`` and ``others``. Mentions are counted per
    pattern and string first, so that frequent words cost one row per task.
    """
    value = F.col("span.value")
    plain = (F.col("span.kind") == "other") & ((F.length(_digits(value)) < LEAST_DIGITS) | _refuted(value))
    mentions = spans.select(F.explode(F.concat("known", "others")).alias("span")).select(
        F.explode(_patterns(F.col("span"))).alias("pattern"), F.col("span.value").alias("value"),
        F.when(plain, "plain").otherwise(F.col("span.kind")).alias("kind"),
    )
    graph = written(mentions.groupBy("pattern", "value", "kind").agg(F.count("*").alias("times")), "context-graph")
    others, held_out = F.col("kind") == "other", F.pmod(F.xxhash64("value"), F.lit(HELD_OUT)) == 0
    weights = graph.filter(~others & ~held_out).groupBy("pattern", "kind").agg(F.sum("times").cast("double").alias("weight"))
    judged = graph.filter(others | held_out).select("pattern", "value", F.when(~others, F.col("kind") != "plain").alias("personal"))
    learned = None
    for _ in range(ROUNDS):
        support = weights
        if learned is not None:
            new = graph.filter(others).drop("kind").join(learned, "value")
            support = weights.unionByName(new.select("pattern", "kind", (F.col("times") * F.col("score") / 100).alias("weight")))
        known = F.when(F.col("kind") != "plain", F.struct("weight", "kind"))
        patterns = support.groupBy("pattern", "kind").agg(F.sum("weight").alias("weight")).groupBy("pattern").agg(
            (F.sum(known["weight"]) / (F.sum("weight") + DOUBT)).alias("share"), F.max(known)["kind"].alias("kind")
        ).filter("share > 0")
        best = F.max(F.struct("share", "kind"))
        strings = written(
            judged.join(patterns, "pattern").filter(F.col("personal").isNotNull() | _fits(F.col("kind"), F.col("value"))).groupBy("value", "personal").agg(best.alias("best"))
            .select("value", "personal", F.floor(F.col("best.share") * 100).cast("int").alias("score"), "best.kind"),
            "scored-strings",
        )
        learned = strings.filter(F.col("personal").isNull() & (F.col("score") >= least_score(strings))).select("value", "kind", "score")
    return learned.select("value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``known`` and ``learned`` spans to the rows of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", F.xxhash64(text).alias("content"), text.alias("text")).withColumn("known", find_formats(F.col("text")))
    apart = F.filter(
        _spans(F.col("text"), "other", _OTHER, "[0-9]"),
        lambda other: ~F.exists("known", lambda span: (span["start"] < other["end"]) & (other["start"] < span["end"])),
    )
    spans = written(known.withColumn("others", apart).drop("text"), "personal-data")
    learned = learn_from_context(spans)
    found = (
        spans.select("doc_id", "content", F.explode("others").alias("span"))
        .join(learned.withColumnRenamed("kind", "learned_kind"), F.col("span.value") == F.col("value"))
        .select("doc_id", "content", F.struct(
            F.col("learned_kind").alias("kind"), *(F.col(f"span.{c}") for c in ("start", "end", "value", "before", "after"))
        ).alias("span"))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("content").alias("found_content")).agg(F.collect_set("span").alias("learned"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("content") == F.col("found_content"))
    return spans.join(found, same, "left").select(
        "doc_id", "content", "known", F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")).alias("learned")
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<email>``."""
    found = find_personal_data(docs).filter(F.size("known") + F.size("learned") > 0).select(
        F.col("doc_id").alias("masked_id"), F.col("content").alias("masked_content"),
        F.array_sort(F.transform(F.concat("known", "learned"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("masked_spans"),
    ).distinct()

    # The rows travel as one column, so that theirs may have any name.
    rows, text = docs.select(F.struct("*").alias("row")), F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        """Copy the text up to a span; a span that begins inside the last one only extends it."""
        fresh = span["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], F.array(F.concat(kept, F.lit("<"), span["kind"], F.lit(">"))))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate("masked_spans", start, cut)
    masked = F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    same = F.col("row.doc_id").eqNullSafe(F.col("masked_id")) & (F.xxhash64(text) == F.col("masked_content"))
    new = F.when(F.col("masked_spans").isNull(), text).otherwise(masked)
    return rows.join(found, same, "left").select(*(new.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
