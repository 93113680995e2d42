"""How filters act on a corpus together: what each removes in every order.

Filters are failure conditions; a row goes as soon as one of them holds. What
a set of filters removes does not depend on their order, so one table of all
coalitions' removals answers every question: a filter that follows others
removes the difference between two coalitions. The fair share of a filter, its
Shapley value, is the exact solution of a least-squares fit of the removals by
one number per filter, weighted by the Shapley kernel and constrained to add
up to what all filters remove. The fit is linear in the removals, so its
normal equations are solved once, in rationals, for every coalition.

Only counts per combination of failed filters are shuffled. Of rows with equal
text one is the original (see ``failures``); originals are counted apart, so
that copies are never joined or gathered, however many there are.

Defined results: null text is empty; a null part is the empty string; rows
without an id are copies of any row that has one; an empty table has no parts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.scratch import written

#: The filters by letter. E, identical to an earlier text, needs the whole table.
FILTERS = "ABCDE"
#: Least words; least share of distinct words and most capitals, in percent.
LEAST_WORDS, DISTINCT, CAPITALS = 200, 50, 3
WHITE_SPACE = "\t\n\x0b\x0c\r"
#: Numbers counted per part and coalition: rows, and rows with either label.
COUNTS = ("rows", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails, A being the lowest."""
    words = F.filter(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), lambda word: word != "")

    def judge(words: Column) -> Column:
        number = F.size(words)
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        failed = (
            number < LEAST_WORDS,
            100 * F.size(F.array_distinct(words)) < DISTINCT * number,
            100 * capitals > CAPITALS * F.length(text),
            text.rlike("[#$%&*|]"),
        )
        return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed)), F.lit(0))

    # One element, so that the words are split once and used twice.
    return F.transform(F.array(words), judge)[0]


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows per part, failed filters (as bits) and labels: part, failed, good, toxic, rows.

    ``docs`` has doc_id, text and lang (its part), ``labels`` doc_id, quality
    and toxic. Of equal texts the one with the smallest id is the original.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    judged = written(docs.select(
        docs["doc_id"], F.coalesce(docs["lang"], F.lit("")).alias("part"),
        text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ), "judged-texts")
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = ["part", "failed", "good", "toxic"]
    marked = judged.join(marks, "doc_id", "left").select(
        "digest", F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    originals = marked.groupBy("digest").agg(F.min(F.struct("last", "doc_id", *kind)).alias("first")).select(*(f"first.{c}" for c in kind))
    copy = F.lit(1 << FILTERS.index("E"))
    # All rows count as copies; every original is moved from the copies to the rest.
    moved = originals.groupBy(*kind).agg(F.count("*").alias("rows"))
    every = marked.groupBy(*kind).agg(F.count("*").alias("rows"))
    return (
        every.withColumn("failed", F.col("failed") + copy)
        .unionByName(moved.withColumn("failed", F.col("failed") + copy).withColumn("rows", -F.col("rows")))
        .unionByName(moved)
        .groupBy(*kind).agg(F.sum("rows").alias("rows"))
    )


def shapley_equations(filters: int) -> list[list[Fraction]]:
    """Per filter the weight of every coalition's removal in its Shapley value.

    Minimises the sum over proper coalitions S of kernel(S) * (sum of shares in
    S - removal of S)^2, with all shares adding up to the removal of all.
    """
    everyone = 2**filters - 1
    kernel = {
        s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count())) for s in range(1, everyone)
    }
    rows = []
    for i in range(filters):
        inside = {s: w for s, w in kernel.items() if s >> i & 1}
        left = [sum((w for s, w in inside.items() if s >> j & 1), Fraction(0)) for j in range(filters)]
        rows.append([*left, Fraction(1), *(inside.get(s, Fraction(0)) for s in range(everyone + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(s == everyone) for s in range(everyone + 1))])
    for i in range(filters + 1):  # Gauss-Jordan elimination
        pivot = next(k for k in range(i, filters + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(filters + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[filters + 1:] for row in rows[:filters]]


def coalitions(failed: DataFrame, filters: int) -> DataFrame:
    """Per part an array per count: what every coalition of filters removes.

    The array's index is the coalition as bits; total_<count> has all rows.
    """
    amount = {"rows": F.col("rows"), "good": F.when(F.col("good"), F.col("rows")), "toxic": F.when(F.col("toxic"), F.col("rows"))}

    def removed(count: str, coalition: int) -> Column:
        hit = F.col("failed").bitwiseAND(F.lit(coalition)) != 0
        return F.coalesce(F.sum(F.when(hit, amount[count])), F.lit(0))

    return failed.groupBy("part").agg(
        F.sum("rows").alias("total"),
        *(F.array(*(removed(count, s) for s in range(2**filters))).alias(count) for count in COUNTS),
    )


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step within it.

    ``failed`` is as ``failures`` returns it. Per step: kept, removed,
    redundant (fails the filter but went earlier), unique_fails (fails no other
    filter), good_lost, toxic_lost, and shapley, the filter's removals added up
    over all orders.
    """
    number, everyone = len(filters), 2 ** len(filters) - 1
    orders = factorial(number)
    weights = [[int(orders * w) for w in row] for row in shapley_equations(number)]
    shares = F.array(*(sum((F.col("rows")[s] * w for s, w in enumerate(row) if w), F.lit(0)) for row in weights))
    steps = []
    for order in permutations(range(number)):
        before = 0
        for step, k in enumerate(order):
            steps.append(f"{''.join(filters[i] for i in order)} {step + 1} {k} {before} {before | 1 << k}")
            before |= 1 << k
    parts = coalitions(failed, number).select("*", shares.alias("shares"), F.explode(F.split(F.lit(",".join(steps)), ",")).alias("at"))
    parts = parts.withColumn("at", F.split("at", " "))
    k, before, after = (F.col("at")[i].cast("int") for i in (2, 3, 4))
    single = after - before  # the bit of this step's filter
    here = {count: F.get(count, after) - F.get(count, before) for count in COUNTS}
    return parts.select(
        "part", F.col("at")[0].alias("filter_order"), F.col("at")[1].cast("int").alias("step"),
        (F.col("total") - F.get("rows", after)).alias("kept"), here["rows"].alias("removed"),
        (F.get("rows", single) - here["rows"]).alias("redundant"),
        (F.get("rows", F.lit(everyone)) - F.get("rows", F.lit(everyone) - single)).alias("unique_fails"),
        here["good"].alias("good_lost"), here["toxic"].alias("toxic_lost"), F.get("shares", k).alias("shapley"),
    )
