"""How document filters interact: what each one removes alone, after others, and on average over all orders.

A filter's effect depends on which filters ran before it. A document that fails
several of them goes with the first. So every document is judged by all filters
at once, and documents are counted by the set of filters they fail. From those
counts follows, for each of the 32 sets of filters (coalitions), how many
documents it removes. Two such numbers differ by what one step of one order
removes, and a filter's Shapley value is its fair share of all removals.

The Shapley values are the solution of a least-squares problem: the linear
function of set membership that fits the 32 removal counts best, under kernel
weights and with its total fixed. Its normal equations are solved in rational
numbers, once for each coalition, which gives whole coefficients for any counts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
BREAKS = r"[\x20\x09-\x0D]+"
COALITIONS = range(1 << len(FILTERS))
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def solve(equations: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given as its coefficients and right side."""
    rows = [row[:] for row in equations]
    for at in range(len(rows)):
        pivot = next(i for i in range(at, len(rows)) if rows[i][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for i, row in enumerate(rows):
            if i != at and row[at]:
                rows[i] = [x - row[at] * y for x, y in zip(row, rows[at])]
    return [row[-1] for row in rows]


def shapley_coefficients(size: int) -> list[list[int]]:
    """For each filter and coalition, what one removal by the coalition adds to ``size``! times the filter's Shapley value.

    Minimises the sum over coalitions of weight * (removed - sum of its filters' values)^2
    where the values of all filters add up to what the whole set removes. The last
    unknown is the multiplier of that condition. The solution is linear in the
    removals, so it is enough to solve for one removal by one coalition at a time.
    """
    everything = (1 << size) - 1
    members = [[coalition >> i & 1 for i in range(size)] for coalition in range(everything + 1)]
    inner = range(1, everything)
    weight = {c: Fraction(size - 1, comb(size, n := sum(members[c])) * n * (size - n)) for c in inner}
    normal = [[sum((weight[c] for c in inner if members[c][i] and members[c][j]), Fraction(0)) for j in range(size)] for i in range(size)]
    solved = []
    for unit in range(everything + 1):
        right = [weight[unit] * members[unit][i] if unit in weight else Fraction(0) for i in range(size)]
        equations = [[*normal[i], Fraction(1), right[i]] for i in range(size)]
        equations.append([*[Fraction(1)] * size, Fraction(0), Fraction(unit == everything)])
        solved.append([value * factorial(size) for value in solve(equations)[:size]])
    return [[int(solved[coalition][i]) for coalition in range(everything + 1)] for i in range(size)]


def _bit(filter_name: str, failed: Column) -> Column:
    return F.when(failed, 1 << FILTERS.index(filter_name)).otherwise(0)


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits (the first filter is the lowest one)."""
    words = F.filter(F.split(text, BREAKS), lambda word: word != "")
    failed = F.transform(F.array(words), lambda w: (
        _bit("A", F.size(w) < LEAST_WORDS)
        .bitwiseOR(_bit("B", F.size(F.array_distinct(w)) * 100 < F.size(w) * LEAST_DISTINCT_PERCENT))
    ))[0]  # in an array of one, so that the text is split once
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (
        failed.bitwiseOR(_bit("C", capitals.cast("long") * 100 > F.length(text).cast("long") * MOST_CAPITALS_PERCENT))
        .bitwiseOR(_bit("D", text.rlike(SYMBOLS)))
    )


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each language by the set of filters they fail.

    A document with the text of one with a smaller doc_id fails E. Only digests
    of texts are shuffled. The first doc_id of each text is found by partial
    aggregation, and documents meet it by digest and id together, so a text with
    very many copies is spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), text_failures(text).alias("failed")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    known = judged.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    return known.groupBy("part", F.col("failed").bitwiseOR(_bit("E", repeated)).alias("failed")).agg(
        F.count("*").alias("docs"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters does, for each language (``part``).

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other
    columns are ignored. Null texts are empty ones, a null language is the empty
    string. Repeated rows count as often as they occur; those with one doc_id are
    no copies of each other, and a null doc_id is neither smaller nor greater than
    another. If a document has several labels, one that says so is enough. An
    empty table gives no rows.
    """
    counts = count_failures(docs, labels)

    def removed(measure: str) -> Column:
        """What each coalition removes, by its number."""
        hit = lambda coalition: F.when(F.col("failed").bitwiseAND(coalition) != 0, F.col(measure)).otherwise(0)
        return F.array(*(F.sum(hit(c)) for c in COALITIONS)).alias(measure)

    tables = counts.groupBy("part").agg(F.sum("docs").alias("total"), removed("docs"), removed("good"), removed("toxic"))
    shares = [
        sum((F.col("docs")[c] * times for c, times in enumerate(row) if times), F.lit(0)) for row in shapley_coefficients(len(FILTERS))
    ]
    orders = tables.withColumn("shapley", F.array(*shares)).withColumn("filter_order", F.explode(F.lit(ORDERS)))
    steps = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = lambda letter: F.instr(F.lit(FILTERS), letter) - 1
    bits = F.transform(F.split("filter_order", ""), lambda letter: F.call_function("shiftleft", F.lit(1), place(letter)))
    joined = lambda masks: F.aggregate(masks, F.lit(0), lambda a, b: a.bitwiseOR(b))
    steps = steps.select(
        "*", place(F.substring("filter_order", F.col("step"), F.lit(1))).alias("filter"), F.element_at(bits, F.col("step")).alias("own"),
        joined(F.slice(bits, 1, F.col("step") - 1)).alias("before"),
    ).withColumn("after", F.col("before").bitwiseOR(F.col("own")))
    taken = lambda measure: F.col(measure)[F.col("after")] - F.col(measure)[F.col("before")]
    everything = COALITIONS[-1]
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.col("docs")[F.col("after")]).alias("kept"),
        taken("docs").alias("removed"),
        (F.col("docs")[F.col("own")] - taken("docs")).alias("redundant"),
        (F.col("docs")[everything] - F.col("docs")[F.lit(everything) - F.col("own")]).alias("unique_fails"),
        taken("good").alias("good_lost"),
        taken("toxic").alias("toxic_lost"),
        F.col("shapley")[F.col("filter")].cast("long").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the whole documents table."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
