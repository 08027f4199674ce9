"""Allow or block web pages by their URL: a short list of given rules, and rules learned from what it decides.

The given rules name a host and a path, and cover few hosts. The pages they decide
are labelled examples. FP-growth mines which combinations of host and path words
go with one verdict there; those with enough support and confidence become rules
for all other pages. An inverted index finds the learned rules a URL may fit: each
stands under the rarest of its words, so a URL meets only rules that have a rare
word in common with it, not all rules.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.storage import stored
from geofleet.operators.joins import checked_broadcast
from geofleet.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
GIVEN_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# A learned rule holds on this share of the labelled pages and on so many of them at least, and is right this often.
LEAST_SHARE = 0.002
LEAST_PAGES = 10
LEAST_CONFIDENCE = 0.8
MAX_BROADCAST_WORDS = 100_000
VERDICT = "verdict "
INDEX = "word string, rules array<struct<confidence: double, support: double, words: array<string>, verdict: string>>"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's. Null if none does."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest_first), F.lit(None).cast("string"))


def url_words(host: Column, path: Column) -> Column:
    """The distinct names in the host and words in the path, marked as the one or the other."""
    names = F.transform(F.split(host, r"\."), lambda name: F.when(name != "", F.concat(F.lit("host "), name)))
    words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda word: F.when(word != "", F.concat(F.lit("path "), word)))
    return F.array_distinct(F.array_compact(F.concat(names, words)))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules from words to a verdict, indexed by the rarest word of each.

    ``labelled`` has ``words`` and ``verdict``. Words that always occur together
    are one item to the mining, named by the first: the same long URL in many
    rows would otherwise make a rule of every subset of its words.
    """
    spark = labelled.sparkSession
    rows = stored(labelled.where(F.size("words") > 0).withColumn("row", F.monotonically_increasing_id()))
    total = rows.count()
    if not total:
        return spark.createDataFrame([], INDEX)
    least = min(1.0, max(LEAST_SHARE, LEAST_PAGES / total))
    occurrences = rows.select("row", F.explode("words").alias("word"))
    # Two sums of hashed row numbers tell sets of rows apart.
    mark = lambda seed: F.sum(F.hash(F.lit(seed), "row").cast("long"))
    counted = occurrences.groupBy("word").agg(F.count("*").alias("pages"), mark(1).alias("mark"), mark(2).alias("other_mark"))
    frequent = counted.where(F.col("pages") >= least * total)
    items = stored(frequent.groupBy("pages", "mark", "other_mark").agg(F.min("word").alias("word")).select("word", "pages"))
    known = occurrences.join(items.select("word"), "word").groupBy("row").agg(F.collect_set("word").alias("words"))
    baskets = rows.select("row", "verdict").join(known, "row").select(
        F.concat("words", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items")
    )
    mined = FPGrowth(itemsCol="items", minSupport=least, minConfidence=LEAST_CONFIDENCE).fit(baskets).associationRules
    decided = mined.select("antecedent", F.col("consequent")[0].alias("goal"), "confidence", "support").where(
        F.col("goal").startswith(VERDICT) & ~F.exists("antecedent", lambda word: word.startswith(VERDICT))
    )
    rule = F.struct("confidence", "support", F.array_sort("antecedent").alias("words"), F.substring("goal", len(VERDICT) + 1, 99).alias("verdict"))
    spelled = decided.select(rule.alias("rule")).withColumn("word", F.explode("rule.words")).join(items, "word")
    rarest = spelled.groupBy("rule").agg(F.min(F.struct("pages", "word")).alias("rarest"))
    indexed = rarest.groupBy(F.col("rarest.word").alias("word")).agg(F.collect_list("rule").alias("rules"))
    # Words that stand only inside rules have an empty list: a URL must show them too.
    inside = spelled.select("word").distinct().join(indexed, "word", "left")
    return stored(inside.select("word", F.coalesce("rules", F.array().cast(INDEX.split(" ", 3)[3])).alias("rules")))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rule`` is the given rule that decides, or null; then the verdict is that of
    the surest learned rule (ties: more support, then the words and verdict last in
    order), and ``allow`` if none fits. A null URL, or one without ``://``, has an empty
    host and path. Repeated rows are judged and returned as often as they occur.
    Other columns are ignored. Without pages that a given rule decides nothing is learned.
    """
    rules = GIVEN_RULES if rules is None else rules
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    words = url_words(F.col("host"), F.col("path"))
    index = mine_rules(urls.where(F.col("rule").isNotNull()).select(words.alias("words"), given.alias("verdict")))

    numbered = urls.withColumn("row", F.monotonically_increasing_id())
    spelled = numbered.select("*", F.explode_outer(F.when(F.col("rule").isNull(), words)).alias("word"))
    met = spelled.join(checked_broadcast(index, MAX_BROADCAST_WORDS), "word", "left")
    seen = met.groupBy("row", "page_id", "host", "path", "rule").agg(
        F.collect_set(F.when(F.col("rules").isNotNull(), F.col("word"))).alias("known"),
        F.flatten(F.collect_list("rules")).alias("candidates"),
    )
    fitting = F.filter("candidates", lambda rule: F.forall(rule["words"], lambda word: F.array_contains("known", word)))
    learned = F.array_max(fitting)["verdict"]
    return seen.select("page_id", "host", "path", "rule", F.coalesce(given, learned, F.lit(ALLOW)).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of the pages table."""
    return judge_urls(read_table(spark, data_dir, "pages"))
