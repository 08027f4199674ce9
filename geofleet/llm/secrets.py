"""Secret scans over a ledger of file contents.

Every version of every file is addressed by the SHA-256 of its content (a blob).
The ledger records which blobs were scanned under which version of the rules, with
what they hold. A scan reads only blobs that the ledger lacks for the current
rules, adds them to it, and joins the findings back to all paths with that content.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.session import run_dir
from geofleet.sources.tables import read_table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A private key from its BEGIN line to its END line. Where that is missing, the key is what follows
# in long base64 runs, with a shorter last one if it is padded or ends its line. Between runs there may be
# line ends, also escaped ones, and the quotes and signs of source code around them.
BREAK = r"""(?:[\s"'+,;#*>|]|\\{1,4}[nrt])*+"""
KEY_HEADERS = rf"(?:{BREAK}(?:Proc-Type|DEK-Info):\x20*[^\s\\\"']++)*+"
KEY_RUNS = rf"""(?:{BREAK}[A-Za-z0-9+/]{{32,}}+={{0,2}}+)++(?:{BREAK}[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\r\n\\"']|$)))?+"""
TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
PRIVATE_KEY = rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{TO_END}|{KEY_HEADERS}{KEY_RUNS})?+"
# Kind: the pattern, the group whose length counts, and its shortest length.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (PRIVATE_KEY, 0, 1),
}
# Names the rules in the ledger; it changes with any of them.
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:12]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _matches(text: Column, kind: str) -> Column:
    """Spans (code points, end exclusive) of a rule's leftmost non-overlapping matches that are long enough."""
    pattern, group, least = RULES[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The texts between matches and the matches themselves add up to each match's place.
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(
        F.slice(between, 1, F.size(whole)).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(counted, F.length).alias("counted"),
    )

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        span = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end")))
        spans = F.when(step["counted"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(steps, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as (kind, start, end), by start and then in the order of RULES. Null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    order = {kind: n for n, kind in enumerate(RULES)}
    found = F.concat(*(_matches(text, kind) for kind in RULES))
    ranked = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"),
        F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), s["kind"]).alias("rank"),
        s["kind"].alias("kind"), s["end"].alias("end"),
    ))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPANS)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The scanned blobs (blob_id, rule_version, spans); none if nothing was written yet."""
    schema = f"blob_id string, spans {SPANS}, rule_version string"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def scan_new_blobs(versions: DataFrame, ledger: str) -> None:
    """Scan the contents that the ledger lacks for the current rules, and add them to it.

    ``versions`` has a column ``content``. Copies are one blob and scanned once.
    """
    spark = versions.sparkSession
    blobs = versions.select(F.sha2(F.coalesce("content", F.lit("")), 256).alias("blob_id"), "content")
    known = read_ledger(spark, ledger).where(F.col("rule_version") == RULE_VERSION).select("blob_id")
    unseen = blobs.join(known, "blob_id", "left_anti").groupBy("blob_id").agg(F.first("content").alias("content"))
    scanned = unseen.select("blob_id", secret_spans(F.col("content")).alias("spans"))
    scanned.withColumn("rule_version", F.lit(RULE_VERSION)).write.mode("append").partitionBy("rule_version").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str) -> DataFrame:
    """(path, blob_id, spans) for every row of ``versions`` (path, content), after scanning what is new."""
    scan_new_blobs(versions, ledger)
    findings = read_ledger(versions.sparkSession, ledger).where(F.col("rule_version") == RULE_VERSION)
    # A blob that two runs scanned at the same time is in the ledger twice, with equal findings.
    findings = findings.groupBy("blob_id").agg(F.first("spans").alias("spans"))
    paths = versions.select("path", F.sha2(F.coalesce("content", F.lit("")), 256).alias("blob_id"))
    return paths.join(findings, "blob_id").select("path", "blob_id", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: numbers by kind, and all places as text. A ledger may be kept between runs."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")), ledger or run_dir(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def mask_text(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by ``[kind]``; overlapping secrets become one mask."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mask = F.concat(state["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], mask).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """All documents (doc_id, text, ...) with their secrets masked in ``text``; other columns stay.

    Only documents with findings meet them in a join on the blob; it is an outer
    join, so none is lost. A null text stays null.
    """
    found = find_secrets(docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")), ledger)
    hits = found.where(F.size("spans") > 0).select("blob_id", "spans").distinct()
    # Packed, so that no column of the documents can clash with those of the findings.
    packed = docs.select(F.struct("*").alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob_id"))
    masked = mask_text(F.col("doc.text"), F.coalesce("spans", F.array().cast(SPANS))).alias("text")
    return packed.join(hits, "blob_id", "left").select(*(masked if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
