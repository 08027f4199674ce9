"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage works on all documents that the one before it kept. Its result is
written as Parquet to the shared folder and read again, so a lost executor costs
part of one stage and the work of a stage is never repeated by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm import byte_bpe, decontaminate, quality, secrets, simhash
from geofleet.session import run_dir
from geofleet.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4


def _with_size(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a stage changed texts, if the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are less likely than trusted text of their language."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.rate_documents(docs, model).where("accepted").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the row with the smallest doc_id; a null one comes last.

    Ids may be missing or repeated, so rows are told apart by a number of their own.
    It is written out with them, since Spark may number them differently another time.
    """
    written = run_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(written)
    numbered = spark.read.parquet(written)
    groups = simhash.near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), SHINGLE_WORDS, MAX_BITS)
    members = numbered.select("row", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    by_id = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    kept = members.groupBy("component_id").agg(F.min(by_id).alias("first")).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of the texts; drop documents that consist mostly of them."""
    return _with_size(decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by the name of their kind."""
    return _with_size(secrets.mask_secrets(docs, run_dir(spark, "secret-ledger")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.encode_and_decode(F.col("text"), vocabulary).alias("coded"))
    intact = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents table after all stages."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
