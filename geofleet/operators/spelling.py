"""Words that a search may have meant, despite typing errors.

A search word that allows k edits is cut into k + 1 pieces. k edits can't touch all of
them, so one piece is left whole in any word within reach, moved by k places at most.
Name words are indexed by the pieces they could hold for a search word of each near
length, a number that doesn't depend on how long a word is. Only pairs that share a
piece are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.functions.text import tokens

MOST_EDITS = 2


def allowed_edits(length: Column) -> Column:
    """None for words of one or two letters, one up to five letters, two for longer ones."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(MOST_EDITS)


def _piece(length: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of one of the pieces of a word of this length; the last takes what is left."""
    edits = allowed_edits(length)
    size = F.floor(length / (edits + 1)).cast("int")
    return number * size, F.when(number == edits, length - edits * size).otherwise(size)


def _search_pieces(words: DataFrame) -> DataFrame:
    length = F.length("search_word")
    numbered = words.select("search_word", length.alias("length"), F.explode(F.sequence(F.lit(0), allowed_edits(length))).alias("number"))
    start, size = _piece(F.col("length"), F.col("number"))
    return numbered.select("search_word", "length", "number", F.substring(F.col("search_word"), start + 1, size).alias("piece"))


def _name_pieces(words: DataFrame) -> DataFrame:
    """Every piece that a search word within reach could share with each name word."""
    own = F.length("name_word")
    lengths = words.withColumn("length", F.explode(F.sequence(own - MOST_EDITS, own + MOST_EDITS))).where("length > 0")
    lengths = lengths.where(F.abs(F.col("length") - F.length("name_word")) <= allowed_edits(F.col("length")))
    numbered = lengths.withColumn("number", F.explode(F.sequence(F.lit(0), allowed_edits(F.col("length")))))
    start, size = _piece(F.col("length"), F.col("number"))
    moved = numbered.withColumn("moved", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))).withColumn("start", start + F.col("moved")).withColumn("size", size)
    inside = (F.abs("moved") <= allowed_edits(F.col("length"))) & (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("name_word"))
    return moved.where(inside).select(
        "name_word", "readings", "length", "number", F.substring(F.col("name_word"), F.col("start") + 1, F.col("size")).alias("piece")
    )


def did_you_mean(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Name words near each word searched for: search_word, name_word, edits, readings.

    An edit adds, drops or replaces one letter. ``readings`` counts the readings
    whose sensor name has the word.
    """
    searched = requests.select(F.explode(tokens("query_text")).alias("search_word")).distinct()
    # Names repeat in most readings, so they are counted before they are cut into words.
    names = readings.groupBy("sensor_name").agg(F.count("*").alias("n"))
    named = names.select(F.explode(F.array_distinct(tokens("sensor_name"))).alias("name_word"), "n")
    named = named.groupBy("name_word").agg(F.sum("n").alias("readings"))
    pairs = _search_pieces(searched).join(_name_pieces(named), ["length", "number", "piece"]).select("search_word", "name_word", "readings").distinct()
    edits = F.levenshtein("search_word", "name_word", MOST_EDITS)
    near = pairs.withColumn("edits", edits).where((F.col("edits") >= 0) & (F.col("edits") <= allowed_edits(F.length("search_word"))))
    return near.select("search_word", "name_word", "edits", "readings")
