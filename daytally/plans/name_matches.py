"""Catalogue entries that unknown service and channel names most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A name may differ from its catalogue entry by one edit for every so many characters.
CHARS_PER_EDIT = 4
# Pieces of names that are looked up have these lengths; see unknown_pieces.
PIECE_LENGTHS = (2, 3)


def plain(name: Column | str) -> Column:
    """A name as it is compared: in lower case, without spaces at either end."""
    return F.lower(F.trim(name))


def allowed_edits(name: Column) -> Column:
    return F.floor(F.char_length(name) / CHARS_PER_EDIT).cast("int")


def _pieces(name: Column, length: Column, places: Column) -> Column:
    return F.transform(places, lambda at: F.struct(F.substring(name, at + 1, length).alias("piece"), at.alias("place")))


def unknown_pieces(name: Column) -> Column:
    """One piece more than a name may have edits, side by side.

    Each edit spoils one piece at most, so a catalogue name within reach has one
    of them unchanged, moved by no more places than there are edits. Pieces have
    two or three characters; a name too short for an edit is a piece itself.
    """
    edits = allowed_edits(name)
    length = F.floor(F.char_length(name) / (edits + 1)).cast("int")
    return _pieces(name, length, F.transform(F.sequence(F.lit(0), edits), lambda k: k * length))


def catalogue_pieces(name: Column) -> Column:
    """All pieces of a catalogue name, shorter ones at its end included."""
    places = F.sequence(F.lit(0), F.char_length(name))
    return F.array_distinct(F.concat(*[_pieces(name, F.lit(length), places) for length in PIECE_LENGTHS]))


def catalogue_matches(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``kind, name, match, distance, n_rows``: the nearest catalogue names of each name the catalogue lacks.

    Both inputs have ``kind`` and ``name``; NULL names are left out. ``distance``
    counts single characters inserted, deleted or replaced. Ties give a row each,
    and a name without any candidate has one row with NULL ``match``. Only names
    that share a piece at about the same place are compared.
    """
    known = catalogue.where("name IS NOT NULL").select("kind", "name").distinct()
    counted = facts.where("name IS NOT NULL").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    unknown = counted.join(known, ["kind", "name"], "left_anti")
    left = unknown.select("kind", "name", plain("name").alias("written")).select("*", F.inline(unknown_pieces(F.col("written"))))
    right = known.select("kind", F.col("name").alias("match"), plain("name").alias("listed")).select(
        "*", F.inline(catalogue_pieces(F.col("listed"))).alias("piece", "listed_place")
    )
    edits = allowed_edits(F.col("written"))
    pairs = left.join(right, ["kind", "piece"]).where(F.abs(F.col("place") - F.col("listed_place")) <= edits)
    near = (
        pairs.select("kind", "name", "match", "written", "listed").distinct()
        .withColumn("distance", F.levenshtein("written", "listed"))
        .where(F.col("distance") <= edits)
        .withColumn("nearest", F.rank().over(Window.partitionBy("kind", "name").orderBy("distance")))
        .where("nearest = 1")
    )
    return unknown.join(near.select("kind", "name", "match", "distance"), ["kind", "name"], "left").select(
        "kind", "name", "match", "distance", "n_rows"
    )
