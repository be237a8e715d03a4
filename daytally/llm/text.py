"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.session import run_folder

# Words are the runs of characters between ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole(text: Column) -> Column:
    """The text itself, empty where it is NULL."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column, gap: str = SPACE) -> Column:
    """The words of a text in order; ``gap`` matches what stands between them."""
    return F.array_remove(F.split(whole(text), gap), "")


def word_count(text: Column, gap: str = SPACE) -> Column:
    return F.size(words(text, gap)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(whole(text), UPPER, LOWER)


def window_hashes(hashes: Column, size: int) -> Column:
    """A hash of each run of ``size`` neighbours in an array of 64-bit hashes.

    Hashes of short runs are joined into those of longer ones, so a run of 8
    takes 3 passes over the array. The result has one entry for each full run.
    """

    def grown(runs: Column, length: int, done: Column | None, covered: int, rest: int) -> Column:
        if rest & 1:
            done = runs if done is None else _joined(done, runs, covered)
            covered += length
        if rest == 1:
            return done
        return bound(_joined(runs, runs, length), lambda longer: grown(longer, length * 2, done, covered, rest >> 1))

    def windows(single: Column) -> Column:
        full = F.greatest(F.size(single) - (size - 1), F.lit(0))
        return F.slice(grown(single, 1, None, 0, size), 1, full)

    return bound(hashes, windows)


def _joined(left: Column, right: Column, distance: int) -> Column:
    shifted = F.slice(right, distance + 1, F.greatest(F.size(right), F.lit(1)))
    return F.zip_with(left, shifted, lambda a, b: F.xxhash64(a, b))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then read finished files instead of repeating the work, also
    after an executor is lost.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
