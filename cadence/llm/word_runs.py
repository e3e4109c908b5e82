"""Words and runs of words as native Spark columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z as a-z; none if it is null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), SEPARATORS), "")


def word_runs(df: DataFrame, words: str, k: int) -> DataFrame:
    """``df`` with a row for each run of ``k`` words: its place ``at`` and columns ``w0``, ``w1``...

    The column ``words`` goes. A row with fewer words stays once, with nulls.
    """
    n = F.size(words) - k + 1
    shifted = [F.slice(words, j + 1, F.greatest(n, F.lit(0))).alias(f"w{j}") for j in range(k)]
    rest = [c for c in df.columns if c != words]
    return df.select(*rest, F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run")).select(*rest, "at", "run.*")


def run_hash(k: int) -> Column:
    """The hash of a run that ``word_runs`` made."""
    return F.xxhash64(*[f"w{j}" for j in range(k)])
