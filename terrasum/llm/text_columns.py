"""Text expressions shared by the operators that run on Spark functions alone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def fold_case(text: Column) -> Column:
    """A-Z in lower case and all other letters as they are; ``lower`` does that on pure ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column, gaps: str = r"[ \t-\r]+") -> Column:
    """Words between runs of ``gaps``; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")
