"""Repair spelling variants of category values in the stored tables."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import lookup
from vigilant.plans.audits import CATEGORY_COLUMNS, VALUE_SETS
from vigilant.sources.tables import Tables, table_path, write_table

#: Spellings that count as an allowed value although they differ by more than case and accents.
SYNONYMS = {"status": {"canceled": "cancelled"}}


def plain_letters(text: str) -> str:
    """Without accents and case."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").casefold()


@cache
def _letters() -> tuple[str, str]:
    """All letters beyond ASCII that are an ASCII letter but for accent and case, and these letters."""
    pairs = [(chr(c), plain_letters(chr(c))) for c in range(128, sys.maxunicode + 1) if chr(c).isalpha()]
    pairs = [(c, plain) for c, plain in pairs if len(plain) == 1 and plain.isascii()]
    return "".join(c for c, _ in pairs), "".join(plain for _, plain in pairs)


def comparable(value: Column) -> Column:
    """A text without case, accents, zero-width characters, and Unicode white space at its ends."""
    visible = F.regexp_replace(value, r"[\u200B-\u200D\uFEFF]|\p{Mn}", "")
    trimmed = F.regexp_replace(visible, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.lower(F.translate(trimmed, *_letters()))


def repaired(column: str, value: Column) -> Column:
    """The allowed value that a spelling stands for; anything else as it is.

    Allowed values, which most rows have, are recognised before any text is taken apart.
    """
    known = {plain_letters(v): v for v in VALUE_SETS[column]} | SYNONYMS.get(column, {})
    return F.when(value.isin(VALUE_SETS[column]), value).otherwise(F.coalesce(lookup(known, comparable(value)), value))


def repair_category_values(t: Tables, target_root: str) -> DataFrame:
    """Write each table with repaired categories under ``target_root``; returns how many rows have each value.

    Other columns and the number of rows stay as they are, and repairing again changes nothing. A rerun replaces
    the tables.
    """
    reports = []
    for table in dict.fromkeys(name for name, _ in CATEGORY_COLUMNS):
        stored, columns = getattr(t, table), [c for name, c in CATEGORY_COLUMNS if name == table]
        if stored is None:
            continue
        write_table(stored.withColumns({c: repaired(c, F.col(c)) for c in columns}), table_path(target_root, table), "parquet")
        for c in columns:
            spellings = stored.groupBy(F.col(c).alias("stored")).agg(F.count(F.lit(1)).alias("n"))
            reports.append(spellings.groupBy(repaired(c, F.col("stored")).alias("value")).agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("stored") != repaired(c, F.col("stored")), F.col("n")).otherwise(0))
                .alias("repaired_rows")).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                                "value", "rows", "repaired_rows"))
    return reduce(DataFrame.unionByName, reports)
