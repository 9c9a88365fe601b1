"""Matching many search terms against many rows without a cross join.

A replay of logged searches must find, for each distinct term, the rows whose
searchable columns contain it.  Each term is looked up by one run of up to
three characters, the rarest that it contains: every row's text is cut into its
runs once, an equi-join gives the terms looked up by them, and the rows found
are then verified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ordering import stored

SEPARATOR = "\u0001"


# One row in this many tells which runs are rare.
_JUDGED = 20


def _runs(text: Column) -> Column:
    """Distinct runs of one, two and three characters in ``text``, which is read once for each length."""
    return F.array_distinct(F.concat(*[
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (1, 2, 3)]))


def match_terms(rows: DataFrame, key: str, columns: list[str], terms: DataFrame,
                keep: list[str] | None = None) -> DataFrame:
    """(key, term) for every row and non-empty term where one of ``columns``
    contains the term as a literal substring, ignoring case.

    ``terms`` has a ``term`` column; the match compares lower-cased text.
    ``keep`` names further columns of ``rows`` to return.
    """
    keep = keep or []
    text = F.lower(F.concat_ws(SEPARATOR, *[F.coalesce(F.col(c), F.lit("")) for c in columns]))
    term = F.col("term")
    wanted = stored(terms.select(F.lower("term").alias("term")).filter(term.isNotNull() & (term != ""))
                    .distinct().select("term", F.explode(_runs(term)).alias("run"))
                    .filter(F.char_length("run") == F.least(F.lit(3), F.char_length("term"))), "term-runs")
    # How rare a run is decides only where a term is looked up, never what is found.
    judged = rows.filter(F.pmod(F.xxhash64(key), F.lit(_JUDGED)) == 0)
    common = (judged.select(F.explode(_runs(text)).alias("run"))
              .join(wanted.select("run").distinct(), "run").groupBy("run").agg(F.count(F.lit(1)).alias("_rows")))
    lookup = stored(wanted.join(common, "run", "left").groupBy("term")
                    .agg(F.min(F.struct(F.coalesce("_rows", F.lit(0)), "run")).alias("_r"))
                    .select("term", F.col("_r.run").alias("run")), "term-lookup")
    carried = list(dict.fromkeys([key, *columns, *keep]))
    found = rows.select(*carried, F.explode(_runs(text)).alias("run")).join(lookup, "run")
    holds = reduce(Column.__or__, [F.coalesce(F.lower(F.col(c)).contains(term), F.lit(False))
                                   for c in columns])
    return found.filter(holds).select(key, *[c for c in keep if c != key], "term")
