"""Fill-in-the-middle examples: documents cut in three, the middle moved to the end.

A document is cut at two of its unit boundaries; a unit is a run of the
letters A-Z and a-z or any other single character.  Which documents are
changed, where they are cut and in which order their parts stand follows from
a hash of ``doc_id``, so a repeated run gives the same examples.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.boundaries import unit_boundaries

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("units", "first", "last")])


@F.arrow_udf(_CUTS)
def _cut_offsets(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units and the code-point offsets of two cuts, chosen by two draws among all boundaries."""
    found = []
    for value, a, b in zip(text, one.to_pylist(), other.to_pylist()):
        boundaries = unit_boundaries(value.as_py())
        first, last = sorted((a % len(boundaries), b % len(boundaries)))
        found.append((len(boundaries) - 1, boundaries.select(first), boundaries.select(last)))
    units, firsts, lasts = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (units, firsts, lasts)], ["units", "first", "last"])


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n_units, form, prefix_chars, middle_chars, output)`` for every row of ``docs (doc_id, text, ...)``.

    About ``percent`` of the documents are rearranged, ``suffix_first_percent``
    of those with the suffix in front.  The others stay plain, with NULL
    lengths, and so do empty texts and texts that hold one of the marks.  A
    NULL text counts as empty, a NULL ``doc_id`` as an empty one; repeated
    rows each give a row, and other columns are ignored.
    """
    one, other, changed, order = _draws(seed)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), one.alias("one"), other.alias("other"), changed.alias("changed"), order.alias("order"))
    rows = rows.withColumn("cut", _cut_offsets("text", "one", "other"))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked = marked | F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("changed") % 100 >= percent), PLAIN)
        .when(F.col("order") % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rows = rows.select("doc_id", "text", form.alias("form"), "cut.*")
    length = F.col("last") - F.col("first")
    part = lambda start, size: F.substring("text", (start + 1).cast("int"), size.cast("int"))
    parts = {
        "prefix": part(F.lit(0), F.col("first")),
        "middle": part(F.col("first"), length),
        "suffix": part(F.col("last"), F.char_length("text")),
    }
    joined = lambda *names: F.concat(*[x for name in names for x in (F.lit(MARKS[name]), parts[name])])
    changed = F.col("form") != PLAIN
    return rows.select(
        "doc_id",
        F.col("units").alias("n_units"),
        "form",
        F.when(changed, F.col("first")).alias("prefix_chars"),
        F.when(changed, length).alias("middle_chars"),
        F.when(F.col("form") == PREFIX_FIRST, joined("prefix", "suffix", "middle"))
        .when(F.col("form") == SUFFIX_FIRST, joined("suffix", "prefix", "middle"))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    part = F.split(output, "|".join(MARKS.values()), -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
