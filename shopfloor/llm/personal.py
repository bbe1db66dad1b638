"""Personal data in texts: fixed forms, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  They seed a bootstrap: the words around them become patterns, patterns
and identifiers score each other over the whole corpus, and identifiers of no
known form that stand where personal data usually stands are found as well.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.stored import Workspace

# Patterns are possessive and anchored at the start of a run of characters
# (or where the last match ended), so that long runs take linear time.
_LOCAL = r"A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED = "id"

# A run of identifier characters with a digit in it.
_CANDIDATE = rf"(?<![{_LOCAL}@])(?=[A-Za-z._%+@-]*+[0-9])[{_LOCAL}@]++"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

ROUNDS = 3
# An identifier is reported when its patterns score this high on average.
CONFIDENCE = 0.8


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"),
        "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _spans(docs: DataFrame) -> DataFrame:
    """Every match of every form, and every candidate, of every row of ``docs``.

    One row each: ``row`` numbers the rows of ``docs``, ``text_key`` tells texts
    apart, positions are in code points, ``before`` and ``after`` are the
    neighbouring words.  A row of ``docs`` without a match has one row with
    NULL ``kind``.  What lies between matches comes from a split by the same
    pattern; summing the lengths of gaps and matches gives the positions.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = []
    for kind, pattern in {**FORMS, LEARNED: _CANDIDATE}.items():
        gaps = F.transform(
            F.split("text", pattern, -1),
            lambda gap: F.struct(
                F.length(gap).alias("length"), F.substring(gap, 1, 40).alias("head"), F.substring(gap, -40, 40).alias("tail")
            ),
        )
        needle = {"email": "@", "phone": "+"}.get(kind)
        possible = F.contains("text", F.lit(needle)) if needle else F.col("digits")
        matches = F.when(possible, F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value")))
        found.append(F.struct(F.lit(kind).alias("kind"), matches.alias("matches")))
    order = Window.partitionBy("row", "kind").orderBy("place")
    last = r"(\S+)\s*\z"
    first = r"\A\s*(\S+)"
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
        .withColumns({"text_key": F.xxhash64("text"), "digits": F.col("text").rlike("[0-9]")})
        .select("row", "doc_id", "text_key", F.filter(F.array(*found), lambda f: F.size(f["matches"]) > 1).alias("found"))
        .select("row", "doc_id", "text_key", F.explode_outer("found").alias("found"))
        # The array stands alone before it is exploded, or every row would carry a copy of it.
        .select("row", "doc_id", "text_key", F.col("found.kind").alias("kind"), F.col("found.matches").alias("matches"))
        .select("row", "doc_id", "text_key", "kind", F.posexplode_outer("matches").alias("place", "match"))
        .withColumns(
            {
                "value": F.col("match.value"),
                "end": F.sum(F.col("match.gap.length") + F.coalesce(F.length("match.value"), F.lit(0))).over(order).cast("int"),
                "after": F.regexp_extract(F.lead("match.gap.head").over(order), first, 1),
                "before": F.regexp_extract("match.gap.tail", last, 1),
            }
        )
        .where("kind IS NULL OR value IS NOT NULL")
        .withColumn("begin", F.col("end") - F.length("value"))
        .select("row", "doc_id", "text_key", "kind", "begin", "end", "value", "before", "after")
    )


def _learn(spans: DataFrame, space: Workspace) -> DataFrame:
    """The values of unknown form that stand in the contexts of known personal data.

    A pattern is a word right before or after.  A pattern's score is the mean
    score of its distinct values, with one unknown value added, so that rare
    patterns stay below; a value's score is the mean of its patterns'.
    """
    sides = F.explode(F.array(F.concat(F.lit("< "), F.lower("before")), F.concat(F.lit("> "), F.lower("after"))))
    graph = spans.select("value", (F.col("kind") != LEARNED).cast("double").alias("seed"), sides.alias("pattern"))
    graph = space.save(graph.groupBy("value", "pattern").agg(F.max("seed").alias("seed")), "graph")
    scores = graph.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        patterns = graph.join(scores, "value").groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("weight"))
        scores = graph.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.avg("weight")).alias("score"))
        scores = space.save(scores, "scores")
    known = graph.where("seed = 1").select("value").distinct()
    return scores.where(F.col("score") >= CONFIDENCE).join(known, "value", "left_anti").select("value")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text_key, kind, begin, end)``: all personal data in ``docs (doc_id, text, ...)``.

    ``kind`` is ``email``, ``ip``, ``card``, ``phone`` or, for identifiers
    learned from context, ``id``; the latter never overlap the others.  Every
    row of ``docs`` appears; one without personal data (also with a NULL or
    empty text) has one row with NULL ``kind``.  Repeated rows are told apart
    by ``row``.  Other columns are not read.
    """
    space = Workspace(docs.sparkSession, "personal-data")
    valid = reduce(lambda out, kind: out.when(F.col("kind") == kind, _valid(kind, F.col("value"))), FORMS, F)
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    spans = _spans(docs).withColumn("valid", F.when(F.col("kind") == LEARNED, digits >= 4).otherwise(valid))
    # A candidate that touches a match of a fixed form is no identifier of its own.
    order = Window.partitionBy("row").orderBy("begin")
    backwards = Window.partitionBy("row").orderBy(F.desc("begin"))
    known = F.col("valid") & (F.col("kind") != LEARNED)
    spans = (
        spans.withColumns(
            {
                "reached": F.max(F.when(known, F.col("end"))).over(order),
                "next": F.min(F.when(known, F.col("begin"))).over(backwards),
            }
        )
        .withColumn(
            "valid",
            F.col("valid")
            & (
                (F.col("kind") != LEARNED)
                | ((F.coalesce("reached", F.lit(0)) <= F.col("begin")) & (F.coalesce("next", F.col("end")) >= F.col("end")))
            ),
        )
        .drop("reached", "next")
    )
    spans = space.save(spans, "spans")
    learned = _learn(spans.where("valid"), space).withColumn("learned", F.lit(True))
    return (
        spans.join(learned, "value", "left")
        .withColumn("kind", F.when(F.col("valid") & ((F.col("kind") != LEARNED) | F.col("learned")), F.col("kind")))
        .select("row", "doc_id", "text_key", "kind", "begin", "end")
    )


def span_lists(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` gathered by ``keys`` into one sorted array per text, ordered by kind, then position."""
    rank = reduce(lambda out, kind: out.when(F.col("kind") == kind[1], kind[0]), enumerate([*FORMS, LEARNED]), F)
    span = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "begin", "end", "kind"))
    return spans.groupBy(*keys).agg(F.array_sort(F.collect_list(span)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind, such as ``[email]``.

    All rows and columns stay; NULL texts stay NULL.  Where matches overlap,
    the first one names the whole stretch.
    """
    lists = span_lists(personal_spans(docs).where("kind IS NOT NULL"), "row", "doc_id", "text_key")
    lists = lists.select(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text"), "spans").distinct()
    lists = lists.withColumn("spans", F.array_sort(F.transform("spans", lambda s: F.struct(s["begin"], s["end"], s["kind"]))))
    text = F.col("d.text")
    masked = F.aggregate(
        F.col("s.spans"),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(
                span["begin"] >= done["at"],
                F.concat(done["out"], F.substring(text, done["at"] + 1, span["begin"] - done["at"]), F.lit("["), span["kind"], F.lit("]")),
            )
            .otherwise(done["out"])
            .alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("s.span_doc")) & (F.xxhash64(text) == F.col("s.span_text"))
    columns = [F.when(F.col("s.spans").isNotNull(), masked).otherwise(text).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(lists.alias("s"), same, "left").select(*columns)
