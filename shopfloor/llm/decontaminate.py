"""Benchmark decontamination with spaced seeds, in DataFrame functions only.

A seed is a fixed mask over neighbouring words: the words it selects are
hashed, the others may differ.  A training text and a benchmark item whose
seeds agree are laid on top of each other at that place, and the words around
the hit are compared one by one, so that passages with replaced words are
found as well.  Items too short for a mask are looked up by all their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the words that count; the gaps ignore a replaced word.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 6))
SPAN = 8

# Words of the stretch that is compared around a hit.  It begins at the hit or,
# near the end of an item, up to STRETCH - SPAN words before it.
STRETCH = 13
BEFORE = STRETCH - SPAN

# Benchmark seeds that one pass over the corpus looks up; each takes some
# 200 bytes in the tables sent to every executor.
SEEDS_PER_PASS = 500_000


# Letters of scripts written without spaces; each is a word of its own.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]"


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; NULL gives an empty array.

    In scripts written without spaces every letter counts as a word.
    """
    lower = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    # The plain range goes first, as looking up a letter's script is slow.
    spaced = F.regexp_replace(lower, rf"(?=[\x{{E00}}-\x{{10FFFF}}])({_UNSPACED})", " $1 ")
    found = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def _places(table: DataFrame, key: str) -> DataFrame:
    """``(key, at, w0, w1, ...)``: every place of every text with the words around it.

    The word at the place itself is ``w{BEFORE}``; places beyond either end of
    the text hold 0.  Shifted copies of the word array are zipped, so that a
    place carries its own few words and not the whole text.
    """
    width = BEFORE + STRETCH
    fill = lambda n: F.array_repeat(F.lit(0).cast("bigint"), n)
    padded = table.select(key, F.concat(fill(BEFORE), word_hashes(F.col("text")), fill(STRETCH - 1)).alias("words"))
    length = F.size("words") - (width - 1)
    shifted = [F.slice("words", k + 1, length).alias(f"w{k}") for k in range(width)]
    return padded.where(length > 0).select(key, F.inline(F.arrays_zip(*shifted)))


def _seeds() -> list[Column]:
    """The seed of every mask laid at a place; NULL where a mask runs past the end."""
    at = lambda offset: F.col(f"w{BEFORE + offset}")
    return [
        F.when(at(SPAN - 1) != 0, F.xxhash64(F.lit(number), *[at(offset) for offset in mask]))
        for number, mask in enumerate(MASKS)
    ]


def _whole(length: int) -> Column:
    """The hash of the ``length`` words from a place on; NULL where the text ends before."""
    words = [F.col(f"w{BEFORE + k}") for k in range(length)]
    return F.when(words[-1] != 0, F.xxhash64(F.lit(-length), *words))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, n_hits, matched_percent)`` for every document that holds part of an item.

    ``docs (doc_id, text, ...)`` is read in full; other columns are not read.
    Both texts are laid on each other at every seed hit, and 13 words there (the
    whole item, if shorter) must agree in ``percent`` per cent of the places.
    ``n_hits`` counts such places and ``matched_percent`` is the best of them.

    Items of fewer than 8 words match only as they stand.  NULL and empty
    texts match nothing.
    Rows without ``doc_id`` are reported together under NULL; repeated rows
    and repeated items add hits, not rows.
    """
    words = [f"w{k}" for k in range(BEFORE + STRETCH)]
    laid = _places(benchmark, "item_id")
    # Where fewer than STRETCH words follow, the stretch begins earlier by the missing ones.
    missing = reduce(Column.__add__, [F.when(F.col(w) == 0, 1).otherwise(0) for w in words[BEFORE:]])
    # A short item has one seed, at its first word.
    first = F.col(f"w{BEFORE - 1}") == 0
    whole = [F.when(first & (F.col(f"w{BEFORE + n}") == 0), _whole(n)) for n in range(1, SPAN)]
    short = F.size(F.array_compact(F.array(*[F.when(F.col(f"w{BEFORE + k}") != 0, 1) for k in range(SPAN)])))
    lengths = sorted(r[0] for r in laid.where(first & (F.col(f"w{BEFORE + SPAN - 1}") == 0)).select(short).distinct().collect())
    known = laid.select(
        F.explode(F.array(*_seeds(), *whole)).alias("seed"), "item_id", F.least(missing, F.lit(BEFORE)).alias("back"), F.array(*words).alias("item")
    ).where("seed IS NOT NULL")
    passes = max(1, -(-known.count() // SEEDS_PER_PASS))

    seeds = [*_seeds(), *map(_whole, lengths)]
    places = _places(docs, "doc_id").withColumns({f"s{n}": seed for n, seed in enumerate(seeds)})
    found = []
    for number in range(passes):
        part = known if passes == 1 else known.where(F.pmod(F.xxhash64("seed"), F.lit(passes)) == number)
        hits = places
        for n in range(len(seeds)):
            looked_up = part.select(F.col("seed").alias(f"s{n}"), F.lit(True).alias(f"hit{n}")).distinct()
            hits = hits.join(F.broadcast(looked_up), f"s{n}", "left")
        hits = hits.where(" OR ".join(f"hit{n}" for n in range(len(seeds))))
        hits = hits.select("doc_id", F.array(*words).alias("words"), F.explode(F.array(*[f"s{n}" for n in range(len(seeds))])).alias("seed"))
        pairs = hits.join(F.broadcast(part), "seed")
        here = [(F.get("words", BEFORE - F.col("back") + k), F.get("item", BEFORE - F.col("back") + k)) for k in range(STRETCH)]
        agree = reduce(Column.__add__, [F.when((w == v) & (v != 0), 1).otherwise(0) for w, v in here])
        length = reduce(Column.__add__, [F.when(v != 0, 1).otherwise(0) for _, v in here])
        found.append(pairs.select("doc_id", "item_id", (agree * 100 / length).alias("matched")))
    return (
        reduce(DataFrame.unionAll, found)
        .where(F.col("matched") >= percent)
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("n_hits"), F.max("matched").alias("matched_percent"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold part of a benchmark item; their columns stay as they are."""
    leaks = benchmark_overlaps(docs, benchmark, percent).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
