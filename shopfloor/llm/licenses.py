"""License scan by canonical digests.

A text is brought to a canonical form, in which case, punctuation, copyright
lines and equivalent spellings no longer differ, and its digest is looked up
among the digests of known licences.  Only entire texts match: a whole
document, or whole lines of it, as licence notices usually stand.

``license_texts/`` has a folder for each licence with its text, in the wordings
in use, and the standard header for source files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings that licence texts use for the same word.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "per cent": "percent",
    "copyright holder": "copyright owner",
    "gnu gpl": "gnu general public license",
    "creative commons": "cc",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Identifier and text of common licences and of the notices that refer to them.
KNOWN_LICENSES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


# Where the terms end in texts that go on with advice on how to apply them.
TERMS_END = "END OF TERMS AND CONDITIONS"


def known_licenses() -> list[tuple[str, str]]:
    """``KNOWN_LICENSES`` and the stored texts, with and without what often stands around them."""
    known = list(KNOWN_LICENSES)
    for folder in files("shopfloor.llm").joinpath("license_texts").iterdir():
        for file in folder.iterdir():
            text = file.read_text(encoding="utf-8")
            texts = [text]
            if TERMS_END in text:
                terms = text[: text.index(TERMS_END)]
                texts += [terms, terms + TERMS_END]
            if folder.name.startswith("BSD-"):
                title = f"BSD {folder.name[4]}-Clause License\n"
                texts += [re.sub(r"(?m)^[0-9]\. ", "", text)]
                texts += [start + t for t in texts for start in ("All rights reserved.\n", title, title + "All rights reserved.\n")]
            known += [(folder.name, t) for one in texts for t in (one, one.replace("https:", "http:"), one.replace("http:", "https:"))]
    return known


def _canonical_lines(text: Column) -> Column:
    """The canonical text with its line breaks."""
    out = F.regexp_replace(F.lower(text), r"(?m)^[\s\p{P}]*+(?:copyright|©|\(c\))[\s:]*+(?:\(c\)|©)?\s*+(?:[0-9]{4}|by\b).*+$", " ")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    out = F.trim(F.regexp_replace(out, r" ?\n[ \n]*+", "\n"), F.lit(" \n"))
    for other, usual in EQUIVALENT.items():
        out = F.regexp_replace(out, rf"\b{other.replace(' ', '[ \\n]')}\b", usual)
    return out


def canonical(text: Column) -> Column:
    """The text as one line of lower-case words, without copyright lines, in one spelling."""
    return F.translate(_canonical_lines(text), "\n", " ")


def _look_up(known: dict[str, str]):
    """Finds the licence that a text is, and those that whole lines of it are."""
    size = min(map(len, known), default=1)
    heads = defaultdict(list)
    for text, name in known.items():
        heads[text[:size]].append((text, name))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, notices = [], []
            for lines in batch.column("lines").to_pylist():
                flat = lines.replace("\n", " ")
                found, at = set(), 0
                while True:
                    for text, name in heads.get(flat[at : at + size], ()):
                        if flat.startswith(text, at) and lines[at + len(text) : at + len(text) + 1] in ("", "\n"):
                            found.add(name)
                    at = lines.find("\n", at) + 1
                    if not at:
                        break
                whole.append(known.get(flat))
                notices.append(sorted(found - {whole[-1]} if "\n" in lines else found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(whole, pa.string()), pa.array(notices, pa.list_(pa.string()))],
                ["doc_id", "digest", "license_id", "notices"],
            )

    return run


def license_matches(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, digest, license_id, notices)`` for each row of ``docs (doc_id, text, ...)``.

    ``digest`` is the SHA-256 of the canonical text and ``license_id`` the
    licence whose text it is, if any.  ``notices`` lists, sorted, the licences
    of which one or more whole lines of the text, however broken, are the
    entire text, header or notice; a text of several lines that is a licence
    does not list that one again.  ``known (license_id, text)`` defaults to
    ``known_licenses()``; of several licences with one canonical text the
    first by name counts.

    NULL and empty texts, and those without a letter or digit, match nothing.
    Repeated rows stay; other columns are not read.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(known_licenses(), "license_id string, text string")
    known = known.select("license_id", canonical(F.col("text")).alias("canonical")).where("canonical <> ''")
    names = {r.canonical: r.license_id for r in known.groupBy("canonical").agg(F.min("license_id").alias("license_id")).collect()}
    lines = docs.select("doc_id", _canonical_lines(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("lines"))
    digest = F.sha2(F.translate("lines", "\n", " ").cast("binary"), 256)
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("digest", T.StringType()),
            T.StructField("license_id", T.StringType()),
            T.StructField("notices", T.ArrayType(T.StringType())),
        ]
    )
    return lines.select("doc_id", "lines", digest.alias("digest")).mapInArrow(_look_up(names), schema)
