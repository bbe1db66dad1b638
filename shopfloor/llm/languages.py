"""Language identification by multilingual mixture inference.

A document is read as a mixture: each stretch of text was written in one of
the known languages.  Expectation-maximisation estimates the proportions from
n-gram likelihoods, and a penalised likelihood decides how many languages the
document really holds, so that a quoted passage is told from a wrong guess.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.textbytes import Block, blocks

UNDETERMINED = "und"

GRAM = 4  # bytes in an n-gram
BUCKET_BITS = 15  # n-grams are counted in 2**15 hash buckets
STRETCH = 32  # consecutive n-grams that are taken to share a language
EM_STEPS = 12

# Letters and the bytes of non-ASCII characters count, A-Z as a-z; everything
# else separates words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Log-likelihood of every n-gram bucket by language; its size does not grow with the corpus."""

    languages: list[str]
    log_share: np.ndarray  # [bucket, language]
    log_prior: np.ndarray  # [language]


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of each n-gram that holds a letter; n-grams do not cross texts."""
    folded = _FOLD[block.data].astype(np.uint32)
    n = max(0, len(folded) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for k in range(GRAM):
        code = (code << np.uint32(8)) | folded[k : k + n]
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    keep = (row[:n] == row[GRAM - 1 :][:n]) & (code != np.uint32(0x20202020))
    bucket = (code[keep] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return bucket, row[:n][keep]


def fit_languages(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from ``labelled (doc_id, text, lang)``.

    About ``texts_per_language`` texts of each language are read (all, if there
    are fewer), chosen by hash; the prior counts all labelled rows.  Rows with NULL
    text or ``lang`` are left out.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(totals)
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    # A text takes part if its hash falls into its language's share of the hash range.
    wanted = F.create_map(*[F.lit(x) for lang in names for x in (lang, min(1.0, texts_per_language / totals[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < wanted[F.col("lang")] * (1 << 30))

    def count(batches) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            bucket, row = _grams(block)
            langs = np.array(block.rows.column("lang").to_pylist(), object)
            for lang in set(langs):
                found = np.bincount(bucket[(langs == lang)[row]], minlength=1 << BUCKET_BITS)
                sums[lang] = sums.get(lang, 0) + found
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at].astype(np.int64))],
                ["lang", "bucket", "n"],
            )

    grams = (
        chosen.select("text", "lang")
        .mapInArrow(count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((1 << BUCKET_BITS, len(names)), 0.5)
    number = {lang: i for i, lang in enumerate(names)}
    np.add.at(counts, (grams["bucket"].to_numpy(np.int64), grams["lang"].map(number).to_numpy(np.int64)), grams["n"].to_numpy(float))
    prior = np.array([totals[lang] for lang in names], float)
    return LanguageModel(
        names,
        np.log(counts / counts.sum(0, keepdims=True)).astype(np.float32),
        np.log(prior / prior.sum()),
    )


def _mixtures(likelihood: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, by EM over its stretches.

    ``firsts`` holds each text's first stretch, ``allowed`` the languages that
    each text may use.
    """
    lengths = np.diff(np.append(firsts, len(likelihood)))
    owner = np.repeat(np.arange(len(firsts)), lengths)
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(EM_STEPS):
        joint = likelihood * share[owner]
        total = joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint / np.maximum(total, 1e-300), firsts) / lengths[:, None]
    fit = np.log(np.maximum((likelihood * share[owner]).sum(1), 1e-300))
    return share, np.add.reduceat(fit, firsts)


def language_shares(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Shares ``[text, language]`` of the selected language set, and the size of that set."""
    bucket, row = _grams(block)
    texts = len(block.offsets) - 1
    # Stretches: up to STRETCH n-grams of one text; a text without any has one empty stretch.
    per_text = np.bincount(row, minlength=texts)
    stretches = np.maximum(1, -(-per_text // STRETCH))
    firsts = np.concatenate(([0], np.cumsum(stretches)[:-1]))
    before = np.concatenate(([0], np.cumsum(per_text)[:-1]))
    stretch = firsts[row] + (np.arange(len(row)) - before[row]) // STRETCH
    log_like = np.zeros((int(stretches.sum()), len(model.languages)))
    if len(bucket):
        begins = np.flatnonzero(np.diff(stretch, prepend=-1))
        # Neighbouring n-grams overlap, so their evidence is divided by n.
        log_like[stretch[begins]] = np.add.reduceat(model.log_share[bucket], begins) / GRAM
    log_like[firsts] += model.log_prior
    top = log_like.max(1, keepdims=True)
    likelihood = np.exp(log_like - top)

    full, _ = _mixtures(likelihood, firsts, np.ones((texts, len(model.languages))))
    order = np.argsort(-full, axis=1, kind="stable")
    best_share, best_score = np.zeros_like(full), np.full(texts, -np.inf)
    sizes = np.zeros(texts, np.int64)
    allowed = np.zeros_like(full)
    for size in range(1, len(model.languages) + 1):
        allowed[np.arange(texts), order[:, size - 1]] = 1
        share, fit = _mixtures(likelihood, firsts, allowed)
        score = fit - size * (1 + np.log(stretches))
        better = score > best_score
        if not better.any():
            break
        best_share[better], best_score[better], sizes[better] = share[better], score[better], size
    return best_share, sizes


def _has_letter(block: Block) -> np.ndarray:
    folded = _FOLD[block.data]
    ascii_letter = np.concatenate(([0], np.cumsum((folded >= 97) & (folded < 123))))
    found = ascii_letter[block.offsets[1:]] > ascii_letter[block.offsets[:-1]]
    for i in np.flatnonzero(~found):
        text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``n_languages``; other columns pass through.

    ``lang_pred`` has the largest share of the text among the selected
    languages (ties: first by name), ``score`` is that share and
    ``n_languages`` the size of the selected set.  A text that is NULL, empty
    or without a letter gets ``und``, 0 and 0, and so does every text under a
    model that has learned no language.  Columns of those names are replaced.
    """
    names = ["lang_pred", "score", "n_languages"]
    kept = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches, "text"):
            pred = np.full(block.rows.num_rows, UNDETERMINED, object)
            score, sizes = np.zeros(len(pred)), np.zeros(len(pred), np.int32)
            known = _has_letter(block)
            if model.languages and known.any():
                share, size = language_shares(block, model)
                pred[known] = np.array(model.languages, object)[share.argmax(1)][known]
                score[known], sizes[known] = np.clip(share.max(1), 0, 1)[known], size[known]
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array(pred, pa.string()), pa.array(score), pa.array(sizes)],
                [*block.rows.schema.names, *names],
            )

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("n_languages", T.IntegerType())]
    schema = T.StructType([*kept.schema.fields, *added])
    return kept.mapInArrow(run, schema)


def held_out(doc_id="doc_id"):
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
