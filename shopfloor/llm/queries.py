"""Corpus jobs over a folder of tables, each a function of ``(spark, root)``.

They read one table, apply one operator with production parameters and return
a compact result with one row for each document, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontaminate, infilling, languages, licenses, neighbours, packing, pages, personal, prefixes, repeats, similar, tokenfiles, wordwise_bpe
from shopfloor.session import new_output_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 % similarity on four-word shingles."""
    return similar.similar_documents(_table(spark, root, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from labelled documents outside the held-out third."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", languages.held_out().alias("held_out"))
    model = languages.fit_languages(docs.where("NOT held_out"))
    found = languages.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "n_languages")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to a fifth of its words replaced."""
    return decontaminate.benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    spans = personal.personal_spans(_table(spark, root, "documents"))
    lists = personal.span_lists(spans, "row", "doc_id").withColumn(
        "known", F.filter("spans", lambda s: s["kind"] != personal.LEARNED)
    )
    label = lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return lists.select(
        "doc_id",
        *[count(kind) for kind in personal.FORMS],
        F.sha2(F.array_join(F.transform("known", label), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``vocabulary`` is a rank file; by default the multilingual one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = wordwise_bpe.read_ranks(path)
    decoded = wordwise_bpe.decode_ids(wordwise_bpe.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    found = pages.extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def license_texts(spark: SparkSession, root: str) -> DataFrame:
    """The licence, if any, that every document is or names in a line of its own."""
    return licenses.license_matches(_table(spark, root, "documents"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to compressed files and return what the files say about each.

    ``tokenizer`` is a tokenizer file; by default the byte-level one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    folder = new_output_dir(spark, "token-files")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_tokens(_table(spark, root, "documents"), path, folder)
    found = tokenfiles.read_tokens(spark, folder)
    return found.select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    return repeats.remove_repeats(_table(spark, root, "documents"), length=200)


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, with digests of the example and the restored text."""
    found = infilling.fill_in_middle(_table(spark, root, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restored_text("output", "form")).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1024 tokens.

    ``tokenizer`` is a tokenizer file; by default the byte-level one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, root, "documents"), path, size=1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The shared beginnings of ``conversations (conv_id)``, whose turns are ``turns (conv_id, turn, role, text)``.

    Each distinct sequence of first turns is named by its depth and the
    smallest conversation that begins so, and comes with the words saved if
    shared turns are processed once.
    """
    nodes, ends = prefixes.conversation_trie(turns, conversations)
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(prefixes.joined_ids(ends), "name", "left")
    counts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    none = F.sha2(F.lit("").cast("binary"), 256)
    return found.select(*[F.col(c).cast("bigint").alias(c) for c in counts], F.coalesce("ids_sha256", none).alias("ends_sha256"))
