"""The text operators applied to whole tables, one function of (spark, data folder) each.

Each function reads ``<folder>/<table>.parquet``, runs one operator with its usual
parameters on all rows, and reports figures and digests of what it returned, so that two
runs are easy to compare.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.byte_encoding import decode_bytes, encode_bytes, read_ranks
from layerhouse.llm.chat_format import format_conversations, read_conversations
from layerhouse.llm.context_tree import score_texts
from layerhouse.llm.lexical_search import search
from layerhouse.llm.line_quality import clean_lines
from layerhouse.llm.merkle_manifest import fold, prove_rows, row_digest, siblings_digest
from layerhouse.llm.neighbour_graph import nearest_neighbours
from layerhouse.llm.ngram_join import join_similar
from layerhouse.llm.page_text import extract_text
from layerhouse.llm.piece_encoding import decode_texts, encode_texts, read_model
from layerhouse.llm.secret_scan import find_secrets
from layerhouse.llm.source_mixing import length_odds, mix_sources
from layerhouse.llm.staging import limit_batches, new_folder, stored
from layerhouse.llm.warc_archive import read_archives, write_archives

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_model() -> bytes:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3 to 1 to 2 in turn, takes of each document.

    Long documents are likelier to be taken than short ones of their source.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(documents, odds_ratio=length_odds(F.col("text")))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"]
    return judged.select("doc_id", *(f"quality.{name}" for name in figures))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        _sha256(listed(base)).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("token"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_similar(_table(spark, folder, "documents"), n=3, percent=90)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = piece_model()
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return decode_texts(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    encoded = encode_bytes(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")

    @F.arrow_udf("string")
    def packed_sha256(arrays: pa.Array) -> pa.Array:
        """Digest of ids as little-endian unsigned 32-bit integers."""
        packed = arrays.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(arrays.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array([hashlib.sha256(part).hexdigest() for part in np.split(packed, ends)[:-1]], pa.string())

    return decode_bytes(encoded, ranks).select(
        "doc_id",
        F.size("byte_ids").cast("long").alias("n_tokens"),
        packed_sha256("byte_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a manifest of all, and whether its text still fits its proof.

    To show that changes are found, the texts of about half the documents are checked without
    their line feeds.
    """
    documents = _table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, text).alias("checked")
    )
    proven = prove_rows(leaves, "leaf", "source", "doc_id").withColumn("folded_root", fold(F.col("checked"), F.col("proof")))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted texts."""
    chats = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold when they are read back.

    A revisit has no payload of its own, so its length is that of the page it refers to.
    """
    pages = _table(spark, folder, "pages")
    path = new_folder(pages, "archives")
    write_archives(pages, path)
    page = F.regexp_extract("id", r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = stored(
        read_archives(spark, path).select(
            page.alias("page_id"),
            F.octet_length("payload").cast("long").alias("own_bytes"),
            F.when(F.col("type") == "response", F.sha1("payload")).alias("own_digest"),
            F.col("type").alias("record_type"),
            F.regexp_extract("refers_to", r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias("refers_to"),
        ),
        "archived",
    )
    responses = records.where("record_type = 'response'")
    shared = responses.join(records.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
    # Written first, so that the revisits of one page can be split among tasks in the join.
    full = stored(
        shared.groupBy(F.col("page_id").alias("refers_to")).agg(F.max(F.struct("own_bytes", "own_digest")).alias("full")),
        "archived-shared",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = records.where("record_type != 'response'").join(full, "refers_to", "left")
    return (
        responses.withColumn("payload_bytes", F.col("own_bytes"))
        .withColumn("payload_digest", F.col("own_digest"))
        .select(columns)
        .union(
            revisits.withColumn("payload_bytes", F.col("full.own_bytes"))
            .withColumn("payload_digest", F.col("full.own_digest"))
            .select(columns)
        )
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(documents.withColumn("held_out", held_out), ~F.col("held_out")).select(
        "doc_id",
        "held_out",
        "scored.n_tokens",
        "scored.n_known",
        "scored.train_tokens",
        F.col("scored.unigram_score").alias("base_score"),
        "scored.score",
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
