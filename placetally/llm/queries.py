"""The operators applied to the input tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.llm import (
    filter_audit, language_profiles, personal_data, piece_tokenizer, quality_rules, sequence_packing, similarity_join,
    vector_dedup, warc,
)
from placetally.sources.tables import read_table

#: Id that closes every packed document.
END_TOKEN = 1


def tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = read_table(spark, folder, "documents").select("doc_id", piece_tokenizer.encode(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(piece_tokenizer.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return pack_rows(read_table(spark, folder, "documents"))


def pack_rows(docs: DataFrame) -> DataFrame:
    pieces = sequence_packing.cut(docs, tokenizer_file("word_bpe_49k.json").decode(), END_TOKEN)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return sequence_packing.pack(checked)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document.

    Profiles are learned from four fifths of the documents, chosen by a hash
    of their id; ``held_out`` marks the rest, on which accuracy can be measured.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_profiles.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_profiles.predict(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def measure_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it passes the rules."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", quality_rules.measure(F.col("text")).alias("found")).select("doc_id", "found.*")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html")
    return warc.read_archives(archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return similarity_join.near_duplicates(read_table(spark, folder, "documents"), words=3, similar=90)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, by format and by context."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        """Spans as kind:start:end, by kind in its usual order, then start."""
        order = F.array(*map(F.lit, personal_data.KINDS))
        rows = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(rows, lambda r: F.concat_ws(":", r["kind"], r["start"], r["end"])), ",")

    return found.select(
        "doc_id", *(count_kind("known", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.concat("known", "learned")).alias("spans"),
    )


def count_kind(spans: str, kind: str):
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit(filter_audit.failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of nine tenths or more."""
    return vector_dedup.near_duplicates(read_table(spark, folder, "embeddings"))
