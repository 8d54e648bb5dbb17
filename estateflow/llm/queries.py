"""Jobs that apply the corpus operations to whole tables.

Every function takes the session and the folder with the tables and returns the result
for all rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.llm import (
    archives,
    decontamination,
    embeddings,
    jaccard,
    language,
    main_text,
    merkle,
    mixing,
    paragraphs,
    pieces,
    secrets,
    spelling,
    token_files,
)
from estateflow.session import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to, as counts and digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.encode_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", decontamination.words_in_passages().alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out | held_out.isNull()))
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return language.identify_language(docs, dictionaries).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind and their places."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed WARC archives and list the records that are read back."""
    target = archives.archive_folder(spark, f"{work_root(spark)}/estateflow")
    written = archives.write_archives(table(spark, folder, "pages"), target)
    return archives.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page and its length."""
    found = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 of their three-word shingles."""
    return jaccard.jaccard_components(table(spark, folder, "documents"), width=3, percent=90)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and list the documents that are read back."""
    target = f"{work_root(spark)}/estateflow/token-files/{uuid.uuid4().hex}"
    shards = token_files.write_token_files(table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents, paragraph by paragraph."""
    return paragraphs.repeated_passages(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents in which the sources weigh 5, 2, 1 and so on in turn."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1], most=3)
    once_more = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size") + once_more).alias("taken"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with their usual spelling, after one word in 31 has lost a letter."""
    words = spelling.count_words(table(spark, folder, "documents"), least=7, at_least=2, drop_one_in=31)
    return spelling.spelling_groups(words, times=10)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, and a check of a copy in which every third text is in lower case."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = docs.withColumn("copy", F.when(changed, lower).otherwise(F.col("text")))
    fields = ["doc_id", "source", "lang", "n_chars"]
    listed = merkle.manifest(docs, "lang", "doc_id", merkle.record_digest([*fields, "text"]), merkle.record_digest([*fields, "copy"]))
    listed = listed.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest().alias("proof_sha256"), merkle.fold().alias("folded_root"))
    return listed.withColumn("verified", F.col("folded_root") == F.col("root"))
