"""A pipeline that turns raw documents into token ids for training a language model.

Each stage takes the documents that the one before it kept, written as Parquet and read
again, so a job that was given a folder is taken up after its last complete stage. Columns
that a stage doesn't change pass through it, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.llm import decontamination, jaccard, language, pieces, secrets
from estateflow.llm.queries import table, tokenizer_file
from estateflow.session import checked_broadcast, cut_lineage, work_root
from estateflow.sources.saved_copy import materialise


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but ``doc_id`` and ``text`` in one, so that none clashes with a result."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(c) for c in docs.columns if c not in ("doc_id", "text")]).alias("own"))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from what an operation made of :func:`packed`."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("own")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; without labelled ones to learn from, keep all."""
    dictionaries = language.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    return unpacked(language.identify_language(packed(docs), dictionaries).where("accepted"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all near copies of a document but the one with the smallest doc_id, and rows that repeat it.

    Rows without a doc_id stay.
    """
    groups = jaccard.jaccard_components(docs, width=5, percent=80).where("doc_id is not null")
    groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    found = cut_lineage(groups.where("component_id < doc_id or rows > 1"))
    rest = docs.join(checked_broadcast(found.select("doc_id"))[0], "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("component_id = doc_id").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(packed(docs), table(spark, sf_dir, "benchmark"))
    return unpacked(found.where(F.size("passages") == 0), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    found = unpacked(secrets.find_secrets(packed(docs), redact=True), docs)
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with an end id."""
    coded = pieces.encode_decode(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result.

    The stages' results are kept in ``folder``, a new one if not given; those that are
    complete there already are not made again.
    """
    folder = folder or f"{work_root(spark)}/estateflow/corpus/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, f"{folder}/{name}", lambda stage=stage, docs=docs: stage(spark, docs, sf_dir))
    return docs
