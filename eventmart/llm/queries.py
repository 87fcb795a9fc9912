"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    near_duplicates,
    packing,
    quality,
    secrets,
    sentencepieces,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filters,
)
from eventmart.llm.components import stored
from eventmart.session import new_run_dir

#: Host, path and action of the rules for web pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Documents with this score or a higher one are taken as toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    target = new_run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, target).select(
        "doc_id", "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 ids."""
    pieces = packing.pack_documents(
        _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2
    )
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, decoded again, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = sentencepieces.encode_pieces(docs, model).drop("text")
    return sentencepieces.decode_pieces(pieces, model).select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("pieces").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document, of an edited copy, and its likeness to both neighbours.

    ``near_documents`` counts the other documents of the whole table with a fingerprint
    within 3 bits, for documents whose id is divisible by 20; it is NULL for others.
    """
    run = new_run_dir(spark, "simhash")
    prints = stored(simhash.compare_with_next(_table(spark, folder, "documents")), f"{run}/prints")
    searched = F.col("doc_id") % 20 == 0
    copies = prints.groupBy(F.col("fingerprint").alias("near")).agg(F.count("*").alias("copies"))
    near = simhash.near_fingerprints(prints.where(searched), prints).join(copies, "near").groupBy("fingerprint").agg(
        (F.sum("copies") - 1).alias("near_documents")  # each also finds itself
    )
    return prints.join(near, "fingerprint", "left").select(
        *prints.columns, F.when(searched, F.col("near_documents")).alias("near_documents")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of near-equal size; a document takes its bytes plus 16."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharding.contiguous_shards(sizes, "doc_id", "size", 40).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).drop("text")


def toxic_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels to learn from: all labelled documents but the held-out third."""
    return toxicity.labelled_texts(docs, labels.where(~held_out()))


def held_out() -> Column:
    """A third of the documents, chosen by a checksum of their id, to measure scores on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; from a score of 0.7 on it is taken as toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.score_toxicity(docs, toxic_examples(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence",
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, rules).drop("url")


def link_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a similarity of 0.9 or more in three-word shingles."""
    docs = _table(spark, folder, "documents")
    return near_duplicates.near_duplicate_groups(docs, words=3, percent=90).drop("text_hash")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in each document, and where all of them are."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(number, secrets.PATTERNS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
