"""Predefined queries that each apply one operator to a full table in a data directory and summarize its output."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.capture_index import url_prefix
from spendcast.llm.language import fit_language_model, identify_languages
from spendcast.llm.minhash import find_near_duplicates
from spendcast.llm.mixing import mix_sources
from spendcast.llm.nn_descent import find_embedding_duplicates
from spendcast.llm.packing import split_into_pieces, pack_pieces
from spendcast.llm.pseudonyms import pseudonymize
from spendcast.llm.repetition import evaluate_repetition
from spendcast.llm.settings import MIX, SHARDS, get_pseudonym_key
from spendcast.llm.sharding import assign_shards, document_size, build_links_by_key
from spendcast.llm.tables import load_corpus
from spendcast.llm.warc import find_captures, read_records, write_archive
from spendcast.session import checkpoint, new_run_dir


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating exact duplicates."""
    text_bytes = F.col("text").cast("binary")
    crc = F.coalesce(F.crc32(text_bytes), F.lit(0)).alias("text_crc32")
    columns = [
        "doc_id",
        document_size().alias("size"),
        crc,
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    ]
    manifest = checkpoint(load_corpus(spark, data_dir).select(*columns))
    assignments = assign_shards(
        manifest.drop("digest"), build_links_by_key(manifest, "digest"), SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(load_corpus(spark, data_dir))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(load_corpus(spark, data_dir, "embeddings"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the production mix, which is the same size as the corpus."""
    return mix_sources(load_corpus(spark, data_dir), MIX)


def flag_repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    evaluated = evaluate_repetition(load_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    spans = _format_spans(F.col("repeat_spans"), "start", "end").alias("repeat_spans")
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
        spans
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return find_near_duplicates(load_corpus(spark, data_dir))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third of the corpus."""
    docs = load_corpus(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 3 = 1")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replaced spans."""
    return pseudonymize(load_corpus(spark, data_dir), get_pseudonym_key()).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        _format_spans(F.col("replaced"), "kind", "start", "end").alias("spans"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look each one up in the capture index and read its record back."""
    pages = load_corpus(spark, data_dir, "pages")
    archive_dir = new_run_dir(spark, "archive")
    write_archive(pages, archive_dir, datetime.now(UTC))
    captures = find_captures(
        pages.select(url_prefix("url", "page_id").alias("prefix")), archive_dir
    )
    return read_records(captures, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
