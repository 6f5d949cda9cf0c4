"""Each training-data operator applied to the tables of one folder.

Every function takes ``(spark, folder)``, reads whole Parquet tables from the
folder and returns one row per document, page or piece with the operator's
decision.  Texts are returned as SHA-256 digests; the operators themselves
return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagewise.llm import (
    captures,
    decontamination,
    filter_audit,
    line_dedup,
    near_dedup,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    url_filter,
    vector_codes,
)
from outagewise.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels the model never saw, so that
    accuracy can be measured on them.
    """
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(documents, model, ["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.GOOD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that every document repeats, and how many words they cover."""
    found = decontamination.find_benchmark_items(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and each policy's verdict for every document."""
    ledger = quality_rules.build_ledger(_table(spark, folder, "documents"), ["doc_id"])
    policies = quality_rules.POLICIES
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(policies["base"])).alias("base_failed"),
        quality_rules.passes(policies["v2"]).alias("kept"),
        quality_rules.passes(policies["v1"]).alias("kept_v1"),
        "failures",
        quality_rules.sole_failure(policies["v2"]).alias("only_failure"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    documents = _table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file(), keep=["doc_id"])
    return packing.pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    ).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 85 % alike."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word sequences that occur more than once."""
    cleaned = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after redacting private data."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file(), ["doc_id", "text"])
    edited = token_counts.count_after_edits(counted, tokenizer_file(), keep=["doc_id", "n_tokens"])
    return edited.select(
        "doc_id",
        "n_tokens",
        "n_edits",
        "n_tokens_after",
        "n_encoded_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, found by its URL and read back."""
    pages = _table(spark, folder, "pages")
    archives = scratch_path(spark, "archives")
    index = captures.CaptureIndex(captures.write_archives(pages, archives))
    return captures.read_records(index.locate(pages), archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of running them."""
    documents = _table(spark, folder, "documents")
    population = filter_audit.labelled_population(documents, _table(spark, folder, "labels"))
    return filter_audit.audit_filters(population, filter_audit.text_filters(documents))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every embedding, with its error and that of its label."""
    packed = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    return vector_codes.summed_by(packed.codes, "error", "label", "label_error").select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.sha2(vector_codes.codebook_text(packed.codebooks), 256).alias("codebooks_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % alike."""
    return ngram_join.join_similar(_table(spark, folder, "documents"), width=3, percent=90)


# Hosts and paths that people have decided on.
CURATED_URLS = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed.

    The curated rules come first.  The others are mined from the URLs that these
    decide, so that a URL is blocked if it looks like those that they block.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    mined = url_filter.mine_rules(url_filter.curated_labels(pages, CURATED_URLS))
    return url_filter.judge_urls(pages, CURATED_URLS, mined).select(
        "page_id", "host", "path", "rule", "verdict", F.array_join("matched", " ").alias("matched")
    )
