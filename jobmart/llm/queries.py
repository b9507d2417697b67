"""Queries that run each corpus operator on its full table, reporting texts and ids as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import (
    bpe,
    decontamination,
    exact_duplicates,
    licenses,
    near_duplicates,
    quality_classifier,
    quality_rules,
    substrings,
    token_counts,
    token_files,
    warc,
)
from jobmart.llm.minhash import MinHashConfig
from jobmart.llm.storage import create_temp_dir, get_tokenizer_path
from jobmart.llm.tables import read_corpus_table

BPE_TOKENIZER = "word_bpe_49k.json"
UNIGRAM_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    output_dir = create_temp_dir(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        get_tokenizer_path(BPE_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels, holding out the rest, and score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = quality_classifier.train_quality_model(docs, labels.where(~is_held_out))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back through the index, and return each record's metadata."""
    index = warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"), create_temp_dir(spark, "warc")
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap = decontamination.find_benchmark_overlap(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram model."""
    model = token_counts.UnigramModel.from_sentencepiece(
        get_tokenizer_path(UNIGRAM_VOCABULARY)
    )
    return token_counts.count_tokens(_read_documents(spark, data_dir), model)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), get_tokenizer_path(BPE_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence, and return a digest of each document's remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles, and keep the first of each group."""
    return near_duplicates.find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=4, percent=80)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest reference language, and ``kept`` flag."""
    return quality_rules.evaluate_quality(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document declares and the most restrictive category among them."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace, and keep the first of each group."""
    return exact_duplicates.find_exact_duplicate_groups(
        _read_documents(spark, data_dir)
    )
