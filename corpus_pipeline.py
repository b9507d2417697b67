"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, data_dir)``. All stages but the last preserve the input
columns and return the retained documents. Every stage returns an empty output for an empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import bpe, decontamination, near_duplicates, quality_rules, substrings
from jobmart.llm.columns import named
from jobmart.llm.minhash import MinHashConfig
from jobmart.llm.quality_rules import QualityRules
from jobmart.llm.queries import BPE_TOKENIZER
from jobmart.llm.storage import get_tokenizer_path
from jobmart.llm.tables import read_corpus_table
from jobmart.runtime import materialize, allocate_shared_dir, remove_owned_dir


def keep_good_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return quality_rules.drop_low_quality(docs, rules)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id.

    Keeps one row per id and drops null ids. Texts with no words never match and are retained.
    """
    return near_duplicates.drop_near_duplicates(
        docs, MinHashConfig(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and update ``n_chars``.

    All rows are retained, even if no words remain. Null texts stay null.
    """
    input_df = docs.select(
        "doc_id",
        "text",
        F.struct(*map(named, docs.drop("text").columns)).alias("others"),
    )
    columns = {
        name: F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    deduplicated_df = substrings.remove_repeated_passages(input_df, window=35)
    return deduplicated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Null texts and null ids are retained."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    ``bpe.decode`` converts the ids back to text. A null or empty text has no tokens.
    """
    return bpe.encode(docs, get_tokenizer_path(BPE_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_documents),
]


def run(
    spark: SparkSession, sf_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet between stages.

    Each intermediate output is deleted as soon as the next stage has finished.
    """
    *filter_stages, final_stage = (
        partial(stage, rules=rules) if stage is keep_good_documents else stage
        for _, stage in STAGES
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_dirs = []
    try:
        for stage in filter_stages:
            stage_dirs.append(allocate_shared_dir(spark, "stage"))
            stage(spark, docs, sf_dir).write.parquet(stage_dirs[-1])
            docs = spark.read.parquet(stage_dirs[-1])
            if len(stage_dirs) > 1:
                remove_owned_dir(spark, stage_dirs.pop(0))
        return materialize(final_stage(spark, docs, sf_dir))
    finally:
        for stage_dir in stage_dirs:
            remove_owned_dir(spark, stage_dir)
