from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    WORD_BPE,
    replace_random_words,
    create_documents_df,
    generate_text,
    split,
)

QUESTION = generate_text(90, 20)
PASSAGE = generate_text(91, 60)
DOCUMENTS = [
    (1, generate_text(1, 200)),
    (1, generate_text(1, 200)),
    (2, replace_random_words(generate_text(1, 200), 1, 1)),
    (3, generate_text(3, 200).upper()),
    (4, f"{generate_text(4, 96)}\n{PASSAGE}"),
    (5, f"{PASSAGE}\n{generate_text(5, 96)}"),
    (6, f"{generate_text(6, 96)} {QUESTION}"),
    (7, generate_text(7, 30_000)),
    (8, None),
    (9, ""),
    (None, generate_text(10, 100)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_documents_df(spark, DOCUMENTS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_documents_df(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_text(spark, data_dir):
    reference_tokenizer = Tokenizer.from_file(WORD_BPE)
    expected_texts = {
        1: generate_text(1, 200),
        4: generate_text(4, 96),
        5: generate_text(5, 96),
        7: generate_text(7, 30_000),
    }
    expected = {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in encoded
    ) == [*expected.items()]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/stage-*"))


def test_passage_removal_updates_n_chars_and_preserves_schema(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    rows = cleaned_df.collect()
    assert cleaned_df.dtypes == docs_df.dtypes and len(rows) == len(DOCUMENTS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert [len(split(row.text)) for row in rows if row.doc_id == 4] == [96]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
