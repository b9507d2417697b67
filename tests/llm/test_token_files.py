import numpy as np
import pytest
from tokenizers import Tokenizer

from jobmart.llm.token_files import TokenShard, read_token_files, write_token_files
from jobmart.runtime import get_shuffle_partitions
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)


@pytest.mark.parametrize(
    ("tokenizer", "end_id", "dtype"), [(WORD_BPE, 2, "<u2"), (BYTE_BPE, 70_000, "<u4")]
)
def test_files_contain_reference_token_ids_in_doc_id_order(
    spark, tmp_path, tokenizer, end_id, dtype
):
    rows = with_edge_case_rows(
        [generate_text(1, 30_000), *(generate_text(n, n) for n in range(40))]
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    manifest = write_token_files(
        create_documents_df(spark, rows[::-1]),
        str(tmp_path),
        tokenizer,
        end_id,
        shards=4,
    ).collect()
    (tmp_path / "shards" / "000001-of-a-failed-attempt.bin").write_bytes(b"\0\0")
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("position").collect()

    token_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (
            doc_id,
            [
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                end_id,
            ],
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        zip((row.doc_id for row in stored_rows), token_ids)
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()

    shards = sorted(manifest)
    shard_tokens = [
        np.fromfile(tmp_path / "shards" / f"{shard.name}.bin", dtype)
        for shard in shards
    ]
    assert len(shards) == 4 and np.concatenate(shard_tokens).tolist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]
    assert (
        TokenShard(tmp_path.as_uri(), shards[-1].name, dtype)[-1].tolist()
        == token_ids[-1]
    )


def test_shard_count_scales_with_input_at_constant_shard_size(spark, tmp_path):
    def write_and_get_shard_sizes(n_docs: int) -> list[int]:
        docs_df = create_documents_df(
            spark, [(doc_id, "word " * 196) for doc_id in range(n_docs)]
        )
        manifest_df = write_token_files(
            docs_df, str(tmp_path / str(n_docs)), WORD_BPE, 2, shard_bytes=4_000
        )
        return [shard.documents for shard in manifest_df.collect()]

    min_shards = get_shuffle_partitions(spark)
    assert (
        write_and_get_shard_sizes(4 * min_shards) == [4] * min_shards
        and write_and_get_shard_sizes(8 * min_shards) == [4] * 2 * min_shards
    )


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), WORD_BPE, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), str(tmp_path), WORD_BPE, 2)
