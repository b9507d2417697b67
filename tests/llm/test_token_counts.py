import pytest
from tokenizers import Tokenizer, models

from jobmart.llm.storage import get_tokenizer_path
from jobmart.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.mark.parametrize("max_nodes", [10, 800_000])
def test_counts_match_reference_unigram_model(spark, model, max_nodes):
    min_score = min(model.scores.values())
    vocabulary = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
        *model.scores.items(),
    ]
    reference_model = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True)).model

    def count_reference_tokens(text: str | None) -> int:
        return (
            sum(
                len(reference_model.tokenize(f"▁{part}"))
                for part in text.replace("▁", " ").split(" ")
            )
            if text
            else 0
        )

    rows = with_edge_case_rows(
        [generate_text(1, 30_000), "Counting tokens is quick.\nCounting counts."]
    )
    actual = (
        count_tokens(create_documents_df(spark, rows), model, max_nodes)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, count_reference_tokens(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_trie_scores_shared_prefix_once_and_prefers_fewer_tokens_on_ties():
    trie = PrefixTrie(
        {"a": -1.0, "b": -1.0, "ab": -2.0, "abb": -9.0},
        byte_fallback=False,
        max_nodes=100,
    )
    assert list(map(trie.terminal, ["abab", "abb", "ab", "abé"])) == [
        (2, -4.0),
        (2, -3.0),
        (1, -2.0),
        (2, -21.0),
    ]
    assert len(trie.scores) == len(["", "a", "ab", "aba", "abab", "abb", "abé"])
