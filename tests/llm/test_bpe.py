import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmart.llm import bpe
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["word", "byte"])
def codec(request):
    tokenizer_json = Path(request.param).read_text("utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.Encoder(tokenizer_json),
        bpe.Decoder(tokenizer_json),
        request.param,
    )


def test_encode_and_decode_matches_reference_tokenizer(spark, codec):
    reference, _, _, path = codec
    rows = with_edge_case_rows([generate_text(1, 30_000)])
    ids_per_doc = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = reference.decode_batch(ids_per_doc, skip_special_tokens=False)
    expected = [
        (doc_id, len(ids), ids, text)
        for (doc_id, _), ids, text in zip(rows, ids_per_doc, texts)
    ]
    results = bpe.encode_and_decode(create_documents_df(spark, rows), path).collect()
    actual = [
        (doc_id, count, np.frombuffer(packed, "<u4").tolist(), text)
        for doc_id, count, packed, text in results
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_byte_bpe_round_trip_preserves_text(spark):
    rows = with_edge_case_rows([])
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), BYTE_BPE), BYTE_BPE
    ).collect()
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        bpe.encode_and_decode(create_documents_df(spark, []), BYTE_BPE).collect() == []
    )


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text("aAsStTÀÿ×µªßé'.,<|>!1 \n"))
def test_encoder_matches_reference_on_arbitrary_text(codec, text):
    reference, encoder, _, _ = codec
    ids = np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), "<u4")
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "-=.*", "가나é"])
def test_encoder_streams_long_word_with_bounded_state(codec, letters):
    reference, encoder, _, _ = codec
    word = "".join(random.Random(0).choices(letters, k=12_000))
    ids = []
    buffer_sizes = []
    for token_id in encoder.stream(word):
        ids.append(token_id)
        buffer_sizes.append(len(encoder.transducer.pending))
    assert ids == reference.encode(word, add_special_tokens=False).ids
    assert 0 < max(buffer_sizes) <= encoder.transducer.window < 2000


def test_lookahead_equals_longest_leftward_merge_chain():
    descending_merges = [
        (symbol, symbol + 1, 100 + symbol) for symbol in range(8, -1, -1)
    ]
    assert bpe.compute_required_lookahead(descending_merges) == 9
    assert bpe.compute_required_lookahead(descending_merges[::-1]) == 1
    transducer = bpe.MergeTransducer(descending_merges)
    assert (transducer.finish([*range(9)])[0], transducer.finish([*range(10)])[0]) == (
        0,
        100,
    )
    with pytest.raises(ValueError):
        bpe.compute_required_lookahead([(5, 1, 6), (1, 2, 5)])


def test_streaming_decoder_matches_reference_on_arbitrary_ids(codec):
    reference, _, decoder, _ = codec
    rng = random.Random(1)
    ids = [
        60_000,
        *(rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(3000)),
    ]
    assert "".join(decoder.stream([token_id] for token_id in ids)) == reference.decode(
        ids, skip_special_tokens=False
    )
    assert decoder.decode(pa.array([None], pa.binary())).to_pylist() == [""]


def test_readable_decoding_restores_normalized_words():
    tokenizer_json = Path(WORD_BPE).read_text("utf-8")
    ids = bpe.Encoder(tokenizer_json).encode(pa.array(["Café  한국어!"]))
    assert bpe.Decoder(tokenizer_json, readable=True).decode(ids).to_pylist() == [
        "café 한국어 ! "
    ]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(Path(WORD_BPE).read_text("utf-8"))
    with pytest.raises(ValueError):
        bpe.Encoder(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
