import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import BpeCodec, MergeRules, encode_documents
from tillhouse.llm.tokenizing import LibraryEncoder, TokenizerFile, tokenizer_path
from tillhouse.llm.transducer import Transducer

WORD_ENDS, BYTE_LEVEL = TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎  ​　.,!'#<|=1aZéΣßİ̸́한가🙂",
    *[
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "  ",
        "ΟΔΟΣ",
    ],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(EDGE_CASE_FRAGMENTS),
    " ".join(EDGE_CASE_FRAGMENTS),
    "abc" * 20_000,
    *(generate_text(seed, 300) for seed in range(20)),
]
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
    ).map("".join),
    max_size=6,
)


@cache
def tools(name: str) -> tuple[Tokenizer, LibraryEncoder, MergeRules]:
    path = tokenizer_path(name)
    return (
        Tokenizer.from_file(path),
        LibraryEncoder(path),
        MergeRules(TokenizerFile(path)),
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400)
@given(texts=texts_strategy)
def test_pretokenization_merging_and_decoding_match_reference_tokenizer(name, texts):
    tokenizer, word_encoder, rules = tools(name)
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == ids
    assert list(map(rules.encode, texts)) == ids
    subsampled_ids = [token_ids[::2] for token_ids in ids]
    assert rules.decode(
        pa.array(subsampled_ids, pa.list_(pa.int32()))
    ) == tokenizer.decode_batch(subsampled_ids, False)


@pytest.mark.parametrize(
    ("name", "lexicon_words"), [(WORD_ENDS, 0), (WORD_ENDS, 10_000), (BYTE_LEVEL, 50)]
)
def test_codec_matches_reference_tokenizer_for_any_lexicon_size(
    spark, name, lexicon_words
):
    tokenizer = tools(name)[0]
    documents = table(spark, DOCUMENT_SCHEMA, enumerate(TEXTS))
    codec = BpeCodec.for_corpus(documents, tokenizer_path(name), lexicon_words)
    assert codec.lexicon.look_up(pa.array([" ba", " never"]))[0].tolist() == [
        lexicon_words > 0,
        False,
    ]
    results = documents.select(
        "text", codec.round_trip("text"), codec.decode(codec.encode("text"))
    ).collect()
    assert len(results) == len(TEXTS)
    for text, (ids, decoded), decoded_separately in results:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (
            decoded
            == decoded_separately
            == tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert name == WORD_ENDS or decoded == (text or "")


def test_decode_skips_null_and_unknown_ids():
    assert tools(WORD_ENDS)[2].decode(
        pa.array([None, [], [0, None, -5, 10**6, 1]])
    ) == ["", "", '! "']


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(1, "the"), (1, "the"), (None, None)])
    )
    encoded = (
        encode_documents(documents, tokenizer_path(WORD_ENDS))
        .orderBy("doc_id")
        .collect()
    )
    assert_input_columns_preserved(encoded)
    assert [(row.token_ids, row.n_tokens) for row in encoded] == [
        ([], 0),
        ([518], 1),
        ([518], 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            table(spark, DOCUMENT_SCHEMA, []), tokenizer_path(WORD_ENDS)
        ).collect()
        == []
    )


def test_unsupported_tokenizer_falls_back_to_full_text_encoding_or_raises(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    path = tmp_path / "tokenizer.json"
    spec["pre_tokenizer"]["add_prefix_space"], spec["model"]["ignore_merges"] = (
        True,
        True,
    )
    path.write_text(json.dumps(spec))
    text = "one,two\nthree"
    assert (
        LibraryEncoder(path).encode(pa.array([text]))[0].as_py()
        == Tokenizer.from_file(str(path)).encode(text).ids
    )
    with pytest.raises(ValueError, match="supported"):
        MergeRules(TokenizerFile(path))


words = st.text("abc", max_size=5).map(str.encode)


@settings(max_examples=200)
@given(st.dictionaries(words, st.lists(st.integers(0, 3), max_size=4)), st.lists(words))
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    query_words = [*lexicon, *extra_words]
    accepted, ids = Transducer.compile(lexicon).look_up(
        pa.array(query_words, pa.binary())
    )
    assert accepted.tolist() == [word in lexicon for word in query_words]
    assert ids.to_pylist() == [lexicon.get(word, []) for word in query_words]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    stems = {b"t": 1, b"w": 2, b"b": 3}
    suffixes = {b"alks": [7, 8], b"alked": [7, 9]}
    lexicon = {
        stem + suffix: [first, *rest]
        for stem, first in stems.items()
        for suffix, rest in suffixes.items()
    }
    (tmp_path / "lexicon.npy").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.mapped(tmp_path / "lexicon.npy")
    # Start and end states, plus one state after each of: the first letter, a, l, k, e and the last letter.
    assert transducer.states == 8
    assert transducer.look_up(pa.array(list(lexicon)))[1].to_pylist() == list(
        lexicon.values()
    )
