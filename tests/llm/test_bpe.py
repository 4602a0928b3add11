import hashlib
import json
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.bpe import Encoder, MergeTable, decode_tokens, encode_texts
from shoptrail.llm.vocabulary import resolve_tokenizer_path
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import to_sorted_tuples
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_dicts, create_texts_df

LOSSLESS_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path)


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_bpe_round_trip_matches_reference_tokenizer(
    spark, data_dir, documents, library
):
    expected = []
    for row, ids in zip(
        documents, reference_token_ids(library, [row["text"] for row in documents])
    ):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, path, library):
    docs = create_texts_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        dict.fromkeys(("token_ids", "decoded"), lit("mine"))
    )
    rows = collect_sorted_dicts(decode_tokens(encode_texts(docs, path), path))
    expected = reference_token_ids(library, EDGE_CASE_TEXTS * 2)
    assert [(row["token_ids"], row["n_tokens"]) for row in rows] == [
        (ids, len(ids)) for ids in expected
    ]
    assert [row["decoded"] for row in rows] == library.decode_batch(
        expected, skip_special_tokens=False
    )
    assert decode_tokens(encode_texts(docs.limit(0), path), path).isEmpty()


def test_readable_decoding_returns_normalised_words(spark, path):
    texts = ["unpronounceable zürich 汉字 🙂 , 4 2 <|endoftext|> 's", ""]
    rows = collect_sorted_dicts(
        decode_tokens(
            encode_texts(create_texts_df(spark, texts), path), path, readable=True
        )
    )
    assert [row["decoded"] for row in rows] == texts


def test_decoding_skips_null_and_unknown_ids(spark, path):
    df = create_dataframe(
        spark, [(None,), ([518, None, -1, 60_000, 512],)], "token_ids array<bigint>"
    )
    assert to_sorted_tuples(decode_tokens(df, path).select("decoded")) == [
        ("",),
        ("the</w> in",),
    ]


def test_lossless_tokenizer_matches_reference_and_round_trips(spark, documents):
    path = resolve_tokenizer_path(LOSSLESS_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        "a  b \n c\xa0 d <|endoftext|> It's ",
        *(row["text"] for row in documents),
    ]
    rows = collect_sorted_dicts(
        encode_texts(create_texts_df(spark, texts), path, with_decoded=True)
    )
    assert [row["token_ids"] for row in rows] == reference_token_ids(
        Tokenizer.from_file(path), texts
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert Encoder(path).encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("name", [queries.ENCODING_TOKENIZER, LOSSLESS_TOKENIZER])
def test_encoding_matches_reference_for_latin_and_sampled_unicode(name):
    encoder = Encoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    code_points = [*range(0x400), *range(0x400, 0xD800, 7), *range(0xE000, 0x20000, 7)]
    texts = [f"{c} A{c}b {c}{c}'S 1{c}." for c in map(chr, code_points)]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_encoding_matches_reference_for_very_long_word(encoder, library):
    text = "".join(random.Random(0).choices("aeinstrl", k=100_000))
    assert encoder.encode(pa.array([text])).to_pylist() == reference_token_ids(
        library, [text]
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aeo!. '"), min_size=1, max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_speculative_encoding_is_accepted_iff_correct(encoder, library):
    rng = random.Random(2)
    alphabets = ["a", "ha", "etaoinshr", "abcdefghijklmnopqrstuvwxyzéü", "!.*"]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 14)))
        for _ in range(20_000)
    ]
    candidates, accepted = encoder.speculate(pa.array(words))
    assert accepted.tolist() == [
        candidate == ids
        for candidate, ids in zip(
            candidates.to_pylist(), reference_token_ids(library, words)
        )
    ]
    assert 0.2 < accepted.mean() < 0.9


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab = [[0], [1]]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged_symbols := vocab[left] + vocab[right]) not in vocab and len(
            merged_symbols
        ) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged_symbols)

    def apply_merges(tokens: list[int]) -> list[int]:
        for left, right, merged_id in merges:
            while (left, right) in (pairs := list(pairwise(tokens))):
                index = pairs.index((left, right))
                tokens = [*tokens[:index], merged_id, *tokens[index + 2 :]]
        return tokens

    table = MergeTable(np.array(merges), len(vocab))
    assert table.can_occur.tolist() == [
        apply_merges(symbols) == [token] for token, symbols in enumerate(vocab)
    ]
    pairs = list(product(np.flatnonzero(table.can_occur).tolist(), repeat=2))
    encodings = [apply_merges(vocab[left] + vocab[right]) for left, right in pairs]
    assert [
        table.merge(vocab[left] + vocab[right]) for left, right in pairs
    ] == encodings
    assert table.stay_apart(*np.array(pairs).T).tolist() == [
        ids == list(pair) for ids, pair in zip(encodings, pairs)
    ]


@pytest.mark.parametrize("name", [queries.ENCODING_TOKENIZER, LOSSLESS_TOKENIZER])
@pytest.mark.parametrize(
    "part, kind",
    [("normalizer", "NFKC"), ("pre_tokenizer", "Whitespace"), ("decoder", "Fuse")],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, name, part, kind):
    spec = json.loads(Path(resolve_tokenizer_path(name)).read_bytes()) | {
        part: {"type": kind}
    }
    (tmp_path / name).write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="word ends"):
        Encoder(tmp_path / name)
