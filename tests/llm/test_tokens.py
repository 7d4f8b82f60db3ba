"""Tests that token IDs match the reference tokenizer after packing and a storage round trip."""

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugehouse.llm.packing import (
    HarmonicPacking,
    DocumentPiece,
    pack_documents,
    explode_pieces,
)
from gaugehouse.llm.queries import packed_pieces, stored_token_ids
from gaugehouse.llm.token_shards import TokenShards
from gaugehouse.llm.tokens import Vocabulary, CachingWordEncoder
from gaugehouse.llm.wavelet import WaveletMatrix
from gaugehouse.llm.word_cache import WordCache
from tests.llm.support import (
    checksum,
    documents,
    random_text,
    read_sample_column,
    encode_with_end_token,
    tokenizer,
)
from tests.support import assert_rows_equal, create_df

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,!|'aZ7éΣİ北𠮷\0\x1c\x85\xa0́ 　",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoders(request):
    return CachingWordEncoder(Vocabulary.load(request.param, 0).definition), tokenizer(
        request.param
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    word_encoder, reference_tokenizer = encoders
    encoded = word_encoder.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert (
            encoded.row(i).tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("capacity, each_once", [(16, False), (1 << 20, True)])
def test_word_cache_reduces_recomputation_and_returns_correct_values(
    capacity, each_once
):
    def reverse_words(words):
        computed.extend(words.to_pylist())
        return pa.array(
            [word[::-1].encode() for word in words.to_pylist()], pa.binary()
        )

    cache = WordCache(capacity)
    requested = []
    computed = []
    rng = np.random.default_rng(1)
    for size in [*[4] * 200, 90, 4]:
        words = [f"word {number}" for number in np.unique(rng.zipf(1.3, size))]
        actual = cache.get(pa.array(words), reverse_words)
        assert actual.to_pylist() == [word[::-1].encode() for word in words]
        requested += words
    assert (
        len(computed) < len(requested)
        and (len(computed) == len(set(requested))) == each_once
    )


def test_boundary_sensitive_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load(BYTES, 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    modified_definition = json.dumps(definition)
    encoded = CachingWordEncoder(modified_definition).encode(pa.array([text]))
    assert (
        encoded.values.tolist()
        == Tokenizer.from_str(modified_definition).encode(text).ids
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300)), st.integers(12, 100), st.sampled_from([0, 0.1, 1])
)
def test_harmonic_packing_has_fixed_counts_per_class_and_preserves_tokens(
    lengths, capacity, slack
):
    docs = [
        DocumentPiece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    packing = HarmonicPacking(capacity, slack=slack)
    packed_tokens = []
    for size_class, pieces in packing.fill(docs):
        sizes = [len(piece.ids) for piece in pieces]
        assert min(sizes) > 0 and sum(sizes) <= capacity
        assert (
            size_class == packing.classes
            or [capacity // size for size in sizes] == [size_class] * size_class
        )
        assert all(piece.ids[0] == piece.start for piece in pieces)
        packed_tokens += [
            (piece.doc_id, token) for piece in pieces for token in piece.ids
        ]
    assert sorted(packed_tokens) == [
        (doc.doc_id, token) for doc in docs for token in doc.ids
    ]


def test_sample_corpus_is_fully_packed_with_little_padding(spark, data_dir):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, data_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    for doc_id, text in read_sample_column(data_dir, "documents", "text").items():
        ids = encode_with_end_token(WORDS, text, end_id=1)
        position = 0
        for piece in sorted(by_document[doc_id]):
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == checksum(ids[piece.start : position])
        assert position == len(ids)
    sequence_lengths = []
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.98 * 2048


def test_packs_partitions_independently_without_shuffle(spark, capsys):
    docs_df = documents(spark, [None, "", *(random_text(seed) for seed in range(30))])
    sequences_df = pack_documents(
        docs_df, Vocabulary.load(WORDS, 1), HarmonicPacking(capacity=64)
    )
    sequences_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        max(
            Counter(
                row.sequence_id for row in sequences_df.coalesce(1).collect()
            ).values()
        )
        == 1
    )
    empty_docs_df = explode_pieces(sequences_df).filter("doc_id < 2")
    assert_rows_equal(empty_docs_df, "length ids", [(1, b"\1\0\0\0")] * 2)


@pytest.mark.parametrize(
    "length, largest", [(1, 0), (511, 3), (512, 300), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_plain_array(length, largest):
    rng = np.random.default_rng(length)
    ids = rng.choice(rng.integers(0, largest + 1, 40), length)
    matrix = WaveletMatrix(WaveletMatrix.build(ids).planes, length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 1, largest + 1, 1 << 40, *ids.tolist()}:
        start, end = sorted(rng.integers(0, length + 1, 2))
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_token_shards_support_read_count_and_search(spark, tmp_path):
    rows = [(None, "no id"), (-3, None), (0, "a"), (0, "b")] + [
        (n, random_text(n)) for n in range(1, 40)
    ]
    docs_df = create_df(spark, rows[::-1], "doc_id long, text string")
    path = str(tmp_path / "shards")
    TokenShards.write(docs_df, Vocabulary.load(BYTES, 2), path, shard_tokens=900)
    shards = TokenShards(spark, path)
    corpus = [
        (token, doc_id, offset)
        for doc_id, text in rows
        for offset, token in enumerate(encode_with_end_token(BYTES, text, end_id=2))
    ]
    indexed_tokens = [(position, *entry) for position, entry in enumerate(corpus)]

    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 5
    stored_bytes = b"".join(
        row.ids for row in shards.documents().orderBy("start").collect()
    )
    assert np.frombuffer(stored_bytes, "<u4").tolist() == [
        token for token, _, _ in corpus
    ]
    assert_rows_equal(
        shards.count([2, 50_000]), "token occurrences", [(2, len(rows)), (50_000, 0)]
    )
    columns = "position token doc_id offset"
    assert_rows_equal(
        shards.occurrences(2),
        columns,
        [entry for entry in indexed_tokens if entry[1] == 2],
    )
    tokens_df = shards.tokens_at(
        [-1, 0, 1234, len(indexed_tokens) - 1, len(indexed_tokens)]
    )
    assert_rows_equal(
        tokens_df,
        columns,
        [indexed_tokens[0], indexed_tokens[1234], indexed_tokens[-1]],
    )


def test_sample_corpus_round_trips_across_range_partitions(
    spark, tiny_data_dir, as_if_large
):
    expected, start = [], 0
    for doc_id, text in read_sample_column(tiny_data_dir, "documents", "text").items():
        ids = encode_with_end_token(BYTES, text, end_id=2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_rows_equal(
        stored_token_ids(spark, tiny_data_dir),
        "doc_id start n_tokens ids_crc32",
        expected,
    )
