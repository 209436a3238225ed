"""Tests for byte-pair encoding, the token store and packing against reference tokenizers run on whole texts."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Regex, Tokenizer, pre_tokenizers

from rowferry.llm import queries, tokenizing
from rowferry.llm.batches import unpack_binary
from rowferry.llm.bpe import SPLIT_PATTERN, BytePairCodec, TokenMonoid
from rowferry.llm.hilbert import compute_hilbert_keys
from rowferry.llm.packing import (
    assemble_sequences,
    compute_curve_keys,
    pack_documents,
    pad_sequences,
)
from rowferry.llm.token_store import OrcLayout, read_shards, read_tokens, write_tokens
from rowferry.llm.tokenizing import encode_documents, load_vocabulary, find_word_offsets
from tests.helpers import to_multiset, table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    id_bytes,
    id_checksum,
    get_reference_token_ids,
    generate_text,
)

EDGE_CASE_CHARACTERS = "aAsté1 \t\n\r'.!\u00a0\u2003\u0085\u0301Σ日\x1c"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def monoid(ranks) -> TokenMonoid:
    return TokenMonoid(ranks)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), max_size=4))
def test_word_splitting_preserves_pre_tokenization(texts):
    content, offsets = unpack_binary(pa.array(texts, pa.string()))
    words = [
        bytes(content[start:end]).decode()
        for start, end in pairwise(find_word_offsets(content, offsets))
    ]
    by_word, by_text = (
        [p for part in parts for p in regex.findall(SPLIT_PATTERN, part)]
        for parts in (words, texts)
    )
    assert by_word == by_text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("rowferry.llm.tokenizing._MOST_WORDS", 500)
    rng = random.Random(5)
    vocabulary = load_vocabulary(spark, name)
    multiscript_characters = [*map(chr, range(0x600)), *" a" * 200]
    for characters in (
        EDGE_CASE_CHARACTERS,
        multiscript_characters,
        EDGE_CASE_CHARACTERS,
    ):
        texts = [
            "".join(rng.choices(characters, k=rng.randrange(30))) for _ in range(3000)
        ]
        ids, offsets = encode_documents(pa.array(texts), vocabulary, 7)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(name, texts, 7)
    assert isinstance(tokenizing._build_encoder(vocabulary), tokenizing.WordEncoder)


@pytest.mark.parametrize("change", ["added token", "split pattern"])
def test_custom_tokenizers_match_reference_ids(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    if change == "added token":
        tokenizer.add_tokens(["<think>", "of the"])
    else:
        split = pre_tokenizers.Split(
            Regex(rf" ?\p{{N}}{{1,3}}|{SPLIT_PATTERN}"), "isolated"
        )
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])
    tokenizer.save(str(tmp_path / "own.json"))
    text = "a <think> b of the year 2020"
    ids, _ = encode_documents(
        pa.array([text]), load_vocabulary(spark, "own.json", str(tmp_path)), 7
    )
    assert (
        ids.tolist()
        == [*tokenizer.encode(text).ids, 7]
        != get_reference_token_ids("byte_bpe_50k.json", [text], 7)[0]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaeinrst=0 ", max_size=40).map(str.encode), min_size=3, max_size=3
    )
)
def test_monoid_join_is_associative_and_matches_tiktoken(monoid, library, parts):
    left, middle, right = map(monoid.reduce, parts)
    joined = monoid.join(monoid.join(left, middle), right)
    assert joined == monoid.join(left, monoid.join(middle, right))
    assert not joined or list(joined) == library._encode_single_piece(b"".join(parts))


def test_merge_at_join_boundary_can_cascade_through_all_later_tokens():
    monoid = TokenMonoid({b"a": 0, b"aa": 1})
    assert monoid.join((0,), (1,) * 50) == (1,) * 50 + (0,)


def test_codec_matches_tiktoken_on_edge_case_texts(spark, library):
    codec = BytePairCodec(spark, load_vocabulary(spark, "byte_bpe_50k.tiktoken"))
    encoded_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", codec.encode().alias("ids")
    )
    assert to_multiset(encoded_df.withColumn("decoded", codec.decode())) == to_multiset(
        (n, id_bytes(library.encode_ordinary(text or "")), (text or "").encode())
        for n, text in make_edge_case_rows()
    )
    assert not documents(spark, []).select(codec.round_trip()).collect()
    invalid_ids_df = spark.sql("SELECT explode(array(NULL, X'FFFFFFFF')) AS ids")
    assert to_multiset(invalid_ids_df.select(codec.decode())) == to_multiset(
        [(b"",), (b"",)]
    )


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(spark, library):
    # After a letter or digit, "'s" is a separate pre-token, whereas a symbol is grouped with the apostrophe.
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"{character}'s" for character in characters[start::8])
        for start in range(8)
    ]
    rows = list(enumerate([*texts, " " * 50_000 + "x"]))
    codec = BytePairCodec(spark, load_vocabulary(spark, "byte_bpe_50k.tiktoken"))
    encoded_df = documents(spark, rows).select("doc_id", codec.encode())
    assert {
        n: ids == id_bytes(library.encode_ordinary(rows[n][1]))
        for n, ids in encoded_df.collect()
    } == {n: True for n, _ in rows}


def test_byte_pair_round_trip_on_sample(spark, corpus_dir, sample_texts, library):
    ids = {n: library.encode_ordinary(text) for n, text in sample_texts.items()}
    assert to_multiset(queries.byte_pair_round_trip(spark, corpus_dir)) == to_multiset(
        (
            n,
            len(ids[n]),
            hashlib.sha256(id_bytes(ids[n])).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in sample_texts.items()
    )


def test_sample_tokens_are_stored_in_doc_id_order(spark, corpus_dir, sample_texts):
    ids = get_reference_token_ids("byte_bpe_50k.json", sample_texts.values(), 0)
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(sample_texts, starts, map(len, ids), map(id_checksum, ids))
    assert to_multiset(queries.stored_token_ids(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_token_store_round_trip(spark, tmp_path, rows):
    write_tokens(
        documents(spark, rows),
        str(tmp_path),
        load_vocabulary(spark, "byte_bpe_50k.json"),
        0,
        shards=4,
    )
    sorted_rows = sorted(
        rows, key=lambda row: (-1 if row[0] is None else row[0], row[1] or "")
    )
    ids = get_reference_token_ids(
        "byte_bpe_50k.json", (text for _, text in sorted_rows), 0
    )
    expected = zip(
        (n for n, _ in sorted_rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert to_multiset(read_tokens(spark, str(tmp_path))) == to_multiset(expected)


def test_doc_id_lookup_skips_stripes_and_row_groups(spark, tmp_path):
    rng = random.Random(6)
    docs_df = documents(spark, [(2 * n, generate_text(rng, 40)) for n in range(8000)])
    layout = OrcLayout(stripe_bytes=64 << 10)
    write_tokens(
        docs_df,
        str(tmp_path),
        load_vocabulary(spark, "byte_bpe_50k.json"),
        0,
        shards=1,
        layout=layout,
    )
    (orc_file,) = map(orc.ORCFile, (tmp_path / "tokens").glob("*.orc"))
    assert orc_file.nstripes > 2 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)
    assert to_multiset(
        read_shards(spark, str(tmp_path)).select("first_id", "last_id", "documents")
    ) == to_multiset([(0, 15998, 8000)])

    def count_scanned_rows(doc_id: int) -> int:
        result_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert 1 <= count_scanned_rows(5000) <= 1000
    # An odd id falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5001) == 0


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def assert_contiguous(chunks, sequence_length):
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


def test_sample_is_packed_without_gaps(spark, corpus_dir, sample_texts):
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    assert_contiguous(chunks, 4096)
    ids = dict(
        zip(
            sample_texts,
            get_reference_token_ids("word_bpe_49k.json", sample_texts.values(), 2),
        )
    )
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == id_checksum(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {n: len(token_ids) for n, token_ids in ids.items()}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_packed_sequences_contain_every_token_exactly_once(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows),
        load_vocabulary(spark, "word_bpe_49k.json"),
        2,
        sequence_length=64,
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert_contiguous(chunks, 64)
    reassembled = defaultdict(bytes)
    for doc_index, chunk in zip(
        accumulate(chunk.start == 0 for chunk in chunks), chunks
    ):
        reassembled[doc_index, chunk.doc_id] += chunk.ids
    ids = get_reference_token_ids("word_bpe_49k.json", (text for _, text in rows), 2)
    assert to_multiset(
        (n, token_bytes) for (_, n), token_bytes in reassembled.items()
    ) == to_multiset(zip((n for n, _ in rows), map(id_bytes, ids)))
    sequences = sorted(assemble_sequences(packed_df).collect())
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        reassembled.values()
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    padding_by_size = {1: 0, 3: 5, 4: 0, 7: 1, 8: 0, 9: 0}
    sequences_df = table(
        spark, "ids binary", [(id_bytes([255] * size),) for size in padding_by_size]
    )
    expected = [
        (id_bytes([255] * size + [70_000] * pad_count), size)
        for size, pad_count in padding_by_size.items()
    ]
    assert to_multiset(
        pad_sequences(sequences_df, 70_000, sequence_length=8)
    ) == to_multiset(expected)


def test_documents_are_packed_contiguously_in_curve_key_order(spark, sample_texts):
    rows = [
        *list(sample_texts.items())[:150],
        (5000, "tie"),
        (4000, "tie"),
        (4500, None),
    ]
    ids = dict(
        zip(
            dict(rows),
            get_reference_token_ids("word_bpe_49k.json", dict(rows).values(), 2),
        )
    )
    curve_keys = {
        n: compute_curve_keys(
            np.array(token_ids, np.uint32), np.array([0, len(token_ids)]), 4, 1
        )[0]
        for n, token_ids in ids.items()
    }
    expected_order = sorted(ids, key=lambda n: (curve_keys[n], n))
    packed_df = pack_documents(
        documents(spark, rows), load_vocabulary(spark, "word_bpe_49k.json"), 2
    )
    offsets_df = packed_df.filter("start = 0").selectExpr(
        "doc_id", "sequence_id * 4096 + offset"
    )
    assert to_multiset(offsets_df) == to_multiset(
        zip(
            expected_order, accumulate((len(ids[n]) for n in expected_order), initial=0)
        )
    )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(7)
    topics = ["ta re mi no", "zu ver sch ung", "1 22 + =", "да не по ст"]
    docs_df = documents(
        spark, [(n, generate_text(rng, 400, topics[n % 4])) for n in range(200)]
    )
    first_chunks_df = pack_documents(
        docs_df, load_vocabulary(spark, "word_bpe_49k.json"), 2
    ).filter("start = 0")
    topic_order = [
        chunk.doc_id % 4
        for chunk in first_chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert (
        np.mean([previous == current for previous, current in pairwise(topic_order)])
        > 0.9
    )
