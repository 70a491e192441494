import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_texts, generate_text
from tests.support.compare import assert_same_rows, to_rows
from tickerlake.llm import queries, token_files, tokenizing
from tickerlake.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tickerlake.llm.token_files import (
    TokenFileReader,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)


def encode(texts, tokenizer_path=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or queries.default_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in texts
    ]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokenizing.Encoder(spark, tokenizer_path, 2)
    for chunk in (make_edge_case_texts()[offset::3] for offset in range(3)):
        ids, bounds = encoder.encode(
            pa.array([(text or "").encode() for _, text in chunk])
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == encode(chunk, tokenizer_path)


def test_per_word_encoding_matches_tokenizer_on_random_unicode():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    rng = random.Random(0)
    rare_strings = [
        *map(chr, range(0x400)),
        "<|endoftext|>",
        "'s",
        "'LL",
        "\u2003",
        "ᄀ",
        "ᅡ",
    ]
    encode_text = tokenizing._make_text_encoder(tokenizer)
    common_chars = [*"abIJßé  .,!'\u030c"] * 150
    for _ in range(3000):
        text = "".join(rng.choices(rare_strings + common_chars, k=rng.randrange(30)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode_text(text.encode()), np.uintc).tolist() == ids


def test_token_files_round_trip_preserves_ids_and_order(spark, corpus, texts):
    encoded = encode(texts)
    starts = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, _), start, ids in zip(texts, starts, encoded)
    ]
    assert_same_rows(queries.packed_token_ids(spark, corpus), expected)


def test_bit_packing_round_trips_at_every_width():
    for width in range(1, 33):
        ids = np.append(
            np.random.default_rng(width).integers(2**width, size=100), 2**width - 1
        )
        packed = pack_bits(ids, width)
        assert len(packed) == -(-len(ids) * width // 8)
        assert (
            unpack_bits(packed, width, len(ids) - 3, 3 * width).tolist()
            == ids[3:].tolist()
        )


def test_token_files_use_minimum_bit_width_and_support_random_access(spark, tmp_path):
    texts = [(n, generate_text(n, 3 * n)) for n in range(40)]
    end_id = 70_000
    docs = documents(spark, texts)
    tokenizer_path = queries.default_tokenizer()
    encoded = [[*ids[:-1], end_id] for ids in encode(texts)]
    last_part = (
        write_token_files(docs, tmp_path, tokenizer_path, end_id, 50)
        .orderBy("part")
        .tail(1)[0]
    )
    with pa.OSFile(str(max(tmp_path.glob("*.tokens")))) as stream:
        reader = TokenFileReader(stream)
        assert reader.width == 17
        assert (
            reader.read(33, 181).tolist() == sum(encoded, [])[last_part.start :][33:181]
        )
    selected_df = read_token_files(spark, tmp_path, (7, 22)).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(selected_df, [(n, as_bytes(encoded[n])) for n in range(7, 23)])
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, tokenizer_path, end_id)
    with pytest.raises(ValueError, match="Not a token file"):
        TokenFileReader(pa.BufferReader(b"something else"))


def test_retried_write_task_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    def pack_on_second_attempt(ids, width):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return pack_bits(ids, width)

    monkeypatch.setattr(token_files, "pack_bits", pack_on_second_attempt)
    texts = [(n, generate_text(n, 20)) for n in range(2)]
    files_df = write_token_files(
        documents(spark, texts), tmp_path, queries.default_tokenizer(), 2
    )
    assert len(os.listdir(tmp_path)) == files_df.count() + 1
    stored_df = read_token_files(spark, tmp_path).select("doc_id", "token_ids")
    assert_same_rows(stored_df, enumerate(map(as_bytes, encode(texts))))


def test_segments_fill_sequences_and_contain_each_token_once(spark, corpus, texts):
    pending_docs = defaultdict(list)
    for (doc_id, _), ids in zip(texts, encode(texts)):
        pending_docs[doc_id, len(ids)].append(ids)
    position, remaining_ids, last_key = 0, [], -1
    for segment in (
        queries.packed_sequences(spark, corpus)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 4096)
        assert (
            0 < segment.length <= 4096 - segment.offset
            and segment.curve_key >= last_key
        )
        candidates = (
            [remaining_ids]
            if remaining_ids
            else pending_docs[segment.doc_id, segment.doc_tokens]
        )
        checksums = [zlib.crc32(as_bytes(ids[: segment.length])) for ids in candidates]
        ids = candidates.pop(checksums.index(segment.ids_crc32))
        assert segment.start == segment.doc_tokens - len(ids)
        position = position + segment.length
        remaining_ids = ids[segment.length :]
        last_key = segment.curve_key
    assert not remaining_ids and not any(pending_docs.values())


def test_packing_uses_single_shuffle_and_returns_sorted_output(
    spark, typical_corpus, capsys
):
    segments_df = queries.packed_sequences(spark, typical_corpus)
    segments_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    positions = [
        (segment.sequence_id, segment.offset) for segment in segments_df.collect()
    ]
    assert positions == sorted(positions)


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_clusters_documents_by_topic(spark):
    topics = [
        "apple pear plum fig",
        "iron zinc gold tin",
        "red blue green pink",
        "cat dog cow hen",
    ]
    rng = np.random.default_rng(0)
    texts = [(n, " ".join(rng.choice(topics[n % 4].split(), 80))) for n in range(120)]
    segments_df = pack_documents(
        documents(spark, texts), queries.default_tokenizer(), 2, 256
    )
    sequences = to_rows(assemble_sequences(segments_df, 7, 256).orderBy("sequence_id"))
    doc_order = list(dict.fromkeys(doc_id for row in sequences for doc_id in row[3]))
    assert len(list(itertools.groupby(doc_id % 4 for doc_id in doc_order))) <= 12
    encoded = encode(texts)
    n_padding = sequences[-1][2]
    expected = as_bytes(
        sum((encoded[doc_id] for doc_id in doc_order), []) + [7] * n_padding
    )
    assert b"".join(row[1] for row in sequences) == expected
    assert {len(row[1]) for row in sequences} == {4 * 256}
