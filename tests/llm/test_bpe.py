import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marginbook.llm.arrays import counts_to_offsets
from marginbook.llm.bpe import Vocabulary, decode, encode, encode_and_decode
from marginbook.llm.merge_tree import GAP, Merges
from marginbook.llm.queries import VOCABULARY_FILE, token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    make_random_text,
    count_python_operators,
    table,
)
from tests.support import read_rows

BYTE_FILE = "byte_bpe_50k.json"
vocabulary = cache(Vocabulary)


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def naive_bpe_merge(piece, rules):
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(piece, piece[1:]))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        piece = [*piece[:index], rules[rank][2], *piece[index + 2 :]]
    return piece


def test_merge_tree_merges_leftmost_lowest_rank_pair_first():
    rules = [
        (3, 0, 7),
        (0, 0, 3),
        (0, 1, 4),
        (3, 3, 5),
        (1, 4, 6),
        (4, 2, 8),
        (2, 7, 9),
        (8, 8, 10),
    ]
    rng, merges = random.Random(1), Merges(rules)
    pieces = [rng.choices(range(3), k=rng.randrange(20)) for _ in range(900)] + [
        [0] * 257,
        [0, 1, 2] * 40,
    ]
    expected = [naive_bpe_merge(piece, rules) for piece in pieces]
    assert [
        [symbol for symbol in merges.merge_piece(piece) if symbol != GAP]
        for piece in pieces
    ] == expected
    tokens, offsets = merges.merge_pieces(
        np.concatenate(pieces), counts_to_offsets(list(map(len, pieces)))
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [VOCABULARY_FILE, BYTE_FILE])
def test_encode_and_decode_match_reference_tokenizer(name):
    rng = random.Random(2)
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0 　abcSΣİß19.'!\x00漢😀̣́",
        "'s",
        "'LL",
        "the",
        "</w>",
        "<|",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        "".join(map(chr, range(start, start + 16)))
        for start in (*range(0, 0xD000, 97), 0x1F600, 0x10FFF0)
    ]
    for batch in (texts[1000:], texts, texts[:9]):
        ids = vocabulary(name).encode(pa.array(["ahead", *batch])[1:])
        actual = zip(ids.to_pylist(), vocabulary(name).decode(ids).to_pylist())
        assert list(actual) == [reference_round_trip(name, text) for text in batch]


def test_round_trips_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(30_000, "long"), "unbroken" * 4000]
    docs_df = documents(
        spark, [*enumerate(texts), (3, "one"), (None, "one")], "ids", "decoded"
    )
    actual = decode(
        encode(docs_df, vocabulary(BYTE_FILE)), vocabulary(BYTE_FILE)
    ).collect()
    assert [(row.ids, row.text or "") for row in actual] == [
        reference_round_trip(BYTE_FILE, row.text) for row in actual
    ]
    assert [row.decoded for row in actual] == [row.text or "" for row in actual]
    assert len(actual) == len(texts) + 2 and preserves_extra_columns(actual)

    single_pass_df = encode_and_decode(docs_df, vocabulary(BYTE_FILE))
    assert (
        single_pass_df.collect() == actual
        and count_python_operators(single_pass_df) == 1
    )


def test_handles_empty_input_nulls_and_invalid_ids(spark):
    vocab = vocabulary(VOCABULARY_FILE)
    assert encode_and_decode(documents(spark, []), vocab).collect() == []
    assert encode_and_decode(documents(spark, [(1, None)]), vocab).first()[-2:] == (
        [],
        "",
    )
    encoded_df = table(
        spark, "ids array<int>", [(None,), ([],), ([320, None, -5, 10**6, 49407],)]
    )
    assert [row.decoded for row in decode(encoded_df, vocab).collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_FILE).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary("other.json", str(tmp_path))


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        ids, text = reference_round_trip(VOCABULARY_FILE, doc["text"])
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)
