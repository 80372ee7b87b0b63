"""Byte-pair encoding (BPE) and decoding, using a vocabulary in the ``tokenizers`` JSON format.

Each task splits its texts into *chunks* on whitespace and encodes each distinct chunk once. The file's normaliser and
pre-tokenizer split chunks into pieces, so their Unicode tables apply. BPE merges are implemented in ``merge_tree``.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from marginbook.llm.arrays import (
    batch_udf,
    code_points,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
    utf8_bytes,
)
from marginbook.llm.documents import sanitize_text, temp_column_name
from marginbook.llm.merge_tree import Merges
from marginbook.llm.words import is_space

_SLICE_BYTES = 3 << 20
# Each task caches tokens for the first distinct chunks it sees, up to this size. Frequent chunks tend to appear early.
_CACHE_BYTES = 3 << 20

# Lookup table of the UTF-8 leading bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3])

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 onward.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _VISIBLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))
}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"\s", token["content"]),
        ]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    is_decodable = config["decoder"] is None or config["decoder"]["type"] == "ByteLevel"
    if (
        "merges" not in model
        or not is_byte_level
        or not is_decodable
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last character of each whitespace run. No pre-tokenized piece spans such a boundary."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(is_space(data[:-1]))
    is_boundary[space_idx[~_MAY_START_SPACE[data[space_idx + 1]]]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _concatenate_parts(
    parts: pa.ListArray, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the ``parts`` at ``indices`` into one list per group, with groups delimited by ``offsets``."""
    selected = parts.take(indices)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


class Vocabulary:
    """A serialisable tokenizer that can be shipped to executors. It is about the size of its source file.

    A relative ``path`` is resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``. Truncation,
    padding and post-processing are not applied. Added tokens are matched wherever they appear literally in a text.
    """

    def __init__(self, path: str, base_dir: str | None = None):
        content = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        token_to_id = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self._merges = Merges(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ]
        )
        self._symbols = np.zeros((2, ord(max(_BYTE_OF)) + 1), np.int64)
        for character in _BYTE_OF:
            self._symbols[:, ord(character)] = (
                token_to_id[character],
                token_to_id[character + suffix],
            )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )

        self._known_chunks = pa.array([], pa.large_string())
        self._known_tokens = pa.array([], pa.list_(pa.int32()))

        self._decodes_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token)
            for token, token_id in (token_to_id | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def _spelling(self, token: str) -> bytes:
        if self._decodes_bytes and all(character in _BYTE_OF for character in token):
            return bytes(map(_BYTE_OF.get, token))
        return token.encode()

    def _split(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]

    def _pieces(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk. Added tokens are marked with a leading space, which is not in the byte-level alphabet."""
        first, *rest = self._added_pattern.split(chunk)
        pieces = self._split(first)
        for token, text in zip(rest[::2], rest[1::2]):
            pieces += [f" {token}", *self._split(text)]
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_added = pc.starts_with(pieces, " ")
        characters, offsets = code_points(pc.if_else(is_added, " ", pieces))
        symbols = self._symbols[0, characters]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._symbols[1, characters[last_idx]]
        for piece_idx in pc.indices_nonzero(is_added).to_pylist():
            symbols[last_idx[piece_idx]] = self._added[pieces[piece_idx].as_py()[1:]]
        tokens, offsets = self._merges.merge_pieces(symbols, offsets)
        return to_list_array(tokens.astype(np.int32), offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunk_pieces = [
            self._pieces(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(chunk_pieces)), pa.string()
        ).dictionary_encode()
        return _concatenate_parts(
            self._encode_pieces(pieces.dictionary),
            pieces.indices,
            counts_to_offsets(list(map(len, chunk_pieces))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        (chunks, offsets), num_cached = _split_chunks(texts), len(self._known_chunks)
        dict_encoded = pa.concat_arrays(
            [self._known_chunks, chunks]
        ).dictionary_encode()
        tokens = pa.concat_arrays(
            [
                self._known_tokens,
                self._encode_chunks(dict_encoded.dictionary[num_cached:]),
            ]
        )
        num_to_cache = (
            int(
                np.searchsorted(
                    utf8_bytes(dict_encoded.dictionary)[1], _CACHE_BYTES, "right"
                )
            )
            - 1
        )
        self._known_chunks, self._known_tokens = (
            dict_encoded.dictionary[:num_to_cache],
            tokens[:num_to_cache],
        )
        return _concatenate_parts(tokens, dict_encoded.indices[num_cached:], offsets)

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        ids = tokens.flatten().fill_null(-1).to_numpy()
        in_vocab = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        unknown_idx = np.flatnonzero(~in_vocab[ids.clip(-1, len(self._spellings))])
        offsets = counts_to_offsets(
            pc.list_value_length(tokens).fill_null(0).to_numpy()
        )
        token_bytes = to_list_array(
            self._spellings.take(np.delete(ids, unknown_idx)),
            offsets - np.searchsorted(unknown_idx, offsets),
        )
        if not self._decodes_bytes:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(token_bytes, b"").to_pylist()
            ],
            pa.string(),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full ``text``, matching ``tokenizers`` with no special tokens added.

    Null or empty text produces no tokens. Duplicate rows are preserved. Other columns pass through, except that an
    existing ``ids`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "ids", batch_udf(vocabulary.encode, "array<int>", _SLICE_BYTES)(sanitize_text())
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null or unknown IDs are skipped, and null arrays decode to an empty string. If the vocabulary has no decoder, the
    raw token strings are joined with spaces.
    """

    def apply(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.withColumn("decoded", arrow_udf(apply, "string")("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF to show each text as a model will see it."""

    def apply(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.decode(ids))

    temp_column = temp_column_name(docs)
    round_tripped = docs.withColumn(
        temp_column,
        batch_udf(apply, "ids array<int>, decoded string", _SLICE_BYTES)(
            sanitize_text()
        ),
    )
    return round_tripped.withColumns(
        {field: col(temp_column)[field] for field in ("ids", "decoded")}
    ).drop(temp_column)
