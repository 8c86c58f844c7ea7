"""Tokenize documents and split the token ids into pieces that fit a training context window."""

from __future__ import annotations

import json
import os
import struct
import sys
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from offerlens.llm.corpus import get_document_texts
from offerlens.llm.tasks import map_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
# Bytes of text encoded per batch. Larger batches have proportionally fewer distinct words, but a
# batch uses about fifteen times its size in memory.
BATCH_BYTES = 2 << 20

# Matches a word in the Unicode blocks up to Cyrillic, which all Unicode versions classify the same.
_COMMON_WORD_PATTERN = r"^ ([!-~\xa1-\x{52f}]\n?){0,63}[!-~\xa1-\x{52f}]$"
# Byte-level pre-tokenization pattern for such text, which has no consecutive whitespace.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Encoder:
    """A faster encoder for a `tokenizers` definition, giving the same ids as little-endian uint32.

    A plain byte-level BPE never merges a word with the following space. Given the ranks from
    `extract_merge_ranks`, each distinct word in a batch is therefore encoded only once, using
    tiktoken for common words.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_rank = None
        if ranks:
            self.by_rank = tiktoken.Encoding(
                "words",
                pat_str=_PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_rank:
            return list(map(self._plainly, batch))
        texts = pa.array(batch, pa.large_string())
        words = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        first_word_indices = np.searchsorted(
            _get_value_offsets(words), _get_value_offsets(texts)
        )
        return _build_binary_array(
            ids.buffers()[2], _get_value_offsets(ids)[first_word_indices]
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_common = pc.match_substring_regex(words, _COMMON_WORD_PATTERN)
        for added_token in self.tokenizer.get_added_tokens_decoder().values():
            is_common = pc.and_not(
                is_common, pc.match_substring(words, added_token.content)
            )
        common_words = words.filter(is_common)
        fallback_words = words.filter(pc.invert(is_common))
        common_text = (
            common_words.buffers()[2]
            .to_pybytes()[: _get_value_offsets(common_words)[-1]]
            .decode()
        )
        ids = self.by_rank.encode_to_numpy(common_text, disallowed_special=()).astype(
            "<u4"
        )
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), _get_value_offsets(common_words), "right"
        )
        fallback_ids = pa.array(
            map(self._plainly, fallback_words.to_pylist()), pa.large_binary()
        )
        common_first_order = pc.array_sort_indices(is_common, "descending")
        all_ids = pa.concat_arrays(
            [
                _build_binary_array(pa.py_buffer(ids), token_offsets * ID_BYTES),
                fallback_ids,
            ]
        )
        return all_ids.take(pc.array_sort_indices(common_first_order))

    def _plainly(self, text: str) -> bytes:
        return _ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the token-to-id map of a plain byte-level BPE with ids in merge order, else None."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None
    # Visible bytes represent themselves; the rest are remapped to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    code_point_to_byte = {
        byte: byte for byte in range(256) if byte not in remapped_bytes
    }
    code_point_to_byte |= dict(enumerate(remapped_bytes, 256))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, code_point_to_byte), *merged_tokens]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }


def default_tokenizer_path() -> str:
    """Return the path of `DEFAULT_TOKENIZER` in the directory set by `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_documents(
    documents: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of up to `max_length` ids.

    `tokenizer_file` is a `tokenizers` JSON file on the driver; see `default_tokenizer_path`.
    Returns one row per piece with `doc_id`, `start`, `length`, the document's token count as
    `doc_tokens`, and `ids` as little-endian uint32.

    Null or empty text produces only `end_id`. Rows with a null id are dropped, duplicate ids
    keep their maximum text, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    sc = documents.sparkSession.sparkContext
    vocabulary = sc.broadcast((tokenizer_json, extract_merge_ranks(tokenizer_json)))
    return map_partitions(
        get_document_texts(documents),
        partial(_encode_and_split, vocabulary, max_length, end_id),
        _PIECE_SCHEMA,
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offsets of an unsliced large-string array, plus the final end offset."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _build_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64, copy=False)), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_words(batch: pa.Array) -> pa.Array:
    """Split texts before each space that follows visible ASCII or a letter up to Cyrillic."""
    offsets = _get_value_offsets(batch)
    data = np.frombuffer(batch.buffers()[2], np.uint8, offsets[-1])
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xD3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & (data[1:] == 0x20)
    is_boundary[offsets] = True
    return _build_binary_array(batch.buffers()[2], np.flatnonzero(is_boundary)).view(
        pa.large_string()
    )


def _batches(rows: Iterator[tuple]) -> Iterator[dict[int, str]]:
    batch, n_bytes = {}, 0
    for doc_id, text in rows:
        batch[doc_id] = text.decode(errors="replace")
        n_bytes += sys.getsizeof(text)
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = {}, 0
    yield batch


def _encode_and_split(
    vocabulary: Broadcast, max_length: int, end_id: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    encoder = Encoder(*vocabulary.value)
    for batch in _batches(rows):
        for doc_id, ids in zip(batch, encoder.encode(list(batch.values()))):
            ids += _ids_to_bytes([end_id])
            n_tokens = len(ids) // ID_BYTES
            for start in range(0, n_tokens, max_length):
                piece = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                yield doc_id, start, len(piece) // ID_BYTES, n_tokens, piece
