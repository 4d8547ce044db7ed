"""Tokenize documents into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import re
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    span_hashes,
)
from cohortlab.llm.texts import (
    LARGE_BLOCK_BYTES,
    iter_text_chunks,
    flat_map_text_blocks,
)

ID_TYPE = np.dtype("<u4")

# Each worker caches short fragments in a table of about 20 MB. A collision evicts the old entry.
_CACHE_SLOTS = 400_009
_CACHE_ENTRY_DTYPE = np.dtype(
    [("text", "S20"), ("length", "u1"), ("size", "u1"), ("ids", ID_TYPE, 8)]
)

# Maximum texts per tokenizer call and fragments per text, since encodings use a lot of memory.
_ENCODE_CALL_SIZE = 64


def narrowest_id_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return little-endian uint16 if all token ids fit in it, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int = 1_024,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of at most ``max_tokens``.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (packed ``id_type`` integers). Only a document's first piece can be shorter than the
    limit. A null or empty text yields just ``end_id``. Each row is a document, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces no pieces.
    ``tokenizer_file`` is a local ``tokenizers`` file and does not need to exist on the executors.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_block(texts: list[bytes], doc_ids: pa.Array) -> dict:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        row_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * max_tokens
        )
        ids = ids.astype(id_type, copy=False)
        lengths = np.minimum(ends, max_tokens)
        return {
            "doc_id": doc_ids.take(row_indices).cast(pa.int64()),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _binary_array(ids, lengths_to_offsets(lengths) * id_type.itemsize),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_text_blocks(
        tokenize_block, schema, docs, "doc_id", block_bytes=LARGE_BLOCK_BYTES
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_mask(string.ascii_letters.encode())
_OTHER_ASCII = _byte_mask(bytes(range(0x80))) & ~_LETTER
# Leading UTF-8 bytes of characters that are guaranteed not to be whitespace.
_VISIBLE = _byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
# Whitespace immediately after such a character of one, two or three bytes.
_WHITESPACE_AFTER_VISIBLE = re.compile(
    rb"(?:(?<=[!-~])|(?<=[\xC3-\xDF][\x80-\xBF])|(?<=[\xE0\xE4-\xEF][\x80-\xBF]{2}))\s"
)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE with the standard regex, whose tokens reproduce the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


class CachingEncoder:
    """Tokenizer wrapper that caches common words while producing identical token ids.

    A byte-level tokenizer splits text with a fixed regex and encodes each part independently, so
    text can be split into fragments wherever that regex is guaranteed to split. With any other
    tokenizer each text is a single fragment, as is any text or chunk containing an added token.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._splits_by_pattern = _is_plain_byte_level(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        spans_whitespace = any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
        self._splits_at_gaps = self._splits_by_pattern and not spans_whitespace
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known = np.zeros(_CACHE_SLOTS, _CACHE_ENTRY_DTYPE)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._splits_at_gaps:
            return self._encode_whole(texts)
        parts_by_row = [[] for _ in texts]
        for chunks, rows in iter_text_chunks(texts, gaps=_WHITESPACE_AFTER_VISIBLE):
            ids, offsets = self._encode_whole(chunks)
            for row, (start, end) in zip(rows, pairwise(offsets.tolist()), strict=True):
                parts_by_row[row].append(ids[start:end])
        token_counts = [sum(map(len, parts)) for parts in parts_by_row]
        return np.concatenate(
            list(chain.from_iterable(parts_by_row))
        ), lengths_to_offsets(token_counts)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_offsets = np.flatnonzero(self._cuts(texts, data, text_offsets))
        fragments = _binary_array(data, split_offsets).dictionary_encode()
        id_buffer, starts, token_counts = self._look_up(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        ids = id_buffer[concat_ranges(starts[indices], token_counts[indices])]
        return (
            ids,
            lengths_to_offsets(token_counts[indices])[
                np.searchsorted(split_offsets, text_offsets)
            ],
        )

    def _cuts(
        self, texts: list[bytes], data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._splits_by_pattern:
            is_visible = _VISIBLE.take(data)
            # Split after a word, before a word's leading space, and after a single line feed.
            split_mask[1:-1] |= _LETTER.take(data[:-1]) & _OTHER_ASCII.take(data[1:])
            split_mask[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
            split_mask[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & is_visible[2:]
            split_mask[text_offsets - 1] = False
            for row, text in enumerate(texts):
                if any(token in text for token in self._added):
                    split_mask[text_offsets[row] : text_offsets[row + 1]] = False
        split_mask[text_offsets] = True
        return split_mask

    def _look_up(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up fragments in the cache, tokenizing any misses.

        Return a buffer of token ids, and each fragment's start offset and token count in it.
        """
        lengths = pc.binary_length(fragments).to_numpy()
        keys = fragments.to_numpy(zero_copy_only=False).astype(
            _CACHE_ENTRY_DTYPE["text"]
        )
        key_offsets = lengths_to_offsets(np.full(len(keys), keys.itemsize // 4))
        slots = (
            span_hashes(keys.view(np.uint32), key_offsets[:-1], key_offsets[1:])
            % _CACHE_SLOTS
        )
        cached = self._known[slots]
        slot_capacity = cached["ids"].shape[1]
        starts = slot_capacity * np.arange(len(cached))
        token_counts = cached["size"].astype(np.int64)

        misses = np.flatnonzero(
            (cached["text"] != keys) | (cached["length"] != lengths)
        )
        new_ids, token_counts[misses] = self._tokenise(fragments.take(misses))
        starts[misses] = (
            cached["ids"].size + lengths_to_offsets(token_counts[misses])[:-1]
        )
        id_buffer = np.concatenate(
            [cached["ids"].ravel(), new_ids, np.zeros(slot_capacity, ID_TYPE)]
        )

        cacheable = misses[
            (lengths[misses] <= keys.itemsize) & (token_counts[misses] <= slot_capacity)
        ]
        ids = id_buffer[starts[cacheable, None] + np.arange(slot_capacity)]
        entries = [keys[cacheable], lengths[cacheable], token_counts[cacheable], ids]
        self._known[slots[cacheable]] = np.rec.fromarrays(entries, _CACHE_ENTRY_DTYPE)
        return id_buffer, starts, token_counts

    def _tokenise(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the fragments and each fragment's token count.

        Call overhead exceeds the cost of encoding a word, so a word with a leading space is joined
        to the preceding fragment. The ids are then split back using each token's byte length.
        """
        text = b"".join(fragments.to_numpy(zero_copy_only=False))
        offsets = lengths_to_offsets(pc.binary_length(fragments).to_numpy())
        if not self._splits_by_pattern or any(token in text for token in self._added):
            return self._call(text, offsets)
        data = np.frombuffer(text + bytes(2), np.uint8)
        split_mask = (data[offsets] != 0x20) | ~_VISIBLE[data[offsets + 1]]
        split_mask[:-1] |= np.diff(offsets) < 2
        split_mask[::_ENCODE_CALL_SIZE] = True
        ids, _ = self._call(text, offsets[split_mask])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call(self, text: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [text[start:end].decode() for start, end in pairwise(offsets.tolist())]
        ids, token_counts = [], []
        for batch_start in range(0, len(parts), _ENCODE_CALL_SIZE):
            batch = parts[batch_start : batch_start + _ENCODE_CALL_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                token_counts.append(len(encoding))
        return np.array(ids, ID_TYPE), np.array(token_counts, np.int64)
