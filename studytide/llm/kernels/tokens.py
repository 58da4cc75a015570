"""Tokenize texts and split the token ids into pieces that fit within the sequence length."""

import json
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from studytide.llm.kernels.arrays import iter_chunks, sizes_to_offsets, ragged_indices

# The ByteLevel pre-tokenizer's split pattern, and the bytes that map to themselves in its vocabulary.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Encodes text as token ids using a ``tokenizers`` JSON definition, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast. Falls back
    to ``tokenizers`` for other definitions, texts containing a special token and texts that overflow
    the ``tiktoken`` regex engine.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self.special = [token["content"] for token in config["added_tokens"]]
        self.fast = (
            _to_tiktoken_encoding(config) if _is_plain_byte_bpe(config) else None
        )

    @cached_property
    def general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self.fast and not any(token in text for token in self.special):
            with suppress(ValueError):
                return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self.general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def pieces(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, max_length: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text, append ``eos_id`` and split into ``max_length`` pieces; the first holds any remainder."""
    encoder, eos = None, np.array([eos_id], np.uint32)
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        for chunk in iter_chunks(batch["text"]):
            ids = [
                np.concatenate([encoder.encode(text or ""), eos])
                for text in batch["text"][chunk].to_pylist()
            ]
            token_counts = np.array([len(token_ids) for token_ids in ids])
            rows, piece_idx = ragged_indices(-(-token_counts // max_length))
            stops = (token_counts[rows] - 1) % max_length + 1 + piece_idx * max_length
            starts = np.maximum(stops - max_length, 0)
            offsets = 4 * sizes_to_offsets(stops - starts)
            data = np.concatenate(ids).astype("<u4")
            packed = pa.Array.from_buffers(
                pa.large_binary(),
                len(rows),
                [None, pa.py_buffer(offsets), pa.py_buffer(data)],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": stops - starts,
                    "ids": packed.cast(pa.binary()),
                }
            )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE that only merges by lowest id, as ``tiktoken`` does."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    remapped_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    n_ranks = 256 + len(config["model"]["merges"])
    vocab = config["model"]["vocab"]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
        if rank < n_ranks
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
