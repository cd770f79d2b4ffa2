"""Pretrained tokenizer files, loaded on the driver and broadcast to the executors."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymill.llm.ragged import RaggedArray
from tallymill.llm.segments import ID_DTYPE, SegmentEncoder, segment_offsets

_SEGMENTS_PER_STRING = 64
_STRINGS_PER_CALL = 32


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory, name))


@dataclass(frozen=True)
class SubwordTokenizer:
    """Wrapper that builds a `tokenizers` tokenizer from its JSON `definition`.

    When broadcast, the tokenizer is built once per worker and released with the broadcast.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text("utf-8"))

    @property
    def size(self) -> int:
        return Tokenizer.from_str(self.definition).get_vocab_size()

    @cached_property
    def encode(self) -> Callable[[pa.Array], RaggedArray]:
        """Encode texts as token IDs. Special tokens are neither added nor recognized in text."""
        return _build_text_encoder(self.definition)


def _build_text_encoder(definition: str) -> Callable[[pa.Array], RaggedArray]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_by_pattern(json.loads(definition)):
        return _build_segment_encoder(tokenizer)

    def encode(texts: pa.Array) -> RaggedArray:
        encodings = tokenizer.encode_batch_fast(
            texts.fill_null("").tolist(), add_special_tokens=False
        )
        return RaggedArray.of_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    return encode


def _splits_by_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _build_segment_encoder(tokenizer: Tokenizer) -> SegmentEncoder:
    """Build an encoder that batches many segments into each tokenizer call.

    Byte-level tokens have one character per byte, so their lengths recover the segment boundaries.
    """
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(token)

    def encode(segments: pa.Array) -> pa.Array:
        data = RaggedArray.of_bytes(segments)
        buffer = data.values.tobytes()
        byte_offsets = data.offsets
        # Concatenate adjacent segments only where the regex is guaranteed to split them again.
        split_offsets = segment_offsets(RaggedArray(data.values, byte_offsets[[0, -1]]))
        is_boundary = ~np.isin(byte_offsets, split_offsets, kind="table")
        is_boundary[::_SEGMENTS_PER_STRING] = is_boundary[-1] = True
        strings = (
            buffer[start:end].decode()
            for start, end in pairwise(byte_offsets[is_boundary].tolist())
        )
        ids: list[int] = []
        while batch := list(islice(strings, _STRINGS_PER_CALL)):
            ids += tokenizer.encode_batch_fast([batch], True, add_special_tokens=False)[
                0
            ].ids
        token_ids = np.array(ids, ID_DTYPE)
        token_offsets = np.searchsorted(
            np.cumsum(token_byte_lengths[token_ids]), byte_offsets, side="right"
        )
        return RaggedArray(token_ids, token_offsets).to_bytes().cast(pa.binary())

    return SegmentEncoder(encode)
