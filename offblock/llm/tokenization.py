"""Batch encoding of texts to token ids using a ``tokenizers`` definition file."""

import hashlib
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from offblock.llm import arrays

# Larger shards gain more from word deduplication, but a shard needs about 10x its size in memory.
SHARD_BYTES = 8_000_000

_SPACE = ord(" ")
_WORDS_PER_CALL = 256

# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]

# Byte-level BPE's pre-tokenization regex, and its placeholder characters for unprintable bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100))

# Fall back to ``tokenizers`` for scripts whose letters differ between Unicode versions, and for
# texts long enough to exceed the limits of tiktoken's regex engine.
_NEWER_SCRIPTS = r"[^\x00-\u052f]"
_MAX_FAST_PATH_CHARS = 20_000


class TextEncoder:
    """A tokenizer that is serialised with its definition, so executors do not need the file.

    No special tokens are added, and null texts are treated as empty.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:8]}"
        definition = json.loads(self._definition)
        self._starts_word = _word_start_bytes(definition)
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._unusual = re.compile(
            "|".join([_NEWER_SCRIPTS, *map(re.escape, added_tokens)])
        )
        self._vocabulary = (
            {}
            if self._starts_word is None
            else definition["model"]["vocab"] | added_tokens
        )

    @classmethod
    def named(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "TextEncoder":
        """Load a tokenizer by file name from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"]) / name)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        tokens = self._vocabulary.items()
        return {
            token.translate(_UNPRINTABLE).encode("latin-1"): rank
            for token, rank in tokens
        }

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.version,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if self._starts_word is None:
            ids = [self._ids(text or "") for text in texts.to_pylist()]
            return pa.array(ids, pa.large_list(pa.int32()))
        content, text_bounds = arrays.to_utf8_buffer(texts)
        is_boundary = self._is_word_start(content)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = arrays.dictionary_encode_strings(content, word_bounds)
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(word_bounds, text_bounds))
        return pa.LargeListArray.from_arrays(offsets, ids.values)

    def _is_word_start(self, content: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == _SPACE)
        is_start[spaces] = self._starts_word[content[spaces + 1]]
        return is_start

    def _ids(self, text: str) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int32)

    def _quick_ids(self, text: str) -> np.ndarray:
        """Fast path of ``_ids`` for plain byte-level BPE, using tiktoken to apply the merges."""
        if len(text) > _MAX_FAST_PATH_CHARS or self._unusual.search(text):
            return self._ids(text)
        return self._merger.encode_to_numpy(text).view(np.int32)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in chunks, then split the ids per word using the tokens' byte lengths."""
        content, bounds = arrays.to_utf8_buffer(words)
        is_chunk_start = ~self._is_word_start(content)[bounds]
        is_chunk_start[:-1] |= np.diff(bounds) == 1
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = arrays.dictionary_encode_strings(
            content, bounds[is_chunk_start]
        ).dictionary_decode()
        ids = np.concatenate(
            [self._quick_ids(chunk) for chunk in ["", *chunks.to_pylist()]]
        )
        token_bounds = arrays.sizes_to_offsets(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(np.searchsorted(token_bounds, bounds), ids)


def _has_merge_ordered_ids(model: dict) -> bool:
    """Check that the token ids after the 256 byte tokens are assigned in merge order."""
    merged_tokens = ("".join(merge).replace(" ", "") for merge in model["merges"])
    return all(
        model["vocab"][token] == rank
        for rank, token in enumerate(merged_tokens, start=256)
    )


def _word_start_bytes(definition: dict) -> np.ndarray | None:
    """Return a mask of the bytes for which a preceding space always starts a new token.

    Plain byte-level BPE never merges across the boundary before a word's leading space, so each
    distinct word in a shard only needs to be encoded once, which is several times faster.
    Returns None for any other kind of tokenizer.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and definition["model"].get("type") == "BPE"
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and _has_merge_ordered_ids(definition["model"])
    )
    excluded_bytes = [
        *_WHITESPACE_LEAD_BYTES,
        *[ord(token["content"][0]) for token in added_tokens],
    ]
    return ~np.isin(np.arange(256), excluded_bytes) if is_plain_bpe else None
