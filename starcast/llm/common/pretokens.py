"""Splitting texts at tokenizer boundaries, so that repeated pre-tokens are encoded only once."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starcast.llm.common.texts import Texts
from starcast.sources import filesystem

# Maximum size of a tokenizer file to broadcast.
MAX_TOKENIZER_BYTES = 2**26

# `tokenizers` uses hundreds of bytes per token, so a long text's cache misses are batched.
_PRETOKENS_PER_CALL = 2048
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_CONTRACTIONS = "'s 't 're 've 'm 'll 'd".split()
_PROBE_TEXT = "It's  a\n\n test, of 12 cuts.  Café é   x\tIT'S a.b,c... \r\nend "

_worker_caches: WeakKeyDictionary = WeakKeyDictionary()


@dataclass(frozen=True)
class PreTokens:
    """Pre-token ``i`` spans bytes ``bounds[i]:bounds[i + 1]``; ``offsets`` groups them by text.

    Rarer boundaries, such as around digits, are ignored, so one entry may span several pre-tokens.
    """

    texts: Texts
    bounds: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each pre-token."""
        return self.texts.span_hashes(self.bounds[:-1], self.bounds[1:])

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the pre-tokens at ``indices``."""
        content = self.texts.data.tobytes()
        spans = zip(self.bounds[indices].tolist(), self.bounds[indices + 1].tolist())
        return [content[start:end].decode(errors="replace") for start, end in spans]


class Encoder:
    """Wraps a ``tokenizers`` model that encodes each pre-token independently.

    A text's token ids must equal the concatenated ids of its pre-tokens, which holds for byte-level
    and end-of-word BPE. A model that fails this check on a probe text raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace attaches to the next word, unless more whitespace or a special token follows.
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in special_tokens)]
        ] = False
        self._is_seam = _build_split_mask(json.loads(tokenizer_json))
        self._verify(
            _PROBE_TEXT
            + "".join(f"a\n\n{text} b{text}{text}. " for text in special_tokens)
        )

    def split(self, texts: Texts) -> PreTokens:
        """Split before a word's leading whitespace, and between a letter and ``.`` or ``,``.

        For byte-level models, words are also split at byte pairs that no token spans. The pieces
        repeat far more often than whole rare words, or than sentences in scripts without spaces.
        """
        prev_bytes = texts.data[:-1]
        next_bytes = texts.data[1:]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[: len(prev_bytes)] = texts.is_space()[:-1] & self._starts_word.take(
            next_bytes
        )
        is_boundary[texts.offsets - 1] = False
        follows_letter = ((prev_bytes | 32) - ord("a")) < 26
        is_boundary[1:-1] |= follows_letter & (
            (next_bytes == ord(".")) | (next_bytes == ord(","))
        )
        if self._is_seam is not None:
            split_points = np.flatnonzero(
                self._is_seam.take(prev_bytes.astype(np.uint16) << 8 | next_bytes)
            )
            is_boundary[
                split_points[~_may_end_unicode_space(texts.data, split_points)] + 1
            ] = True
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return PreTokens(texts, bounds, np.searchsorted(bounds, texts.offsets))

    def encode(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each pre-token, and the concatenated token ids."""
        lengths = np.zeros(len(pretokens), np.int64)
        token_ids = []
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            batch = pretokens[start : start + _PRETOKENS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
            token_ids += encoding.ids
        return lengths, np.array(token_ids, np.int32)

    def _verify(self, text: str) -> None:
        [(_, texts)] = Texts.slices(pa.array([text]))
        pretokens = self.split(texts)
        _, token_ids = self.encode(pretokens.strings(np.arange(len(pretokens.hashes))))
        if (
            token_ids.tolist()
            != self._tokenizer.encode(text, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer doesn't encode words independently of one another."
            )


class HashTable:
    """A fixed-size map from 64-bit hashes to integers, with two candidate slots per hash.

    A new entry takes an empty slot if one is available, and otherwise evicts the entry in its
    second slot. First slots therefore retain the earliest keys, which tend to be the most frequent.
    """

    def __init__(self, num_slots: int):
        self._keys = np.zeros(num_slots + 1, np.uint64)
        self._values = np.full(num_slots + 1, -1, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value of each key, or -1 if it is missing."""
        slots = self._first_slots(keys)
        slots += self._keys[slots] != keys
        return np.where(self._keys[slots] == keys, self._values[slots], -1)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys. When several collide on a slot, the earliest takes it."""
        for _ in range(2):
            slots = self._first_slots(keys)
            slots, inserted = np.unique(
                slots + (self._values[slots] >= 0), return_index=True
            )
            self._keys[slots], self._values[slots] = keys[inserted], values[inserted]
            keys = np.delete(keys, inserted)
            values = np.delete(values, inserted)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(len(self._keys) - 1) >> 32).view(np.int64)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a tokenizer's JSON file. Paths without a URI scheme are local."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    tokenizer_json = filesystem.read_text(spark, uri)
    if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    Encoder(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def get_worker_cache[Cache](
    cache_factory: Callable[[Encoder], Cache], tokenizer: Broadcast
) -> Cache:
    """Return a cache that a Python worker reuses across tasks until it releases the broadcast."""
    if tokenizer not in _worker_caches:
        _worker_caches[tokenizer] = cache_factory(Encoder(tokenizer.value))
    return _worker_caches[tokenizer]


def _build_split_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the byte pairs where a text can be split without changing its token ids.

    No merge can join two bytes that are never adjacent in any token. This is only sufficient for
    plain byte-level BPE, with no normalization or end-of-word markers; other models return None.
    """
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "unk_token",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    # Byte-level BPE maps printable Latin-1 bytes to themselves, and the rest to code points 256+.
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable_bytes)), 256))
    if not all(
        chr(code_point) in model["vocab"]
        for code_point in (*printable_bytes, *byte_decoder)
    ):
        return None
    tokens = [
        token.translate(byte_decoder).encode("latin-1", "replace")
        for token in model["vocab"]
    ]
    tokens += [
        text.encode()
        for text in (*_CONTRACTIONS, *(token["content"] for token in added_tokens))
    ]
    left_bytes = np.frombuffer(b"".join(token[:-1] for token in tokens), np.uint8)
    right_bytes = np.frombuffer(b"".join(token[1:] for token in tokens), np.uint8)
    can_split = np.ones((256, 256), bool)
    can_split[left_bytes, right_bytes] = False
    # Never split inside a UTF-8 character, after whitespace (its grouping depends on what follows)
    # or before an apostrophe (its grouping depends on what precedes it).
    can_split[:, 0x80:0xC0] = can_split[: ord(" ") + 1] = can_split[:, ord("'")] = False
    return can_split.ravel()


def _may_end_unicode_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the ``positions`` where a non-ASCII whitespace character could end."""
    two_byte_leads, three_byte_leads = (
        data.take(positions - lookback, mode="clip") for lookback in (1, 2)
    )
    has_two_byte_lead = two_byte_leads == _UNICODE_SPACE_LEAD_BYTES[0]
    return has_two_byte_lead | np.isin(
        three_byte_leads, list(_UNICODE_SPACE_LEAD_BYTES[1:])
    )
