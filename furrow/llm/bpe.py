"""Encoding and decoding with a byte-level BPE tokenizer in the ``tokenizer.json`` format.

Pairs are merged by the segment trees of :mod:`furrow.llm.merge_tree`. The ``tokenizers`` package
only normalises and splits text, because those steps must follow its own Unicode tables. Words of
small Latin letters skip it, if a probe shows that it would leave them as they are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from furrow import folders
from furrow.llm.batches import SLICE_SIZE, map_texts
from furrow.llm.columns import ID_COLUMNS
from furrow.llm.hashing import code_points
from furrow.llm.merge_tree import MergeTable, merge_words

# Each task clears its cache of encoded chunks once it exceeds roughly this many bytes.
_CACHE_BYTES = 128 << 20
_ENTRY_OVERHEAD = 140

# Byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(256 + _REMAPPED_BYTES.index(b) if b in _REMAPPED_BYTES else b): b
    for b in range(256)
}
_BYTE_TO_CHAR = "".join(_CHAR_TO_BYTE)

# Most chunks are plain: a space plus lowercase Latin-1 letters, which pre-tokenize to one word.
_PLAIN_LETTERS = ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" [{_PLAIN_LETTERS}]{{1,64}}")
_PUNCTUATION_MARKS = ".,"


def _spelled(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_CHAR)


def _get_steps(section: dict | None, key: str) -> list[dict]:
    return section.get(key, [section]) if section else []


def _check_supported(config: dict) -> None:
    """Reject options that would make the output differ from the reference tokenizer's."""
    model = config["model"]
    pre_tokenizers = _get_steps(config["pre_tokenizer"], "pretokenizers")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    )
    checks = {
        "a model other than byte-level BPE": model["type"] != "BPE"
        or not any(step["type"] == "ByteLevel" for step in pre_tokenizers)
        or any(
            char + suffix not in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "dropout, subword prefixes or ignored merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "steps that act on the ends of a text": any(
            step.get("add_prefix_space")
            or step["type"] in ("Strip", "Prepend", "Metaspace")
            for step in pre_tokenizers + _get_steps(config["normalizer"], "normalizers")
        ),
        "added tokens that depend on their surroundings": any(
            any(map(token.get, flags)) or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
        "a decoder other than byte-level": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        != "ByteLevel",
    }
    if unsupported := [feature for feature, is_used in checks.items() if is_used]:
        raise ValueError(f"the tokenizer uses {'; '.join(unsupported)}")


def _split_into_chunks(
    texts: pa.Array, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character (a word boundary).

    Also split between a lowercase letter and any of ``punctuation`` to improve the cache hit rate.
    Return the flattened chunks and each text's offset into them, followed by the total chunk count.
    """
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    content = np.frombuffer(data, np.uint8, offsets[-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (content[1:] == 0x20) & (content[:-1] > 0x20) & (content[:-1] < 0x7F)
    )
    for mark in punctuation:
        prev_idx = np.flatnonzero(content[1:] == mark)
        is_boundary[prev_idx + 1] = (content[prev_idx] >= ord("a")) & (
            content[prev_idx] <= ord("z")
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks, np.searchsorted(boundaries, offsets)


class _Encoder:
    """Per-task encoder that runs BPE once per distinct chunk and caches the token ids."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        alphabet = [
            chr(code_point) for code_point in range(ord(max(_CHAR_TO_BYTE)) + 1)
        ]
        self._inner_ids, self._final_ids = (
            np.array([vocab.get(char + suffix, -1) for char in alphabet])
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        stub_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(stub_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self._marks = "".join(filter(self._ends_words, _PUNCTUATION_MARKS)).encode()
        self._plain_start = self._find_plain_start(config)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _ends_words(self, mark: str) -> bool:
        """Return whether the tokenizer splits between a lowercase letter and ``mark``."""
        probes = product(
            (f" {letter}" for letter in ascii_lowercase), (mark, f"{mark}a")
        )
        return not any(mark in token for token in self._added) and all(
            self._words(left + right) == self._words(left) + self._words(right)
            for left, right in probes
        )

    def _find_plain_start(self, config: dict) -> int | None:
        """Return the word's start offset in a plain chunk, or None if the fast path is unsafe."""
        whitespace = {"Regex": r"\s+"}
        steps = _get_steps(config["normalizer"], "normalizers")
        if any(step.get("pattern", whitespace) != whitespace for step in steps):
            return None
        probe = " " + "".join(map("".join, product(_PLAIN_LETTERS, repeat=2)))
        return next(
            (n for n in (0, 1) if self._words(probe) == [_spelled(probe[n:])]), None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = _split_into_chunks(texts, self._marks)
        dict_array = chunks.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._learn([chunk for chunk in distinct if chunk not in self._known])
        packed = pa.array(list(map(self._known.get, distinct)), pa.binary()).take(
            dict_array.indices
        )
        _, offsets, data = packed.buffers()
        id_offsets = (
            np.frombuffer(offsets, np.int32, len(packed) + 1)[chunk_offsets] // 4
        )
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(data, np.int32, id_offsets[-1])
        )

    def _learn(self, chunks: list[str]) -> None:
        words: list[str] = []
        added_ids: dict[int, int] = {}
        word_offsets = [0]
        for chunk in chunks:
            if self._plain_start is not None and _PLAIN_WORD_PATTERN.fullmatch(chunk):
                words.append(_spelled(chunk[self._plain_start :]))
            else:
                for part in self._around_added.split(chunk):
                    if part in self._added:
                        # Any single-symbol word works as a placeholder for an added token.
                        added_ids[len(words)] = self._added[part]
                        words.append("?")
                    else:
                        words += self._words(part)
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], lengths.cumsum()])
        characters = code_points("".join(words))
        last_idx = starts[1:] - 1
        symbols = self._inner_ids[characters]
        symbols[last_idx] = self._final_ids[characters[last_idx]]
        symbols[starts[list(added_ids)]] = list(added_ids.values())
        tokens = merge_words(symbols, lengths, self._table)

        valid_idx = np.flatnonzero(tokens >= 0)
        ids = tokens[valid_idx].astype(np.int32).tobytes()
        byte_offsets = (4 * np.searchsorted(valid_idx, starts[word_offsets])).tolist()
        self._known.update(
            zip(chunks, (ids[start:end] for start, end in pairwise(byte_offsets)))
        )
        self._known_bytes += (
            len(ids) + sum(map(len, chunks)) + _ENTRY_OVERHEAD * len(chunks)
        )


class _Decoder:
    """Per-task decoder. If the config defines no decoder, raw tokens are joined with spaces."""

    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._separator = b"" if config["decoder"] else b" "
        lookup: list[bytes | None] = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_bytes = config["decoder"] and set(token) <= _CHAR_TO_BYTE.keys()
            lookup[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if is_bytes else token.encode()
            )
        self._spelled = pa.array(lookup, pa.binary())
        self._is_token = self._spelled.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: pa.ListArray) -> list[str]:
        # Out-of-range ids map to the last entry, which is a null sentinel.
        flat_ids = (
            ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self._spelled) - 1)
        )
        valid_idx = np.flatnonzero(self._is_token[flat_ids])
        id_offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        token_offsets = np.searchsorted(valid_idx, id_offsets).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            token_offsets, self._spelled.take(flat_ids[valid_idx])
        )
        joined = pc.binary_join(tokens, self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


class _Codec:
    """Broadcasts the raw tokenizer file so each task can lazily build its encoder and decoder."""

    def __init__(self, spark: SparkSession, path: str):
        content = folders.read_text(spark, path)
        _check_supported(json.loads(content))
        self._content = spark.sparkContext.broadcast(content)

    @cached_property
    def encoder(self) -> _Encoder:
        return _Encoder(json.loads(self._content.value))

    @cached_property
    def decoder(self) -> _Decoder:
        return _Decoder(json.loads(self._content.value))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    carry: Sequence[str] = ID_COLUMNS,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's ``text`` as token ``ids``, adding ``decoded`` if ``round_trip`` is set.

    No special tokens are inserted, and there is no truncation or padding. Special tokens that
    appear literally in the text map to their ids. Null and empty texts produce no ids, and
    duplicate rows are each encoded. No shuffle is required. The tokenizer must split before a
    space that follows a visible character, as most do.
    """
    codec = _Codec(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list:
        ids = codec.encoder.encode(texts)
        return [ids, codec.decoder.decode(ids)] if round_trip else [ids]

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, encode, output_schema, carry, slice_size=2 * SLICE_SIZE)


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = _Codec(encoded.sparkSession, tokenizer_path)

    def decode(ids: pa.ListArray) -> list:
        return [codec.decoder.decode(ids)]

    return map_texts(
        encoded, decode, "decoded string", carry, [col("ids").cast("array<int>")]
    )
