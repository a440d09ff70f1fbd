"""Byte-level BPE over pre-tokens, remembering what each distinct pre-token became.

A pre-token here is a word with the one space before it.  Byte-level BPE never merges across the
place where a space meets a non-space, so a text's ids are the ids of its pre-tokens, one after
another, and each distinct pre-token needs encoding only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where one pre-token ends and the next begins; the space belongs to the next.
BREAK = re.compile(r" (?=\S)")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Below this code point (Latin, Greek, Cyrillic) both libraries class every character alike.
PLAIN_BELOW = "\u0530"
#: Longer pre-tokens are rare and large, so they are encoded anew each time.
LONGEST_KEPT = 64


class Encoder:
    """Token ids of short strings under a tokenizer file, exactly as the tokenizers library gives them.

    Strings of plain characters without added tokens go through tiktoken's faster merge loop,
    loaded with the same vocabulary; all others go through the tokenizers library itself.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_file(tokenizer_file)
        self._exact.no_truncation()
        self._exact.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        self.added = [token["content"] for token in spec["added_tokens"]]
        self._fast = _merge_loop(spec["model"]["vocab"], set(self.added))

    def ids(self, text: str) -> list[int]:
        if not text:
            return []
        if len(text) <= LONGEST_KEPT and max(text) < PLAIN_BELOW and not any(a in text for a in self.added):
            return self._fast.encode_ordinary(text)
        return self._exact.encode(text, add_special_tokens=False).ids

    def plain_ids(self, text: str) -> np.ndarray:
        """Ids of plain strings in a row, by the faster merge loop."""
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def token_bytes(self) -> np.ndarray:
        """Length in bytes of every token of the merge loop, by id."""
        sizes = np.zeros(self._fast.n_vocab, np.int64)
        for token in self._fast.token_byte_values():
            sizes[self._fast.encode_single_token(token)] = len(token)
        return sizes


def _merge_loop(vocab: dict[str, int], added: set[str]):
    """tiktoken over a byte-level vocabulary whose ids are in merge order."""
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocab.items() if piece not in added}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class PreTokens(dict):
    """pre-token (without its leading space) -> value(its ids); bounded, and refilled when full."""

    def __init__(self, encoder: Encoder, value, most: int = 400_000):
        super().__init__()
        self.encoder, self.value, self.most = encoder, value, most

    def __missing__(self, word: str):
        found = self.value(self.encoder.ids(" " + word))
        if len(word) < LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found


#: Bytes that are white space by themselves.
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: White space of several bytes; texts with any are encoded whole.
_WIDE_WHITE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class BatchEncoder:
    """Token ids of Arrow arrays of texts, exactly as the tokenizers library gives them.

    Texts are cut before each run of white space.  No token of byte-level BPE crosses such a place,
    so a text's ids are those of its parts, one after another.  Each distinct part is encoded once
    and remembered; ids are then gathered for all texts together.  The memory is emptied when it
    holds ``most`` parts or ``most_bytes`` bytes of text.
    """

    def __init__(self, tokenizer_file: str, most: int = 400_000, most_bytes: int = 16 << 20):
        self.encoder, self.most, self.most_bytes = Encoder(tokenizer_file), most, most_bytes
        self.token_bytes = self.encoder.token_bytes()
        self.forget()

    def forget(self) -> None:
        """Frees what was remembered; tasks end with it, as their worker may idle for long."""
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.bytes = np.zeros(1 << 16, np.uint32), np.zeros(1 << 12, np.int64), 0

    def each(self, texts: pa.StringArray, most_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
        """The ids of one text after another; texts of about ``most_bytes`` are encoded together."""
        bounds, at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
            ids, ends = self(texts.slice(at, end - at))
            yield from np.split(ids, ends[1:-1])
            at = end

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and, for n texts, the n + 1 places where one text's ids end and the next's begin."""
        wide = pc.match_substring_regex(texts, _WIDE_WHITE).to_numpy(zero_copy_only=False)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        white = _WHITE[data[bounds[0] : bounds[-1]]]
        cut = np.zeros(len(white) + 1, bool)
        cut[1:-1] = white[1:] & ~white[:-1]
        for start, end in zip(bounds[:-1][wide] - bounds[0], bounds[1:][wide] - bounds[0]):
            cut[start:end] = False
        cut[bounds - bounds[0]] = True
        starts = np.flatnonzero(cut).astype(np.int32) + bounds[0]
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2]).dictionary_encode()
        which = self._numbers(parts.dictionary)[parts.indices.to_numpy()]
        first = np.where(which > 0, self.ends[which - 1], 0)
        size = self.ends[which] - first
        after = np.cumsum(size)
        places = np.repeat(first - after + size, size) + np.arange(after[-1] if len(after) else 0)
        return self.ids[places], np.append(0, after)[np.searchsorted(starts, bounds)]

    def _numbers(self, parts: pa.StringArray) -> np.ndarray:
        """Place of each part among the known ones, after encoding those that are new."""
        if len(self.known) + len(parts) > self.most or self.bytes > self.most_bytes:
            self.forget()
        words = parts.to_pylist()
        numbers = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn([words[k] for k in new], parts.take(pa.array(new)))
        return numbers

    def _learn(self, words: list[str], parts: pa.StringArray) -> None:
        sizes, joined = pc.binary_length(parts).to_numpy(), self._joinable(parts)
        together = self.encoder.plain_ids("".join(compress(words, joined)))
        ends = np.searchsorted(np.cumsum(self.token_bytes[together]), np.cumsum(sizes[joined])) + 1
        alone = [np.array(self.encoder.ids(words[k]), np.uint32) for k in np.flatnonzero(~joined)]
        counts = np.zeros(len(words), np.int64)
        counts[joined], counts[~joined] = np.diff(ends, prepend=0), [len(ids) for ids in alone]
        ids = np.zeros(counts.sum(), np.uint32)
        from_joined = np.repeat(joined, counts)
        ids[from_joined] = together
        ids[~from_joined] = np.concatenate([np.zeros(0, np.uint32), *alone])
        before, used = len(self.known), int(self.ends[len(self.known) - 1]) if self.known else 0
        self.ids, self.ends = _with_room(self.ids, used + len(ids)), _with_room(self.ends, before + len(words))
        self.ids[used : used + len(ids)] = ids
        self.ends[before : before + len(words)] = used + np.cumsum(counts)
        self.bytes += int(sizes.sum())
        self.known.update(zip(words, range(before, before + len(words))))

    def _joinable(self, parts: pa.StringArray) -> np.ndarray:
        """Which parts stay the same when others stand around them, and are short and plain enough for the merge loop."""
        bounds = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts) + 1]
        data = np.frombuffer(parts.buffers()[2], np.uint8)
        filled = np.flatnonzero(np.diff(bounds))
        fits = np.zeros(len(parts), bool)
        if len(filled):
            first, end = bounds[filled], bounds[filled + 1]
            plain = np.maximum.reduceat(data[: bounds[-1]], first) < PLAIN_BELOW.encode()[0]
            fits[filled] = plain & _WHITE[data[first]] & ~_WHITE[data[end - 1]] & (end - first <= LONGEST_KEPT)
        for added in self.encoder.added:
            fits &= ~pc.match_substring(parts, added).to_numpy(zero_copy_only=False)
        return fits


def _with_room(values: np.ndarray, needed: int) -> np.ndarray:
    if needed <= len(values):
        return values
    larger = np.zeros(max(needed, 2 * len(values)), values.dtype)
    larger[: len(values)] = values
    return larger


@lru_cache(maxsize=1)
def batch_encoder(tokenizer_file: str) -> BatchEncoder:
    """One per worker process; lives across its tasks."""
    return BatchEncoder(tokenizer_file)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(tokenizer_file)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
