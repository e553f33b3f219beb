"""Encoding of whole texts with a stored tokenizer, word by word.

No token of the supported vocabularies spans the gap between a visible
character and the white space after it, so a text's ids are the ids of its
white-space-led words, one after the other.  Natural text repeats its words, so
callers encode each distinct word once and look it up wherever it stands.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space before a space: there, cutting at every space would part one run of white space.
DOUBLE_SPACE = r"[\s\x0b\x{85}\p{Z}] "
#: A word with the white space before it.  U+001C to U+001F count as visible, as in the tokenizers.
WORD = re.compile(r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+")
#: Letters and signs of which the supported vocabularies never put two kinds into one token: a word of them, without
#: digits, apostrophes and white space inside but single line breaks, has the ids of its parts, one after the other.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
PLAIN = re.compile(rf" ?(?:[{_LETTERS}{_SIGNS}]|(?<=[{_LETTERS}{_SIGNS}])\n(?=[{_LETTERS}{_SIGNS}]))+")
#: A digit is always a token of its own between such words, so many of them can be encoded as one text.
BETWEEN = "0"
#: Words in one text; the tokenizers take longer for each word of a longer text, and of a shorter one.
TOGETHER = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[i] : starts[i] + lengths[i]]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(ends[-1])]


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of whole texts, for each word of each text its place among them, and the words per text.

    A word comes with the white space before it, so the texts are their words,
    one after the other.  A null text is empty.  Few words are there twice, and
    some are in no text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    odd = pc.match_substring_regex(texts, DOUBLE_SPACE)
    pieces = pc.split_pattern(pc.if_else(odd, "", texts), " ")
    at = np.asarray(pieces.offsets).astype(np.int64)
    at -= at[0]
    coded = pieces.flatten().dictionary_encode()
    which = np.asarray(coded.indices).astype(np.int64)
    # A text's first word has no space before it, the others have one.
    firsts = coded.dictionary.take(pa.array(which[at[:-1]]))
    slow = [WORD.findall(t.as_py()) for t in texts.filter(odd)]
    others = pa.concat_arrays([firsts, pa.array([w for ws in slow for w in ws], pa.large_string())]).dictionary_encode()
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    words = pa.concat_arrays([pc.binary_join_element_wise(nothing, coded.dictionary, space), others.dictionary])
    number = np.asarray(others.indices).astype(np.int64) + len(coded.dictionary)
    which[at[:-1]] = number[: len(firsts)]
    counts = np.diff(at)
    if slow:
        parts = np.split(which, at[1:-1])
        sizes = np.array([len(ws) for ws in slow])
        for i, own in zip(np.flatnonzero(odd), np.split(number[len(firsts) :], np.cumsum(sizes)[:-1])):
            parts[i] = own
            counts[i] = len(own)
        which = np.concatenate(parts)
    return words, which, counts


class WordEncoder:
    """Encodes words with a ``tokenizers`` vocabulary file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, many of them encoded as one text."""
        (between,) = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        texts = [BETWEEN.join(words[i : i + TOGETHER]) + BETWEEN for i in range(0, len(words), TOGETHER)]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], "<u4")
        ends = np.flatnonzero(ids == between)
        if len(ends) != len(words):
            raise ValueError("this vocabulary joins digits with letters or signs")
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        found: dict[str, bytes] = {}
        for i in range(0, len(words), 4096):
            plain, other = [], []
            for w in words[i : i + 4096]:
                (plain if PLAIN.fullmatch(w) else other).append(w)
            found.update(zip(plain, self._plain_ids(plain)))
            found.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)))
        return [found[w] for w in words]


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def word_ids(path: str, words: list[str]) -> list[bytes]:
    """Ids of words by the vocabulary at ``path``; a worker that runs several tasks keeps its encoder."""
    return _encoder(path).word_ids(words)
