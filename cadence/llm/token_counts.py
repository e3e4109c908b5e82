"""Exact token counts of documents of any length under a byte-level BPE vocabulary.

The vocabulary's splitting rule never puts a character that is not white
space and a following space or line break into one token, whatever stands
around them; nor a letter and a digit. Such places are stable boundaries: the
tokens on either side don't depend on the other side.

- Ordinary texts are cut at white space that is a stable boundary, and the
  count of each distinct piece is kept, since the same words come again and
  again. A new piece that is a plain word, perhaps with punctuation after it,
  needs no splitting: its word goes straight to the vocabulary's merge rules.
- Huge texts are encoded in overlapping chunks with offsets. Neighbouring
  chunks are spliced at a stable boundary where both have a token start. If
  the overlap has none, it is widened until there is one or the chunks are
  encoded as one.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from cadence.llm.text_arrays import append_columns

#: Characters from which on a text is encoded in overlapping chunks.
HUGE = 65_536
CHUNK, OVERLAP = 32_768, 256
#: Distinct pieces whose counts a worker keeps at once.
KNOWN_PIECES = 500_000
#: Characters of the longest piece whose count is kept.
KNOWN_LENGTH = 100

_PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_STABLE = re.compile(r"(?<=\S)[ \n]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")

# Letters of the Latin, Greek, Cyrillic, Hebrew, Arabic, Chinese and Korean scripts.
_LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ\u05D0-\u05EA\u0621-\u063A\u0640-\u064A\u4E00-\u9FA5\uAC00-\uD7A3"
# A word, then ASCII and general punctuation. Between a letter and such a mark tokens always part.
_WORD = re.compile(rf"(\n?)( ?[{_LETTERS}]+)([!-/:-@\[-`{{-~‐-‧]*)")

# The character that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next free one from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARACTERS = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))

Starts = Callable[[str], list[int]]


def spliced_count(text: str, token_starts: Starts, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, from encodings of overlapping chunks.

    ``token_starts`` gives the first character of each token of a string.
    """
    total, done, begin, end = 0, 0, 0, min(chunk, len(text))
    left = token_starts(text[:end])
    while end < len(text):
        width, cut = overlap, None
        while cut is None and end - width > begin:
            start = end - width
            stop = min(max(start + chunk, end + 1), len(text))
            right = [start + x for x in token_starts(text[start:stop])]
            both = set(left).intersection(right)
            cut = next((m.start() for m in _STABLE.finditer(text, start + 1, end) if m.start() > done and m.start() in both), None)
            width *= 2
        if cut is None:  # no boundary in the whole chunk: encode it with as much again, so that the work stays in proportion
            end = min(end + max(chunk, end - begin), len(text))
            left = [begin + x for x in token_starts(text[begin:end])]
            continue
        total += sum(done <= x < cut for x in left)
        done, begin, end, left = cut, start, stop, right
    return total + sum(x >= done for x in left)


class _PieceCounts(dict):
    """The number of tokens of each piece of text, counted when it is first looked up."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        word = _WORD.fullmatch(piece)
        if word is None or any(s in piece for s in self.special):
            n = len(self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0])
        elif word[2] == piece:
            n = len(self.merge(codecs.charmap_decode(piece.encode(), "strict", _BYTE_CHARACTERS)[0]))
        else:
            n = sum(self[part] for part in word.groups() if part)
        if len(piece) <= KNOWN_LENGTH:
            self[piece] = n
        return n


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return tokenizer, _PieceCounts(tokenizer)


def _counts(texts: pa.Array, definition: str) -> list[int]:
    tokenizer, known = _tokenizer(definition)

    def starts(text: str) -> list[int]:
        return [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]

    counts = []
    for text in texts:
        text = text.as_py() or ""
        if len(text) >= HUGE:
            counts.append(spliced_count(text, starts))
            continue
        if len(known) > KNOWN_PIECES:
            known.clear()
        counts.append(sum(map(known.__getitem__, _PIECE.findall(text))))
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (of UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a ``tokenizers`` file with byte-level
    splitting; the driver reads it and sends it to the tasks. No tokens are
    added at the ends. Strings of special tokens inside a text count as the
    file defines them. A null or empty text has no tokens. Rows stay as they
    are; columns with the new names are replaced.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()
    rules = json.loads(definition)
    if rules["normalizer"] or rules["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{vocabulary} doesn't split texts by the byte-level rule")
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in rules["added_tokens"]):
        raise ValueError(f"{vocabulary} has special tokens that take in white space")
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def count(texts: pa.Array) -> list:
        return [[len((t.as_py() or "").encode()) for t in texts], _counts(texts, sent.value)]

    return append_columns(docs, text, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], count, keep)
