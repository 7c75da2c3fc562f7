"""Token ids of many texts, with each distinct piece of a chunk looked up once.

Byte-pair merges never cross the pieces that a tokenizer's split pattern cuts a
text into.  So a chunk of texts is cut into pieces, distinct pieces are encoded
and the ids are put together with NumPy.  Texts with characters outside the
ranges that the patterns here cover, or with special tokens, go to the
tokenizers library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

CHUNK_CHARS = 1_000_000  # text cut into pieces at once; a longer text is a chunk of its own
KEPT_PIECES = 300_000  # encoded pieces that a worker remembers before it starts afresh

# Letters and numbers of the Latin blocks up to U+017F.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾"
# Texts of these characters only are cut here: Latin, general punctuation and plain white space.
_COVERED = re.compile(r"[\t\n\r\x20-\x7e\xa0-ſ‐-‧]*")

Ragged = tuple[np.ndarray, np.ndarray]  # all ids, and where each item's begin


def load_tokenizer(definition: str):
    """A tokenizers.Tokenizer from its JSON text, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ragged(lists: list) -> Ragged:
    """Pack lists of ids."""
    first = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(x) for x in lists], out=first[1:])
    return np.fromiter(chain.from_iterable(lists), np.uint32, first[-1]), first


def take(table: Ragged, items: np.ndarray) -> Ragged:
    """The ids of ``items`` of a packed table, packed in that order."""
    ids, first = table
    lengths = (first[1:] - first[:-1])[items]
    out = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.arange(out[-1]) + np.repeat(first[:-1][items] - out[:-1], lengths)], out


def remembered(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], Ragged]:
    """``encode`` for lists of distinct pieces, asked only for pieces it has not been asked for lately."""
    kept: dict[str, list[int]] = {}

    def run(pieces: list[str]) -> Ragged:
        if len(kept) > KEPT_PIECES:
            kept.clear()
        missing = [p for p in pieces if p not in kept]
        kept.update(zip(missing, encode(missing), strict=True))
        return ragged([kept[p] for p in pieces])

    return run


def each_once(of_distinct: Callable[[list[str]], Ragged]) -> Callable[[Iterable[str], int], Ragged]:
    """Ids of many pieces in order, from a function for lists of distinct pieces."""

    def run(pieces: Iterable[str], n: int) -> Ragged:
        pieces = list(pieces)
        distinct = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        return take(of_distinct(list(distinct)), np.fromiter(map(distinct.__getitem__, pieces), np.int64, n))

    return run


def encode_texts(
    texts: list[str],
    cut: Callable[[str], list[str]],
    of_pieces: Callable[[Iterable[str], int], Ragged],
    tokenizer,
) -> Iterator[tuple[int, Ragged]]:
    """Packed ids of chunks of ``texts``, each with the number of its first text."""
    at = 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and (end == at or chars + len(texts[end]) <= CHUNK_CHARS):
            chars += len(texts[end])
            end += 1
        own = texts[at:end]
        plain = [bool(_COVERED.fullmatch(t)) and "<|" not in t for t in own]
        cuts = [cut(t) if p else [] for t, p in zip(own, plain, strict=True)]
        n = np.array([len(c) for c in cuts])
        ids, first = of_pieces(chain.from_iterable(cuts), int(n.sum()))
        first = first[np.concatenate([[0], np.cumsum(n)])]
        if not all(plain):
            whole = iter(tokenizer.encode_batch([t for t, p in zip(own, plain, strict=True) if not p], add_special_tokens=False))
            ids, first = ragged([ids[first[i] : first[i + 1]] if p else next(whole).ids for i, p in enumerate(plain)])
        yield at, (ids, first)
        at = end
