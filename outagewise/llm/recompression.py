"""Recompression of word sequences into named phrases.

Each round first names runs of one symbol and then pairs of neighbours.  Which
neighbours pair up depends on the two names alone, and a name is a hash of what
it stands for, so equal text gets equal names in every document without any
table of names.  Only near the ends of an equal stretch may the names differ,
because there they also depend on what lies outside it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _name(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed * _MIX


class Phrases(NamedTuple):
    """Names of consecutive stretches of a word sequence.

    Each phrase starts at word ``start`` and owes its name and extent to the
    words from ``seen_from`` up to ``seen_to`` alone.  A phrase that owes them
    to the start or end of the text as well reaches beyond the text there.
    """

    name: np.ndarray
    start: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray


def _merge(phrases: Phrases, names: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray) -> Phrases:
    """Join phrases into groups that begin where ``first`` is set.

    ``left`` and ``right`` mark groups that also depend on the neighbour there.
    """
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(first)) - 1
    outside = phrases.seen_to[-1] + 1
    before = np.append(-1, phrases.seen_from[:-1])[at]
    after = np.append(phrases.seen_to[1:], outside)[last]
    seen_from = np.minimum.reduceat(phrases.seen_from, at)
    seen_to = np.maximum.reduceat(phrases.seen_to, at)
    return Phrases(
        names,
        phrases.start[at],
        np.where(left, np.minimum(seen_from, before), seen_from),
        np.where(right, np.maximum(seen_to, after), seen_to),
    )


def _name_runs(phrases: Phrases) -> Phrases:
    first = np.append(True, phrases.name[1:] != phrases.name[:-1])
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, len(first))).astype(np.uint64)
    names = np.where(length > 1, _name(phrases.name[at], length), phrases.name[at])
    always = np.ones(len(at), bool)
    return _merge(phrases, names, first, always, always)


def _name_pairs(phrases: Phrases, round_no: int) -> Phrases:
    side = (_name(phrases.name, np.full(len(phrases.name), round_no, np.uint64)) >> np.uint64(63)).astype(bool)
    second = np.append(False, ~side[:-1] & side[1:])
    first = ~second
    at = np.flatnonzero(first)
    paired = np.append(second[1:], False)[at]
    following = np.append(phrases.name[1:], phrases.name[:1])[at]
    names = np.where(paired, _name(phrases.name[at], following), phrases.name[at])
    alone = ~paired
    return _merge(phrases, names, first, alone & side[at], alone & ~side[at])


def recompress(words: np.ndarray, rounds: int) -> Phrases:
    """Phrases of a sequence of 64-bit word hashes after ``rounds`` rounds."""
    place = np.arange(len(words))
    phrases = Phrases(words, place, place, place + 1)
    for round_no in range(rounds if len(words) else 0):
        phrases = _name_pairs(_name_runs(phrases), round_no)
    return phrases
