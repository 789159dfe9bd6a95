"""Byte-level byte-pair encoding of whole texts, and decoding.

Texts are taken apart at spaces, and each distinct word of a task is encoded
once: its bytes are merged, again and again, where the union of two neighbours
has the lowest rank.  The new words of some documents are merged side by side,
as rows of one array.  Documents are put together from their words, so that no
word leaves its task.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from catalogkit.llm.tables import text_or_empty

#: How texts are split before merging; no merge crosses a match.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = 1 << 30


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """The token that two neighbouring tokens merge to, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array([*sorted(pairs), NEVER << 32], np.int64)
        self.merged = np.array([*(pairs[k] for k in self.keys[:-1].tolist()), NEVER], np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # A place for each hash finds most pairs at once; the others are looked up in the sorted keys.
        self.mask = (1 << 22) - 1
        self.slot = np.full(self.mask + 1, -1, np.int32)
        self.slot[self._hash(self.keys)] = np.arange(len(self.keys))

    def _hash(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs >> 32) * 40503 + (pairs & 0xFFFFFFFF) * 2654435761 >> 7) & self.mask

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged tokens, NEVER where there is none; a negative token is no token."""
        pairs = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = self.slot[self._hash(pairs)]
        found = np.where((at >= 0) & (self.keys[at] == pairs), self.merged[at], NEVER)
        other = (at >= 0) & (self.keys[at] != pairs) & (pairs >= 0)
        if other.any():  # another pair has the same hash
            place = np.searchsorted(self.keys, pairs[other])
            found[other] = np.where(self.keys[place] == pairs[other], self.merged[place], NEVER)
        return found

    def merge(self, matches: list[bytes]) -> list[list[int]]:
        """The tokens of each match; an array row is as wide as the longest one."""
        sizes = np.array([len(m) for m in matches])
        width = int(sizes.max())
        codes = np.frombuffer(b"".join([m.ljust(width, b"\0") for m in matches]), np.uint8).reshape(-1, width)
        tokens = np.where(np.arange(width) < sizes[:, None], self.single[codes], -1)
        done = np.full_like(tokens, -1)
        rows = np.arange(len(matches))
        unions = self.union(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            width = tokens.shape[1]
            at = unions.argmin(1) if width > 1 else np.zeros(len(rows), int)
            low = unions[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NEVER)
            more = low < NEVER
            done[rows[~more], :width] = tokens[~more]
            rows, tokens, unions, at, low = rows[more], tokens[more], unions[more], at[more], low[more]
            if not len(rows):
                break
            each = np.arange(len(rows))
            tokens[each, at] = low
            kept = np.arange(width - 1)
            tokens = np.take_along_axis(tokens, kept + (kept > at[:, None]), 1)
            unions = np.take_along_axis(unions, kept[:-1] + (kept[:-1] >= at[:, None]), 1)
            before, after = at > 0, at < width - 2
            i, j = each[before], at[before]
            unions[i, j - 1] = self.union(tokens[i, j - 1], tokens[i, j])
            i, j = each[after], at[after]
            unions[i, j] = self.union(tokens[i, j], tokens[i, j + 1])
        ends = (done >= 0).sum(1).tolist()
        return [row[:end] for row, end in zip(done.tolist(), ends, strict=True)]


def merged_long(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one long match: the same merges, with the next one taken from a heap."""
    ends = list(range(1, len(token) + 1))  # a piece starts at i and ends at ends[i]; 0 once it is merged away
    before = list(range(-1, len(token) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(token):
            end = ends[ends[i]]
            rank = ranks.get(token[i:end])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end))

    for i in range(len(token)):
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has been merged since
        ends[i], ends[middle] = end, 0
        if end < len(token):
            before[end] = i
        offer(i)
        offer(before[i])
    return [ranks[token[i:end]] for i, end in enumerate(ends) if end]


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], most_words: int = 300_000, long_word: int = 48
) -> DataFrame:
    """Encode every whole text and decode the tokens again, one row per input row.

    Returns doc_id; n_tokens; ids_sha256, the digest of the decimal ids joined
    by spaces; decoded_sha256, the digest of the decoded bytes.  A null text
    counts as empty.

    A task forgets its words when `most_words` or more of them are known.
    Matches of more than `long_word` bytes are merged with a heap, one by one.
    """
    split = regex.compile(PATTERN)

    def parts(text: str) -> list[str]:
        """Pieces that encode alike on their own: words with the space before them."""
        if "  " in text or text.endswith(" "):
            return split.findall(text)
        head, *others = text.split(" ")
        return [head, *[" " + w for w in others]]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PairTable(ranks)
        size = max(ranks.values()) + 1
        written, bytes_of = [b" %d" % i for i in range(size)], [b""] * size
        for token, rank in ranks.items():
            bytes_of[rank] = token
        ids_of: dict[str, bytes] = {}  # of a word: its decimal ids, each after a space
        raw_of: dict[str, bytes] = {}  # and the bytes that they decode to

        def keep(match: str, ids: list[int]) -> None:
            ids_of[match] = b"".join([written[i] for i in ids])
            raw_of[match] = b"".join([bytes_of[i] for i in ids])

        def learn(words: set[str]) -> None:
            mixed = {w: tuple(split.findall(w)) for w in words if not (w[:1] == " " and w.isascii() and w[1:].isalpha())}
            short: dict[int, list[str]] = {}
            for match in words.difference(mixed).union(*mixed.values()).difference(ids_of):
                raw = match.encode()
                if raw in ranks:
                    keep(match, [ranks[raw]])
                elif len(raw) > long_word:
                    keep(match, merged_long(raw, ranks))
                else:
                    short.setdefault(len(raw) // 4, []).append(match)
            for alike in short.values():
                for at in range(0, len(alike), 5000):
                    some = alike[at : at + 5000]
                    for match, ids in zip(some, table.merge([m.encode() for m in some]), strict=True):
                        keep(match, ids)
            for word, matches in mixed.items():
                ids_of[word] = b"".join([ids_of[m] for m in matches])
                raw_of[word] = b"".join([raw_of[m] for m in matches])

        def encoded(held: list[tuple[int, list[str]]]) -> pa.RecordBatch:
            if len(ids_of) >= most_words:
                ids_of.clear()
                raw_of.clear()
            learn(set().union(*(own for _, own in held)).difference(ids_of))
            out = []
            for doc_id, own in held:
                ids = b"".join(map(ids_of.__getitem__, own))
                raw = b"".join(map(raw_of.__getitem__, own))
                out.append((doc_id, ids.count(b" "), hashlib.sha256(ids[1:]).hexdigest(), hashlib.sha256(raw).hexdigest()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

        for batch in batches:
            held, count = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                held.append((doc_id, parts(text.as_py())))
                count += len(held[-1][1])
                if count >= most_words:
                    yield encoded(held)
                    held, count = [], 0
            if held:
                yield encoded(held)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
