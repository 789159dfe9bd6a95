"""Best-fit packing of tokenised documents into sequences of bounded length.

Documents go in order of falling length, each into the sequence whose gap fits
it best; where none fits, a new one is opened.  Documents of one length are
interchangeable, and so are sequences with one gap.  The rounds therefore work
on runs: all documents of a length sweep over the gaps from the tightest up,
conflicts are resolved by rank (the k-th document takes the k-th place), gaps
are updated, and the next length follows.  The state of the rounds is bounded
by the sequence length, however many documents there are; the documents
themselves are tokenised, ranked and placed where they lie.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalogkit.llm.tables import stored, text_or_empty, worker_memory

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def lowered(word: str) -> str:
    """Lower case letter by letter, as tokenizers do; str.lower() treats a final sigma apart."""
    return "".join(map(str.lower, word)) if "\u03a3" in word else word.lower()


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space, one distinct word once.

    `remember` bounds the number of words kept for later texts: those met first,
    among which are the common ones.  With `lasting` they are kept for later tasks
    of the same Python process too.
    """

    def __init__(self, definition: str, remember: int = 400_000, lasting: bool = True):
        self.tokenizer = Tokenizer.from_str(definition)
        self.remember = remember
        self.known = worker_memory(f"words_{zlib.crc32(definition.encode())}") if lasting else {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _apart(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _plain(self, words: list[str]) -> list[bytes]:
        """Words of letters only, encoded as one text and taken apart after each word's last token."""
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self._apart(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before; a full stop or comma at a word's end is a token of its own."""
        known = self.known
        parts = []  # of each word: its letters in lower case or all of it, and a mark at its end
        for word in words:
            core, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
            low = core.lower() if core.isascii() else lowered(core)
            parts.append((low, mark) if low.isalpha() else (word, ""))
        wanted = [w for w in {core for core, _ in parts} | {".", ","} if w not in known]
        plain = [w for w in wanted if w.isalpha()]
        for at in range(0, len(plain), 1000):
            chunk = plain[at : at + 1000]
            known.update(zip(chunk, self._plain(chunk), strict=True))
        other = [w for w in wanted if not w.isalpha()]
        known.update(zip(other, self._apart(other), strict=True))
        for word, (core, mark) in zip(words, parts, strict=True):
            known[word] = known[core] + known[mark] if mark else known[core]

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from memory where it was met before."""
        found = list(map(self.known.get, words))
        new = [at for at, ids in enumerate(found) if ids is None]
        self.learn([words[at] for at in new])
        for at in new:
            found[at] = self.known[words[at]]
        while len(self.known) > self.remember:  # common words are met first, so the latest go
            self.known.popitem()
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text as little-endian 32-bit integers."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = pa.array(self.ids_of(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        raw = memoryview(ids.buffers()[2] or b"") if len(ids) else memoryview(b"")
        borders = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            yield bytes(raw[a:b])


def pack_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` documents of each length into sequences of `capacity` tokens.

    Returns runs (length, first rank, first sequence, documents per sequence,
    offset): from the first rank on, so many documents of that length go into
    each following sequence, one behind the other from the offset.
    """
    runs = []
    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number of sequences)
    gaps: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in open_gaps:
                open_gaps[gap] = []
                insort(gaps, gap)
            open_gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del open_gaps[gap], gaps[at]
            else:
                gap = capacity
                first, many = sequences, -(-left // (capacity // length))
                sequences += many
            each = min(gap // length, left)
            used = min(many, left // each)
            runs.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, many - used)
            rank, left = rank + used * each, left - used * each
    return runs


def document_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_words: bool = True
) -> DataFrame:
    """Token pieces of every whole text, each numbered among those of its length in its partition."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, lasting=keep_words)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                rows = []
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"]), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_words: bool = True
) -> DataFrame:
    """Pack the tokens of all documents into as few sequences as best fit finds.

    `tokenizer` is the definition of a tokenizer as JSON text.  Each document
    ends with `end_id`; one longer than `capacity` is cut into pieces of that
    length and a rest.  Returns one row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.  Null and empty texts are one end token;
    repeated rows are packed each.  `keep_words` lets tasks find words that earlier
    ones have encoded, at the cost of memory that other work after it lacks.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity, end_id, keep_words), "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("part")) - F.col("many")
    offsets = parts.select("length", "part", before.alias("before"))
    counts = {r["length"]: r["many"] for r in parts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    runs = np.array(sorted(pack_runs(counts, capacity)) or [(0, 0, 0, 1, 0)], np.int64)
    borders = runs[:, 0] << 44 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, sequence, each, offset = runs[np.searchsorted(borders, length << 44 | rank, "right") - 1].T
        return pd.DataFrame({
            "sequence_id": sequence + (rank - first) // each,
            "offset": offset + (rank - first) % each * length,
        })

    return (
        pieces.join(offsets, ["length", "part"])
        .select("*", place("length", F.col("nth") + F.col("before")).alias("_p"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "_p.sequence_id", "_p.offset")
    )
