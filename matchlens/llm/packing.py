"""Packing of tokenised documents into training windows.

Whole windows are cut off long documents first. What remains of each document
goes, as it arrives, to the open window whose fill level makes the sum of
squared level counts smallest: an array counts the open windows at each level,
and the piece is placed where it evens out that array. Little is then left
over, because windows of all levels stay at hand for whatever comes next.

Each task packs the documents of its partition on its own, so nothing is
shuffled. At its end, and whenever too many windows are open, the open windows
are poured together into full ones. The last rest of a task is cut into windows
whose sizes are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlens.llm.storage import documents

WINDOW = 2048
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
# Open windows held by a task (at most WINDOW ids each) before they are poured together.
MOST_OPEN = 4096
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 64
# Marks that the tokenizer always separates from a word before them (no apostrophe: 's and the like are one piece).
MARKS = ".,;:!?*#$%&|\"()[]{}"
ID_BYTES = 4

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class WordIds(dict):
    """Token ids, as little-endian bytes, of text between blanks; ids never span white space.

    A word of lower-case letters in normal form is what the tokenizer's own
    preparation would make of it, so it goes straight to the vocabulary.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def _ids(self, word: str) -> bytes:
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            spelled = word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if core != word and core[-1:].isalpha():
            ids = self[core] + self[word[len(core):]]
        else:
            ids = self._ids(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode(text: str | None, path: str) -> bytes:
    """All token ids of the text and the closing id, as little-endian 32-bit numbers."""
    text = text or ""
    lower = text.lower()
    # Lower-casing first saves repeated work; it gives the same ids except for the final sigma and unusual forms.
    if text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)):
        text = lower if "<|" not in text else text
    pieces = text.replace("\n", " ").split(" ")
    return b"".join(map(_word_ids(path).__getitem__, pieces)) + END_OF_TEXT.to_bytes(ID_BYTES, "little")


class LevelPacker:
    """Packs pieces into windows; yields finished windows as lists of pieces.

    A piece is (document, start, ids, document length), its ids as bytes.
    """

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window = window
        self.most_open = most_open
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]

    def add(self, doc, ids: bytes) -> Iterator[list[tuple]]:
        total = len(ids) // ID_BYTES
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[start * ID_BYTES:(start + self.window) * ID_BYTES], total)]
        if whole < total:
            yield from self._place((doc, whole, ids[whole * ID_BYTES:], total), total - whole)
        if self.counts.sum() > self.most_open:
            yield from self._pour(keep_rest=True)

    def _place(self, piece: tuple, size: int) -> Iterator[list[tuple]]:
        here, there = self.counts[:self.window + 1 - size], self.counts[size:]
        # Change of the sum of squares when a window moves from level h to h + size.
        change = 2 * (there - here) + 2
        change[here == 0] = np.iinfo(np.int64).max
        if here[-1]:
            change[-1] = 1 - 2 * here[-1]
        change[0] = 2 * there[0] + 1
        level = int(np.argmin(change))
        pieces = self.open[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def _pour(self, keep_rest: bool) -> Iterator[list[tuple]]:
        """Empty the open windows, fullest first, into full ones; pieces are cut where a window ends."""
        waiting = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        self.open = [[] for _ in self.open]
        self.counts[:] = 0
        left = sum(len(piece[2]) for piece in waiting) // ID_BYTES
        target, filled, pieces = self._next_size(left, keep_rest), 0, []
        for doc, start, ids, total in waiting:
            while ids:
                cut = ids[:(target - filled) * ID_BYTES]
                pieces.append((doc, start, cut, total))
                size = len(cut) // ID_BYTES
                ids, start, filled, left = ids[len(cut):], start + size, filled + size, left - size
                if filled == target and (target == self.window or not keep_rest):
                    yield pieces
                    target, filled, pieces = self._next_size(left, keep_rest), 0, []
        if pieces:
            self.open[filled].append(pieces)
            self.counts[filled] += 1

    def _next_size(self, left: int, keep_rest: bool) -> int:
        return self.window if left >= self.window or keep_rest or not left else 1 << (left.bit_length() - 1)

    def finish(self) -> Iterator[list[tuple]]:
        yield from self._pour(keep_rest=False)


def _pack(path: str, window: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = LevelPacker(window)
        # Windows are numbered within the partition, below the partition's own number.
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def write(windows: Iterator[list[tuple]]) -> None:
            nonlocal number
            for pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    length = len(ids) // ID_BYTES
                    rows.append((doc, start, length, zlib.crc32(ids), total, number, offset))
                    offset += length
                number += 1

        def table() -> pd.DataFrame:
            columns = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
            out = pd.DataFrame(rows, columns=columns)
            out["doc_id"] = out["doc_id"].astype("Int64")
            rows.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                write(packer.add(None if pd.isna(doc) else int(doc), encode(text, path)))
            yield table()
        write(packer.finish())
        yield table()

    return pack


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Place every token of every document in exactly one window; one row per piece.

    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Null and empty texts are their closing id alone.
    Repeated rows are packed each time they occur, rows with a null id too.
    ``vocabulary`` is a tokenizer file; by default the one in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_pack(path, window), PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids."""
    return pack_documents(documents(spark, data_dir))
