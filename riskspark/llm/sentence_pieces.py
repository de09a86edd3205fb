"""Exact SentencePiece encoding and decoding through a table of distinct words.

A BPE model whose pieces never cross from a character to a following white-space
marker treats every marked word on its own. So each distinct marked word is
segmented once, and a text's ids are the table's entries joined by position.
Most words of a corpus repeat, which saves most of the segmentation.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches

MARKER = "▁"
#: Distinct words a worker keeps, at some 200 bytes each, for as long as it runs. Beyond it the older half stays, as
#: common words are met early; most others never come again, so a larger table would save little.
TABLE_WORDS = 200_000
#: Characters of the longest word that is kept: text without spaces is one long word, which hardly ever repeats.
KEPT_CHARS = 64
#: Characters of text handled at once. A worker also holds their ids and the decoded text, some of it twice.
SLICE_CHARS = 1_000_000
_CHUNK = re.compile(" +[^ ]*")


class _WordTable(dict):
    """The ids of each word met so far, unless it is very long; a new word is segmented when it is looked up."""

    def __init__(self, segment: Callable[[str], list[int]], known: dict[str, bytes]):
        super().__init__(known)
        self.segment = segment

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.segment(word)).tobytes()
        if len(word) <= KEPT_CHARS:
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes whole texts exactly as the library does with the same model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.library.normalize("ﬁ  x") != "▁ﬁ▁▁x":
            raise ValueError("the model's pieces cross white space, or it rewrites text: words can't be encoded apart")
        self.begin, self.end = (np.uint32(x).tobytes() for x in (self.library.bos_id(), self.library.eos_id()))
        # An empty text has no ids, but an empty word is a marker alone.
        self.table = _WordTable(self.library.encode, {"": np.uint32(self.library.piece_to_id(MARKER)).tobytes()})

    def _words(self, text: str) -> list[str]:
        """The text cut before each run of spaces, without the first marker of each piece."""
        text = text.replace(MARKER, " ")
        if not text:
            return []
        if text[0] != " " and text[-1] != " " and "  " not in text:
            return text.split(" ")
        return [chunk[1:] for chunk in _CHUNK.findall(" " + text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end, as little-endian unsigned 32-bit integers."""
        if len(self.table) > TABLE_WORDS:
            self.table = _WordTable(self.library.encode, dict(islice(self.table.items(), TABLE_WORDS // 2)))
        entry = self.table.__getitem__
        return [b"".join((self.begin, *map(entry, self._words(text)), self.end)) for text in texts]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The worker's codec, whose table goes on from task to task."""
    return PieceCodec(model)


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in lists of bounded total length; nulls are empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def read_model(model_file: str) -> bytes:
    """The model's bytes, which travel with the tasks; it need not lie on every machine."""
    with open(model_file, "rb") as file:
        return file.read()


def encoded_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (begin and end ids included, as
    little-endian unsigned 32-bit integers) and ``decoded``. A null text counts
    as empty and has the two outer ids alone. Repeated rows give repeated results.
    """
    model = read_model(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                ids = own.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(texts)),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(map(own.decode, ids), pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
                at += len(texts)

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
