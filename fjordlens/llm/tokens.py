"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_OF_DOCUMENT = 0
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{400}")
_BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
_PART = 1 << 20


class Encoder:
    """Ids of a byte-level BPE tokenizer file, as the tokenizers library gives them.

    Where ids follow the order of merges, as in such files, tiktoken finds the same ids about five times as
    fast.  It can't hold very long runs of white space, so texts with one go to the tokenizers library.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        self._exact = Tokenizer.from_str(definition)
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[letter] for letter in token): number
                 for token, number in model["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text, encoded in parts that end between two words, where no token spans."""
        parts, start = [np.zeros(0, np.uint32)], 0
        while start < len(text):
            cut = _BETWEEN_WORDS.search(text, start + _PART)
            part = text[start:cut.start()] if cut else text[start:]
            found = (self._exact.encode(part, add_special_tokens=False).ids if _LONG_SPACE.search(part)
                     else self._fast.encode(part, allowed_special="all"))
            parts.append(np.array(found, np.uint32))
            start += len(part)
        return np.concatenate(parts)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document, ended by token 0.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit little-endian numbers).
    Only longer documents are cut, and only their first piece may be shorter than ``capacity``.  A null
    or empty text is one piece that holds token 0 alone.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, start in enumerate(starts):
                    part = ids[start:start + capacity if piece else first]
                    rows.append((doc_id, piece, start, len(part), part.astype("<u4").tobytes()))
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows, batch.column(0).type)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, batch.column(0).type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = {"doc_id": id_type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())],
                                      names=list(kinds))
