"""Byte-level BPE by tree reduction: texts are encoded in halves that are then joined.

Encoded texts form a monoid. Two neighbours are joined by encoding anew only a
window around their boundary. The split pattern always ends a match between a
visible character and a space or newline after it, so a window that starts and
ends at such places leaves every token outside it as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from vesta.llm.tokens import make_encoding

SURE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


class TreeEncoder:
    """Encodes and decodes texts of any length; texts over ``leaf`` characters are halved."""

    def __init__(self, encoding: tiktoken.Encoding, leaf: int = 256, window: int = 64):
        self.encoding, self.leaf, self.window = encoding, leaf, window
        self.token_bytes = {encoding.encode_single_token(t): t for t in encoding.token_byte_values()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        start, end = self.cut_before_end(left), self.cut_after_start(right)
        middle = self.encoding.encode_ordinary(left[start:] + right[:end])
        kept = len(left_ids) - self.tokens_in(reversed(left_ids), len(left[start:].encode()))
        return left_ids[:kept] + middle + right_ids[self.tokens_in(right_ids, len(right[:end].encode())):]

    def cut_before_end(self, text: str) -> int:
        """The last sure cut of ``text``, sought in a window that doubles until it has one; else its start."""
        size = self.window
        while size < len(text):
            if cuts := [m.start() for m in SURE_CUT.finditer(text, len(text) - size)]:
                return cuts[-1]
            size *= 2
        return max((m.start() for m in SURE_CUT.finditer(text)), default=0)

    def cut_after_start(self, text: str) -> int:
        """The first sure cut of ``text``, else its end."""
        found = SURE_CUT.search(text)
        return found.start() if found else len(text)

    def tokens_in(self, ids: Iterator[int] | list[int], n_bytes: int) -> int:
        """How many of the first ``ids`` make up ``n_bytes`` bytes."""
        count = 0
        for i in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.token_bytes[i])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids: halves are decoded by themselves and concatenated."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, ids (array of int; left out unless ``with_ids``), n_tokens,
    ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256 (of the
    bytes decoded from the ids). Null and empty texts have no ids. Rows are
    handled one by one, so repeated rows and ids are simply encoded again.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(make_encoding(vocabulary.value))
        written = {i: str(i) for i in encoder.token_bytes}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "")
                row = {"doc_id": doc_id, "n_tokens": len(ids),
                       "ids_sha256": hashlib.sha256(" ".join(map(written.__getitem__, ids)).encode()).hexdigest(),
                       "decoded_sha256": hashlib.sha256(encoder.decode(ids)).hexdigest()}
                rows.append(row | {"ids": ids} if with_ids else row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)
    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
