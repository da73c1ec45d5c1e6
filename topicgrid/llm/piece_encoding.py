"""SentencePiece encoding that keeps every piece's place in the source text, and decoding.

The model's normaliser replaces the longest prefix its compiled character map
knows, again and again, and says from which source character each normalised
one comes. Each text is encoded whole, and its pieces are projected through that
one alignment to byte spans in the original text. Where a model changes nothing
but spaces, running sums of the pieces' own lengths are the alignment.

A task holds one text's ids as Python numbers: some 20 bytes for each byte of text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from topicgrid.llm.arrays import over_chunks

SPACE = "▁"
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class Encoder:
    """A model that encodes, decodes and tells where in the source each piece stands."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.normalizer = SentencePieceNormalizer(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = {p for i, p in enumerate(pieces) if self.processor.is_byte(i)}
        self.sizes = np.array([1 if p in self.bytes else len(p.replace(SPACE, " ").encode()) for p in pieces], np.int64)
        self.digits = [str(i).encode() for i in range(len(pieces))]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        return self.processor.encode([t or "" for t in texts], num_threads=1)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids) if ids else ""

    def spans(self, text: str | None, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First source byte and end of every piece; the space that the model puts before a text takes none."""
        if not ids:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.cumsum(self.sizes[ids]) - 1
        if ends[-1] == len(text.encode()) and self._plain(text):
            return np.concatenate(([0], ends[:-1])), ends
        return self._aligned(text)

    def _plain(self, text: str) -> bool:
        """Whether normalising puts a space before the text, writes spaces as a sign and does nothing else."""
        return SPACE not in text and self.normalizer.normalize(text) == SPACE + text.replace(" ", SPACE)

    def _aligned(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        _, origin = self.normalizer.normalize(text, with_offsets=True)
        at = [0]
        for char in text:
            at.append(at[-1] + len(char.encode()))
        spans, char, part = [], 0, 0
        for piece in self.processor.encode(text, out_type=str):
            if piece in self.bytes:  # one byte of a character that has no piece of its own
                part = part if int(_BYTE.match(piece)[1], 16) & 0xC0 == 0x80 else 0
                char += part == 0
                start, end = at[origin[char - 1]], at[origin[char]]
                spans.append((min(start + part, end), min(start + part + 1, end)))
                part += 1
            else:
                spans.append((at[origin[char]], at[origin[char + len(piece)]]))
                char += len(piece)
        starts, ends = np.array(spans, np.int64).T
        return starts, ends


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:  # read once by the driver and sent along with the tasks
        return file.read()


def encode(documents: DataFrame, model_file: str, with_spans: bool = True) -> DataFrame:
    """doc_id and ids of every text, and starts and ends: the span of source bytes of each piece.

    No begin or end ids, no sampling. A null or empty text has no pieces.
    """
    names = ["ids", "starts", "ends"] if with_spans else ["ids"]
    model = _model(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").to_pylist()
            columns = [encoder.encode(texts)]
            if with_spans:
                columns += zip(*(encoder.spans(*pair) for pair in zip(texts, columns[0], strict=True)), strict=True)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int32())) for c in columns)], ["doc_id", *names])
        yield from over_chunks(step)(batches)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, ", ".join([f"doc_id {kind}", *(f"{name} array<int>" for name in names)]))


def encoding_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256, and n_bytes, the end of the last piece in the source.

    The digests are taken inside the tasks, so no id lists travel. A null or empty text has no pieces.
    """
    model = _model(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, texts = [], batch.column("text").to_pylist()
            for text, ids in zip(texts, encoder.encode(texts), strict=True):
                _, ends = encoder.spans(text, ids)
                rows.append((len(ids), hashlib.sha256(b",".join([encoder.digits[i] for i in ids])).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest(), int(ends[-1]) if ids else 0))
            n_tokens, ids, decoded, n_bytes = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(ids), pa.array(decoded),
                 pa.array(n_bytes, pa.int64())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])
        yield from over_chunks(step)(batches)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the 32k BPE model in the folder TOKENIZER_DIR names."""
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
