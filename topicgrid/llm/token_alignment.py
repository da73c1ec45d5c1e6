"""Aligns the tokens that two tokenizers make of the same texts.

Both token streams of a batch are flattened into Arrow columns. Running sums
of token lengths give every token's end byte in its document, and a full join
on (document, end) finds the bytes where tokens of both sides end. These cut a
document into groups. In order of their ends, each row of the join is one link:
a pair of tokens that overlap, one from either side.

Each task counts in how many of its documents a pair of ids is linked, and
Spark adds the counts up. Counts are then looked up part by part, so a table of
pairs of any size fits the tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from topicgrid.llm.arrays import over_chunks, text_bytes

#: Pairs of ids whose counts are sent to every task at once.
PART_PAIRS = 2_000_000
#: Linked pairs that a task counts at once.
_COUNTED = 2_000_000
SPACE = "▁"
#: How byte-level tokenizers part a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are and the others as the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE tokenizer from its JSON file, whose ids must follow the order of merges.

    Strings of its special tokens are plain text. Every text gets a space in front.
    """

    def __init__(self, file: bytes):
        model = json.loads(file)["model"]
        letters = _byte_letters()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        known = {*merged}
        ranks = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items() if i in known or len(name) == 1}
        self.encoding = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts the space in front of a text itself."""

    def __init__(self, file: bytes):
        self.processor = SentencePieceProcessor(model_proto=file)
        names = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace(SPACE, " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def token_ends(lists: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> tuple[pa.Table, np.ndarray]:
    """id, text and end byte of every token, and which texts the tokens spell exactly."""
    ids, parents = lists.flatten(), np.asarray(pc.list_parent_indices(lists), np.int64)
    spelled, ends = text_bytes(tokens.take(ids))
    first = ends[np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists)))))]
    exact = np.array([spelled[a:b].tobytes() == text for a, b, text in zip(first[:-1], first[1:], texts, strict=True)], bool)
    return pa.table({"id": ids, "text": parents, "end": ends[1:] - first[:-1][parents]}), exact


def join_ends(a: pa.Table, b: pa.Table, width: int) -> pa.Table:
    """key, a and b for every byte where a token ends, in order; a side where none ends there is null.

    key is the text's number times `width`, which exceeds every end, plus the end byte.
    """
    sides = [pa.table({"key": np.asarray(t["text"]) * width + np.asarray(t["end"]), name: t["id"]}) for t, name in ((a, "a"), (b, "b"))]
    return sides[0].join(sides[1], "key", join_type="full outer", use_threads=False).sort_by("key")


def write_groups(met: pa.Table, text_of: np.ndarray, texts: int, signs: pa.Array, second: int) -> list[bytes]:
    """Each text's groups as 'a1,a2|b1;a3|b2,b3'.

    `signs` has every id twice, with a comma and with the sign after the last
    token of its side in a group; those of the second side begin at `second`.
    """
    has = [np.asarray(pc.is_valid(met[name])) for name in ("a", "b")]
    closes = has[0] & has[1]
    group = np.concatenate(([0], np.cumsum(closes)))[:-1]
    groups = [group[h] for h in has]
    # the tokens of both sides in one row: within a group those of the first side come first
    shifts = np.searchsorted(groups[1], groups[0]), np.searchsorted(groups[0], groups[1], side="right")
    order = np.empty(sum(map(len, groups)), np.int64)
    for name, h, shift, offset in zip(("a", "b"), has, shifts, (0, second), strict=True):
        order[np.arange(len(shift)) + shift] = np.asarray(met[name].drop_null(), np.int64) * 2 + closes[h] + offset
    data, ends = text_bytes(signs.take(pa.array(order)))
    cuts = ends[np.concatenate(([0], np.cumsum(sum(np.bincount(text_of[h], minlength=texts) for h in has))))]
    return [data[start:max(stop - 1, start)].tobytes() for start, stop in zip(cuts[:-1], cuts[1:], strict=True)]


def _pack(pairs: np.ndarray, links: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, where the high ones compress away."""
    return zstandard.compress(np.ascontiguousarray(np.concatenate((pairs, links)).view(np.uint8).reshape(-1, 8).T), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Two rows: the pairs and how often each is linked."""
    data = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return np.ascontiguousarray(data.reshape(8, -1).T).view(np.int64).reshape(2, -1)


def align(documents: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and pairs, the packed counts of linked ids.

    `first` is the file of a byte-level BPE tokenizer, `second` that of a
    SentencePiece model. A text has no tokens if it is null or empty, or if
    either side's tokens do not spell a space and the text exactly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevel(first), Pieces(second)
        tokens = [pa.array(side.tokens, pa.binary()) for side in sides]
        signs = pa.array([f"{i}{sign}".encode() for side, end in zip(sides, "|;", strict=True)
                          for i in range(len(side.tokens)) for sign in (",", end)], pa.binary())

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spaced = [b" " + t.encode() for t in texts]
            width = max(map(len, spaced)) + 1
            (a, same_a), (b, same_b) = (token_ends(pa.array(side.encode(texts), pa.list_(pa.int32())), known, spaced)
                                        for side, known in zip(sides, tokens, strict=True))
            keep = same_a & same_b & np.array([bool(t) for t in texts])
            a, b = (t if keep.all() else t.filter(pa.array(keep[np.asarray(t["text"])])) for t in (a, b))
            met = join_ends(a, b, width)
            text_of = np.asarray(met["key"]) // width
            written = write_groups(met, text_of, len(texts), signs, 2 * len(tokens[0]))
            # the token over a byte is the next one to end; the last tokens of a text end together
            left, right = (np.asarray(pc.fill_null_backward(met[name]), np.int64) for name in ("a", "b"))
            linked = (pa.table({"text": text_of, "pair": left * len(tokens[1]) + right})
                      .group_by(["text", "pair"]).aggregate([([], "count_all")]).sort_by("text"))  # groups come in any order
            pairs, links = (np.asarray(linked[name], np.int64) for name in ("pair", "count_all"))
            cuts = np.searchsorted(np.asarray(linked["text"]), np.arange(len(texts) + 1))
            closes = np.asarray(pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"])))
            counts = [np.bincount(np.asarray(x), minlength=len(texts)) for x in (a["text"], b["text"], text_of[closes], text_of)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written]),
                 pa.array([_pack(pairs[i:j], links[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
        yield from over_chunks(step)(batches)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """pair, a, b, documents and best: in how many documents two ids are linked, and whether no id of b has more with this a."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        def counted() -> pa.RecordBatch:
            made = pa.table({"pair": np.concatenate(waiting)}).group_by("pair").aggregate([([], "count_all")]).combine_chunks()
            return pa.RecordBatch.from_arrays([made[c].combine_chunks() for c in ("pair", "count_all")], ["pair", "documents"])
        for batch in batches:
            for packed in batch.column("pairs"):
                waiting.append(_unpack(packed)[0])
                size += len(waiting[-1])
                if size >= _COUNTED:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()

    return (aligned.select("pairs").mapInArrow(count, "pair long, documents long")
            .groupBy("pair").agg(F.sum("documents").alias("documents"))
            .select("pair", F.expr(f"int(pair div {second_size})").alias("a"), F.expr(f"int(pair % {second_size})").alias("b"), "documents")
            .withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a"))))


def with_pair_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with n_best, the links whose pair is `best`, and count_sum, the documents of all links' pairs."""
    parts = max(-(-counts.count() // PART_PAIRS), 1)
    names = [c for c in aligned.columns if c != "pairs"]
    made = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        # about PART_PAIRS rows of two numbers
        known = (counts.where(F.expr(f"pmod(xxhash64(pair), {parts}) = {part}"))
                 .select("pair", (F.col("documents") * 2 + F.col("best").cast("long")).alias("value")).toArrow().sort_by("pair"))
        keys, values = (np.append(np.asarray(known[c]), end) for c, end in (("pair", np.iinfo(np.int64).max), ("value", 0)))

        def look_up(batches: Iterator[pa.RecordBatch], keys=keys, values=values) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = []
                for packed in batch.column("pairs"):
                    pairs, links = _unpack(packed)
                    at = np.searchsorted(keys, pairs)
                    value = np.where(keys[at] == pairs, values[at], 0)
                    sums.append((int(links @ (value & 1)), int(links @ (value >> 1))))
                for k, name in enumerate(("n_best", "count_sum")):
                    total = pc.add(batch.column(name), pa.array([s[k] for s in sums], pa.int64()))
                    batch = batch.set_column(batch.schema.get_field_index(name), name, total)
                yield batch

        made = made.mapInArrow(look_up, made.schema)
        if part < parts - 1:
            made = made.checkpoint()  # so that one part at a time is held
    return made.select(*names, "n_best", "count_sum")


def _read(file: str) -> bytes:
    with open(file, "rb") as opened:  # read once by the driver and sent along with the tasks
        return opened.read()


def alignment(documents: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Per row doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum; zeros and '' without tokens."""
    first, second = _read(first_file), _read(second_file)
    aligned = align(documents, first, second).checkpoint()
    return with_pair_counts(aligned, pair_counts(aligned, len(Pieces(second).tokens)).checkpoint())


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
