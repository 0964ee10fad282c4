"""Write documents as token ids in compressed byte planes, and read them back.

A token set is a folder of two Parquet tables. The rows of ``chunks`` hold whole documents in order,
by doc_id unless another order is given; ``starts`` says how many ids come before each chunk.
Columns of a chunk:

- part, chunk: its place; chunks follow each other by part, then chunk
- doc_ids, sizes: the chunk index, which names its documents and their numbers of ids
- n_ids: ids in the chunk
- planes: for each block of BLOCK_IDS ids, one zstandard frame per byte of an id: first the lowest
  bytes of all ids of the block, then the next ones

Ids of one byte position resemble each other more than neighbouring bytes do, which is what makes
the planes small.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from barflow.llm.corpus import NO_ID, known_id, text_size
from barflow.llm.word_tokens import WordTokens
from barflow.llm.words import slices, split_words
from barflow.session import run_folder
from barflow.sources.tables import read_table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PART_BYTES = 32 << 20
BYTES_AT_ONCE = 2 << 20
END_ID = 2
CHUNK = "part int, chunk int, n_ids long, doc_ids array<long>, sizes array<int>, planes array<array<binary>>"
ARROW_CHUNK = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("sizes", pa.list_(pa.int32())), ("planes", pa.list_(pa.list_(pa.binary())))])


def encode_texts(texts: pa.Array, known: WordTokens, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by end_id, and their number for each text.

    The tokenizer must split texts at white space, which has no ids of its own, and between letters
    and punctuation. Each distinct word is then encoded once.
    """
    words = split_words(texts, stops=True)
    number = known.find(words)
    last = np.cumsum(words.per_row)
    order = np.insert(number, last, len(known.size))  # the end id follows each text's last word
    size = np.append(known.size, 1)[order]
    begin = np.append(known.begin, len(known.ids))[order]
    ids = np.append(known.ids, np.uint32(end_id))[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]
    return ids, np.add.reduceat(size, np.concatenate([[0], last[:-1] + np.arange(1, len(last))]))


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """Blocks of ids as compressed byte planes."""
    press = zstandard.ZstdCompressor(level=1)
    out = []
    for k in range(0, len(ids), BLOCK_IDS):
        block = ids[k:k + BLOCK_IDS].astype("<u4")
        width = max(1, (int(block.max()).bit_length() + 7) // 8)
        out.append([press.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T[:width]])
    return out


def from_planes(planes: list[list[bytes]]) -> np.ndarray:
    out = [np.empty(0, np.uint32)]
    for block in planes:
        rows = [np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8) for plane in block]
        ids = np.zeros((len(rows[0]), 4), dtype=np.uint8)
        ids[:, :len(rows)] = np.stack(rows, axis=1)
        out.append(ids.view("<u4").reshape(-1))
    return np.concatenate(out)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      order: list[Column] | None = None) -> None:
    """Encode every whole text with the tokenizers file, close it with end_id and write a token set to a new folder.

    Documents follow each other by order, or else by doc_id. A null or empty text is its end id alone.
    Rows that share a doc_id stay apart, ordered by a hash of their text; those with a null doc_id come
    last. docs needs doc_id and text. See encode_texts for what the tokenizer must do.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    parts = max(1, -(-text_size(docs) // PART_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        known, chunk = WordTokens(Tokenizer.from_str(model.value)), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        part = None

        def written() -> pa.RecordBatch:
            doc_ids, ids, sizes = map(np.concatenate, zip(*held))
            row = {"part": part, "chunk": chunk, "n_ids": len(ids), "doc_ids": doc_ids, "sizes": sizes, "planes": to_planes(ids)}
            return pa.RecordBatch.from_pylist([row], schema=ARROW_CHUNK)

        for batch in batches:
            for k, texts in slices(batch.column("text"), BYTES_AT_ONCE):
                part = batch.column("part")[k].as_py()
                held.append((batch.column("doc_id")[k:k + len(texts)].to_numpy(), *encode_texts(texts, known, end_id)))
                if sum(len(ids) for _, ids, _ in held) >= CHUNK_IDS:
                    yield written()
                    held, chunk = [], chunk + 1
        if held:
            yield written()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    place = F.struct(*(order or [doc_id, F.xxhash64("text")]))
    in_order = (docs.select(doc_id.alias("doc_id"), "text", place.alias("place")).repartitionByRange(parts, "place")
                .sortWithinPartitions("place").select("doc_id", "text", F.spark_partition_id().alias("part")))
    in_order.mapInArrow(encode, CHUNK).write.parquet(f"{folder}/chunks")
    _chunk_starts(docs.sparkSession.read.schema(CHUNK).parquet(f"{folder}/chunks")).write.parquet(f"{folder}/starts")


def _chunk_starts(chunks: DataFrame) -> DataFrame:
    """part, chunk and before, the number of ids in all earlier chunks.

    Sums run over the chunks of a part, the parts of a block and the blocks, so none covers more than
    a small share of the index.
    """
    def earlier(order: str, *within: str) -> Column:
        sums = F.sum("n").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(sums, F.lit(0))

    block = F.shiftright("part", 12).alias("block")
    sizes = chunks.select(block, "part", "chunk", F.col("n_ids").alias("n"))
    parts, blocks = (sizes.groupBy(*by).agg(F.sum("n").alias("n")) for by in (("block", "part"), ("block",)))
    return (sizes.withColumn("in_part", earlier("chunk", "part")).drop("n")
            .join(parts.select("part", earlier("part", "block").alias("in_block")), "part")
            .join(blocks.select("block", earlier("block").alias("in_set")), "block")
            .select("part", "chunk", (F.col("in_part") + F.col("in_block") + F.col("in_set")).alias("before")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token set: doc_id, start (ids of all documents before it), n_tokens and ids, packed as
    little-endian unsigned 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["planes"]), np.cumsum(row["sizes"])
                cuts = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends.tolist(), row["sizes"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["sizes"] + row["before"], pa.int64()),
                     pa.array(row["sizes"], pa.int64()), pa.array(cuts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    chunks = spark.read.schema(CHUNK).parquet(f"{folder}/chunks")
    starts = spark.read.schema("part int, chunk int, before long").parquet(f"{folder}/starts")
    return (chunks.join(starts, ["part", "chunk"]).select("before", "doc_ids", "sizes", "planes")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary").withColumn("doc_id", known_id()))


def token_digests(docs: DataFrame, tokenizer_file: str, order: list[Column] | None = None) -> DataFrame:
    """Write docs as a token set in the shared scratch folder; per document, what reading it back gives."""
    folder = run_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_file, order=order)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the corpus's token set, with a checksum of its ids."""
    return token_digests(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
