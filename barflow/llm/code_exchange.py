"""Ask the whole corpus about 64-bit codes: a compact shuffle of requests and replies.

Each chunk of documents sends its distinct codes once, sorted and packed to about six bytes, to
the bucket that owns their range. The bucket sees what every chunk knows about a code and answers
each chunk in the order it asked, so replies carry no codes. A code that fills a third of the
corpus is still one entry of each chunk.

A row of Spark per code would hold the same join, at three times the shuffled bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKET_CODES = 1 << 21

REQUEST = "bucket int, chunk int, n int, codes binary, facts binary"
REPLY = "chunk int, bucket int, reply binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative 64-bit integers in as many bytes each as the largest needs."""
    values = np.ascontiguousarray(values, dtype="<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width, n = packed[0], (len(packed) - 1) // packed[0]
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, n).T
    return out.view("<u8").reshape(-1)


def fold_sign(values: np.ndarray) -> np.ndarray:
    """Signed integers as non-negative ones, small where the value is close to zero."""
    return ((values << 1) ^ (values >> 63)).view(np.uint64)


def unfold_sign(folded: np.ndarray) -> np.ndarray:
    return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)


def messages(codes: np.ndarray, buckets: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sorted codes below 2^bits by the bucket that owns them: buckets, starts and ends.

    Only buckets that own a code appear, so the work depends on the codes alone. There may be up to
    2^31 buckets.
    """
    top = min(bits, 32)
    owner = ((codes >> np.uint64(bits - top)) * np.uint64(buckets) >> np.uint64(top)).astype(np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[starts], starts, np.append(starts, len(codes))[1:]


def ask_corpus(chunks: DataFrame, buckets: int, ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
               use: Callable[[pa.Table, np.ndarray], pa.Table], schema: str,
               bits: int = 64) -> DataFrame:
    """Let every chunk learn what all chunks together know about its codes.

    ask(documents) returns the chunk's sorted distinct codes and one non-negative fact for each.
    answer(group, facts) gets the facts of a bucket, sorted by code, with the number of each one's
    code, and returns a non-negative reply to each. use(documents, replies) makes the result rows;
    replies are in the order of ask. Codes are below 2^bits; shorter ones travel in fewer bytes.
    """
    def requests(table: pa.Table) -> pa.Table:
        codes, facts = ask(table)
        owners, starts, ends = messages(codes, buckets, bits)
        cuts = list(zip(starts.tolist(), ends.tolist()))
        chunk = table["chunk"][0].as_py()
        return pa.table({
            "bucket": pa.array(owners, pa.int32()),
            "chunk": pa.array([chunk] * len(cuts), pa.int32()),
            "n": pa.array(ends - starts, pa.int32()),
            "codes": pa.array([codes[s].tobytes() + pack(np.diff(codes[s:e])) for s, e in cuts], pa.binary()),
            "facts": pa.array([pack(facts[s:e]) for s, e in cuts], pa.binary()),
        })

    def replies(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        codes = np.empty(sizes.sum(), dtype=np.uint64)
        facts = np.empty(len(codes), dtype=np.uint64)
        ends = np.cumsum(sizes)
        for n, end, packed, fact in zip(sizes, ends, table["codes"], table["facts"]):
            packed = packed.as_py()
            codes[end - n] = np.frombuffer(packed, np.uint64, 1)[0]
            codes[end - n + 1:end] = unpack(packed[8:])
            np.cumsum(codes[end - n:end], out=codes[end - n:end])
            facts[end - n:end] = unpack(fact.as_py())
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        group = np.zeros(len(codes), dtype=np.int64)
        np.cumsum(codes[1:] != codes[:-1], out=group[1:])
        reply = np.empty(len(codes), dtype=np.uint64)
        reply[order] = answer(group, facts[order])
        return pa.table({
            "chunk": table["chunk"].cast(pa.int32()), "bucket": table["bucket"].cast(pa.int32()),
            "reply": pa.array([pack(reply[end - n:end]) for n, end in zip(sizes, ends)], pa.binary()),
        })

    def used(documents: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        parts = [unpack(x.as_py()) for x in answers["reply"]]
        return use(documents, np.concatenate(parts) if parts else np.empty(0, np.uint64))

    answers = (chunks.groupBy("chunk").applyInArrow(requests, REQUEST)
               .groupBy("bucket").applyInArrow(replies, REPLY))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(used, schema)
