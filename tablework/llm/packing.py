"""Packing tokenised documents into few sequences of a fixed length.

Only how many pieces there are of each length decides the packing, and lengths are bounded by the
capacity.  So the plan is made from a histogram, for whole groups of alike sequences at a time:
pieces above a third of the capacity, of which a sequence holds two at most, are matched with the
largest partner that fits; smaller ones go, largest first, where they leave the least room.
The pieces themselves are numbered within their length and look up their place in the plan.  A
task numbers its own pieces; how many the tasks before it have is known to all, so no piece moves.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.storage import stored

CAPACITY = 2048
#: Tokens that a task gathers before it passes their pieces on.
TOKENS_AT_ONCE = 1_000_000
#: Tasks that cut texts into pieces, at most: every worker holds how many pieces of each length each has.
MOST_PARTS = 4096
#: How a byte-level tokenizer file writes bytes: these as the character itself, the others as
#: characters from U+0100 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by a tokenizer file, without tokens that the text does not hold.

    A byte-level BPE file whose ids follow its merges is run by a faster library, with the
    same ids; texts that hold one of the file's added tokens are left to its own library.
    """
    spec = json.loads(tokenizer)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocab = model.get("vocab")
    joined = [m if isinstance(m, str) else "".join(m) for m in model.get("merges", [])]
    in_order = (
        model.get("type") == "BPE" and isinstance(vocab, dict)
        and before.get("type") == "ByteLevel" and before.get("use_regex", True)
        and not before.get("add_prefix_space") and not spec.get("normalizer")
        and not model.get("ignore_merges")
        and all(vocab.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(joined))
    )

    @lru_cache
    def own_library() -> tokenizers.Tokenizer:
        plain = tokenizers.Tokenizer.from_str(tokenizer)
        plain.no_truncation()
        plain.no_padding()
        return plain

    def encode(text: str) -> np.ndarray:
        return np.array(own_library().encode(text, add_special_tokens=False).ids, np.uint32)

    if not in_order:
        return encode
    others = [b for b in range(256) if b not in _PLAIN]
    byte_of = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if t not in special}
    fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    added = [t["content"] for t in spec.get("added_tokens", [])]
    return lambda text: encode(text) if any(t in text for t in added) else fast.encode_to_numpy(text, disallowed_special=())


def _pieces(tokenizer, capacity: int, end: int, with_ids: bool):
    kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}

    def made(rows: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.int64())) for k, v in rows.items()], list(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, tokens = defaultdict(list), 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                start = 0
                while start < len(ids):
                    # the first piece takes what does not fill a sequence
                    size = (len(ids) - start) % capacity or capacity
                    piece = ids[start : start + size]
                    rows["doc_id"].append(doc_id)
                    rows["piece"].append(-(-start // capacity))
                    rows["start"].append(start)
                    rows["length"].append(size)
                    rows["ids_crc32"].append(zlib.crc32(piece.tobytes()))
                    rows["part"].append(part)
                    rows["place"].append(int(seen[size]))
                    if with_ids:
                        rows["ids"].append(piece.astype(np.int32))
                    seen[size] += 1
                    start += size
                tokens += len(ids)
                if tokens > TOKENS_AT_ONCE:
                    yield made(rows)
                    rows, tokens = defaultdict(list), 0
            if rows:
                yield made(rows)
    return run


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Groups of alike sequences, as (number of sequences, lengths of the pieces in each)."""
    left = {size: n for size, n in counts.items() if n > 0}
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    large = sorted((s for s in left if 3 * s > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((s for s in large if s <= size and s + size <= capacity and left[s] > (s == size)), None)
            if partner is None:
                open_[capacity - size].append((left[size], (size,)))
                left[size] = 0
                break
            n = left[size] // 2 if partner == size else min(left[size], left[partner])
            open_[capacity - size - partner].append((n, (size, partner)))
            left[size] -= n
            left[partner] -= n
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            gap = min((g for g, groups in open_.items() if g >= size and groups), default=None)
            if gap is None:
                # new sequences, filled up with pieces of this length
                each = min(capacity // size, left[size])
                n = left[size] // each
                open_[capacity - each * size].append((n, (size,) * each))
                left[size] -= n * each
                continue
            n, held = open_[gap].pop()
            each = min(gap // size, max(1, left[size] // n))
            used = min(n, left[size] // each)
            open_[gap - each * size].append((used, held + (size,) * each))
            if used < n:
                open_[gap].append((n - used, held))
            left[size] -= used * each
    return [group for groups in open_.values() for group in groups]


def _slots(groups: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number within the length, first sequence, offset)."""
    numbered, slots, sequence = defaultdict(int), defaultdict(list), 0
    for n, lengths in groups:
        offset = 0
        for size in lengths:
            slots[size].append((numbered[size], sequence, offset))
            numbered[size] += n
            offset += size
        sequence += n
    return {size: np.array(rows, np.int64) for size, rows in slots.items()}


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0, with_ids: bool = False
) -> DataFrame:
    """Cut and pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file.  A document is its text's tokens and then the
    token ``end``; a null text is empty, so it is one token long.  Only a document longer than the
    capacity is cut; its first piece may be shorter than the others, which are full.  Returns for
    each piece doc_id, piece (from 0), start (tokens of its document before it), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), sequence_id, offset (its place there, without
    gaps from 0) and, if asked for, ids.  Rows with the same doc_id are packed as rows of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    pieces = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").coalesce(MOST_PARTS).mapInArrow(
            _pieces(shared, capacity, end, with_ids),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part bigint, place bigint"
            + ", ids array<int>" * with_ids,
        ),
        "pieces",
    )
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    part, length, n = (c.to_numpy() for c in counts.select(*(F.col(c).cast("int") for c in counts.columns)).toArrow().columns)
    each = np.zeros((part.max(initial=-1) + 1, capacity + 1), np.int64)
    each[part, length] = n
    before = np.cumsum(each, axis=0) - each
    totals = {size: int(n) for size, n in enumerate(each.sum(axis=0)) if n}
    known = docs.sparkSession.sparkContext.broadcast((_slots(plan(totals, capacity)), before))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(part: pd.Series, length: pd.Series, place: pd.Series) -> pd.DataFrame:
        slots, before = known.value
        length = length.to_numpy()
        number = before[part.to_numpy(), length] + place.to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for size in np.unique(length):
            own, rows = np.flatnonzero(length == size), slots[int(size)]
            at = np.searchsorted(rows[:, 0], number[own], side="right") - 1
            sequence[own] = rows[at, 1] + number[own] - rows[at, 0]
            offset[own] = rows[at, 2]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # only lengths and numbers go through Python, not the tokens
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return pieces.select(*columns, placed("part", "length", "place").alias("slot")).select(*columns, "slot.sequence_id", "slot.offset")
