"""Training sequences of power-of-two lengths that never cross a document.

Every document is cut into as many pieces of the longest length as fit, and its rest into the
powers of two that add up to it, longest first.  Each piece is a sequence of its own, so nothing is
padded and no token attends to another document.  Sequences of equal length form a bucket, from
which a trainer draws its batches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tunestar.llm.wordhash import slices

#: How the byte-level vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer for the text of a rank file: a base64 token and its id on each line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces of documents with so many ``tokens``, in order, and each piece's document."""
    powers = longest >> np.arange(1, longest.bit_length())
    rest = np.where(tokens[:, None] % longest & powers, powers, 0)
    whole = tokens // longest
    # One column for the pieces of full length, repeated as often as needed, then one for each power.
    lengths = np.column_stack([np.full(len(tokens), longest), rest]).ravel()
    repeats = np.column_stack([whole, rest > 0]).ravel()
    owner = np.repeat(np.arange(len(tokens)), len(powers) + 1)
    return np.repeat(lengths, repeats), np.repeat(owner, repeats)


def packed(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the tokens of every document, with ``end_id`` after the last one, into sequences.

    ``ranks_file`` holds a byte-level vocabulary, ``longest`` is a power of two.  Returns one row for each
    sequence: the id column as it is (nulls and repeats too), ``start`` (the document's tokens before it),
    ``length``, ``tokens`` (unsigned 32-bit little-endian ids), ``doc_tokens`` and ``sequence_id`` (unique).
    A null or empty text has one sequence, its end.  Texts of any length are cut whole; special tokens
    written out in a text are plain text.  An empty table gives no rows; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} is not a power of two")
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    id_field = docs.schema[id_col]
    schema = pa.schema(
        [(id_col, to_arrow_type(id_field.dataType)), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("tokens", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_to_numpy
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in slices(texts):
                ids = [part for text in texts[first:last] for part in (encode(text, disallowed_special=()), end)]
                tokens = np.array([len(a) + 1 for a in ids[::2]])
                lengths, owner = piece_lengths(tokens, longest)
                ends = np.cumsum(lengths)
                start = ends - lengths - (np.cumsum(tokens) - tokens)[owner]
                data = np.concatenate(ids).astype("<u4")
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                own = batch.column(0).slice(first, last - first).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([own, pa.array(start), pa.array(lengths), pa.array(tokens[owner]), pieces], schema=schema)

    columns = f"`{id_col}` {id_field.dataType.simpleString()}, start long, length long, doc_tokens long, tokens binary"
    pieces = docs.select(id_col, text_col).mapInArrow(run, columns)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with one folder for each length, so that a batch of equal lengths reads one folder."""
    sequences.write.partitionBy("length").parquet(path)
