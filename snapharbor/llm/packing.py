"""Packing documents into training sequences of a fixed number of tokens: concatenate and cut.

All documents are laid end to end as one stream of tokens, which is cut every ``size`` tokens, so
only the last sequence is short. Nobody needs the stream itself: each task numbers the tokens it
makes from 0, one total per task gives every task its offset in the stream, and each document then
finds its own cuts by arithmetic. Where a sequence runs across documents or tasks, each of them
returns the piece it holds, with the sequence and the place in it.

Nulls and empty texts have no tokens but the end token; repeated rows are separate documents;
other columns are dropped; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapharbor.llm.tables import keep, read
from snapharbor.llm.words import as_text, lookup_runs, word_codes, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHED_WORDS = 400_000
ROWS = 4000  # texts encoded at once
MARKS = ".,;:!?%$&*#|"


def byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as a visible letter: printable bytes as themselves,
    the others as the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in plain)}


def encode_words(words: list[str], tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of each word, end to end, and how many each has.

    Most words are lower-case letters with marks after them. The tokenizer always cuts between the
    two and changes neither, so such letters go straight to its model, and are kept in a cache of at
    most ``CACHED_WORDS`` entries. All other words go through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer
    cache, loaded = worker_cache(tokenizer_path), worker_cache("tokenizers")
    if tokenizer_path not in loaded:
        loaded[tokenizer_path] = Tokenizer.from_file(tokenizer_path)
    model, letters = loaded[tokenizer_path].model, byte_letters()
    runs: list[bytes] = [b""] * len(words)
    whole: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        stem = word.rstrip(MARKS)
        lower = stem.lower() if stem.isascii() else stem
        if stem.isalpha() and lower.islower() and unicodedata.is_normalized("NFC", stem):
            ids = cache.get(lower)
            if ids is None:
                spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(letters)
                ids = array("I", [t.id for t in model.tokenize(spelled)]).tobytes()
                if len(cache) < CACHED_WORDS:
                    cache[lower] = ids
            runs[i] = ids
            word = word[len(stem):]
        if word:
            whole.setdefault(word, []).append(i)
    rest = list(whole)
    for k in range(0, len(rest), 20_000):
        for word, e in zip(rest[k:k + 20_000],
                           loaded[tokenizer_path].encode_batch_fast(rest[k:k + 20_000], add_special_tokens=False)):
            ids = array("I", e.ids).tobytes()
            for i in whole[word]:
                runs[i] += ids
    return (np.frombuffer(b"".join(runs), np.uint32),
            np.fromiter(map(len, runs), np.int64, len(runs)) // 4)


def _tokenize(tokenizer_path: str, end_id: int):
    """White space always ends a token of this tokenizer, so every distinct word is encoded once."""
    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, whole.num_rows, ROWS)):
            starts, codes, distinct = word_codes(as_text(batch.column(1)))
            flat, lengths = encode_words(distinct.to_pylist() + [""], tokenizer_path)
            # the end token is one more word, standing after each document's own
            flat, lengths[-1] = np.append(flat, np.uint32(end_id)), 1
            codes = np.insert(codes, starts[1:], len(distinct))
            ids = flat[lookup_runs(lengths, codes)]
            tokens = np.concatenate([[0], np.cumsum(lengths[codes])])[starts + np.arange(len(starts))]
            offsets = pa.array(tokens * 4, pa.int64())
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens) - 1,
                                                      [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.record_batch({
                "id": batch.column(0), "part": pa.array(np.full(len(tokens) - 1, part, np.int32)),
                "before": pa.array(before + tokens[:-1]), "tokens": pa.array(np.diff(tokens)),
                "ids": binary.cast(pa.binary())})
            before += int(tokens[-1])
    return run


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: the document's id, ``start`` and ``length``
    (tokens before the piece and in it), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids``, the piece's tokens as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` names a tokenizer file on every executor whose tokens never span white
    space. Each document ends with ``end_id``.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    encoded = keep(ids.mapInArrow(_tokenize(tokenizer_path, end_id),
                                  f"id {kind}, part int, before bigint, tokens bigint, ids binary"), "tokens")
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("offset") + F.col("before"))
    first, last = (F.floor(x / size) for x in (F.col("at"), F.col("at") + F.col("tokens") - 1))

    def piece(sequence):
        begin = F.greatest(sequence * size, F.col("at"))
        end = F.least((sequence + 1) * size, F.col("at") + F.col("tokens"))
        start, length = begin - F.col("at"), end - begin
        return F.struct(start.alias("start"), length.alias("length"), F.col("tokens").alias("doc_tokens"),
                        sequence.alias("sequence_id"), (begin - sequence * size).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    return placed.select(F.col("id").alias(id_col), F.inline(F.transform(F.sequence(first, last), piece)))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
