"""Documents as files of coded token ids, in the order of their ids.

The folder holds Parquet files whose rows are parts of the corpus: the ids of
the documents in the part, how many token ids each has, and the token ids
themselves as coded, checksummed blocks.  Parts are ordered by
``range`` and ``part``; a part ends after about two million token ids.

A null or empty text has only the end id.  Rows without an id come first; rows
that repeat one stand side by side.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.id_coder import decode_ids, encode_ids
from ledgerlens.llm.key_order import with_range

PART_IDS = 2_000_000
END_ID = 2
TEXTS_AT_ONCE = 256
#: Characters of words whose ids a task remembers.
WORDS_HELD = 4_000_000
#: Before a single space between two words.
_WORD_BREAK = re.compile(r"(?<=\S)(?= \S)")

PARTS = "range double, part int, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_PARTS = pa.schema([("range", pa.float64()), ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
DOCUMENTS = "doc_id long, range double, part int, place long, n_tokens long, ids_crc32 long"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("range", pa.float64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


@lru_cache(2)
def tokenizer(path: str):
    """The tokenizer of a file, loaded once in each worker process, which works on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def splits_at_words(settings: dict) -> bool:
    """Whether a tokenizer file's settings let no token, nor anything that decides on one, reach across a break between words."""
    before = settings["pre_tokenizer"] or {}
    return (
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        and not any(settings[name] for name in ("normalizer", "truncation", "padding"))
        and not settings["model"].get("dropout")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"])
    )


class TextEncoder:
    """Token ids of whole texts; a word that comes again isn't encoded again if the tokenizer treats words by themselves."""

    def __init__(self, path: str, most_held: int = WORDS_HELD):
        self.tokenizer, self.most_held = tokenizer(path), most_held
        self.by_word = splits_at_words(json.loads(self.tokenizer.to_str()))
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [_WORD_BREAK.split(text) if self.by_word else [text] for text in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        if self.held + sum(map(len, new)) > self.most_held:
            self.known, self.held = {}, 0
            new = set(chain.from_iterable(parts))
        self.held += sum(map(len, new))
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(list(new), add_special_tokens=False), strict=True):
            self.known[word] = np.array(coded.ids, np.uint32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in parts]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> str:
    """Encode every whole ``text`` of ``docs``, add ``end_id`` to each, and write them by ascending ``doc_id``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: tuple[float | None, int] = (None, 0)
        names: list[int | None] = []
        lists: list[np.ndarray] = []
        held = 0
        encoder = TextEncoder(tokenizer_file)

        def part() -> pa.RecordBatch:
            row = {"range": at[0], "part": at[1], "doc_ids": names, "lengths": [len(x) for x in lists], "blocks": encode_ids(np.concatenate(lists))}
            return pa.RecordBatch.from_pylist([row], _PARTS)

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                texts = [t or "" for t in rows["text"].to_pylist()]
                for where, name, ids in zip(rows["_range"].to_pylist(), rows["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                    if names and (where != at[0] or held >= PART_IDS):
                        yield part()
                        names, lists, held = [], [], 0
                        at = (where, at[1] + 1 if where == at[0] else 0)
                    if at[0] is None:
                        at = (where, 0)
                    names.append(name)
                    lists.append(np.append(ids, np.uint32(end_id)))
                    held += len(lists[-1])
        if names:
            yield part()

    rows, bounds = with_range(docs.select("doc_id", "text"), "doc_id")
    ordered = rows.repartition(len(bounds) + 1, "_range").sortWithinPartitions("_range", "doc_id", "text").drop("_value")
    ordered.mapInArrow(parts, PARTS).write.parquet(folder)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in the files: the number of ids before it, its own, and their CRC-32 as little-endian 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = decode_ids(row["blocks"])
                ends = np.cumsum(row["lengths"])
                data = ids.tobytes()
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["lengths"], strict=True)]
                size = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([row["range"]] * size, pa.float64()), pa.array([row["part"]] * size, pa.int32()),
                        pa.array(ends - row["lengths"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64()),
                    ],
                    schema=_DOCUMENTS,
                )

    files = spark.read.parquet(folder)
    sizes = files.select("range", "part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("ids"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    starts = sizes.select("range", "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return files.mapInArrow(documents, DOCUMENTS).join(F.broadcast(starts), ["range", "part"]).withColumn("start", F.col("before") + F.col("place"))
