"""Token ids as files for training: Parquet with one list of ids per document.

The files follow each other in ascending order of the document id. Row groups
have a chosen size, ids are dictionary-encoded where that is smaller, and the
page indexes that Parquet keeps let a reader fetch a range of documents, or
the counts without the ids.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termforge.llm.bpe_lexicon import byte_characters
from termforge.llm.pieces import Parts, distinct_parts, encode_parts, encode_words, worker_encoder
from termforge.llm.work import saved, slices

#: Bytes of a row group and of a page.
ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 1 << 20
#: Characters whose distinct words are looked up together.
GROUP_CHARS = 8 << 20
#: Words that a worker remembers, and their length: about 70 MB.
KNOWN_WORDS, KNOWN_LETTERS = 300_000, 32


class WordTokenizer:
    """A lower-case word tokenizer of the ``tokenizers`` library, asked once for each word.

    For tokenizers that lower-case, drop white space and part letters from
    marks before they merge. Then texts can be cut at spaces, capitals do not
    matter, and a mark behind a word has ids of its own.
    """

    def __init__(self, spec: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        return encode_parts(texts, self._split, self._encode, GROUP_CHARS)

    @staticmethod
    def _split(texts: list[str]) -> Parts:
        array = pa.array(texts, pa.large_string())
        # Added tokens are matched as written, so their texts keep their capitals.
        array = pc.if_else(pc.match_substring(array, "<|"), array, pc.ascii_lower(array))
        return distinct_parts(pc.split_pattern(pc.replace_substring(array, "\n", " "), " "))

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct parts; one mark behind a letter is looked up by itself."""
        return encode_words(
            [(p[:-1], p[-1]) if p[-1:] in _MARKS and p[-2:-1].lower().isalpha() else (p,) for p in parts], self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words.

        A word of small letters goes straight to the library's merge model, as
        normalising and splitting would leave it as it is. The first words met
        are mostly the common ones and are remembered, up to a fixed size.
        """
        found = list(map(self.known.get, words))
        others = []
        for i, word in enumerate(words):
            if found[i] is None:
                if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                    tokens = self.model.tokenize(word.encode().decode("latin-1").translate(_BYTES))
                    found[i] = array("i", [t.id for t in tokens]).tobytes()
                else:
                    others.append(i)
                    continue
                self._remember(word, found[i])
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = array("i", encoding.ids).tobytes()
            self._remember(words[i], found[i])
        counts = np.fromiter(map(len, found), np.int64, len(found)) // array("i").itemsize
        return np.frombuffer(b"".join(found), np.int32), np.cumsum(counts) - counts, counts

    def _remember(self, word: str, ids: bytes) -> None:
        if len(self.known) < KNOWN_WORDS and len(word) <= KNOWN_LETTERS:
            self.known[word] = ids


_MARKS = (".", ",")
# The character that stands for each byte in a vocabulary file.
_BYTES = {byte: char for char, byte in byte_characters().items()}


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encodes every row of ``docs`` (doc_id, text) and writes the ids to ``path``.

    Columns: doc_id, n_tokens and ids, which end with ``end_id``. A null text
    counts as empty and has the end id alone; rows without a doc_id come
    first; rows of equal doc_id are ordered by text. The range of ids is cut
    before anything is encoded, so each text is shuffled and encoded once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_encoder(path, lambda: WordTokenizer(spec.value))
        for part in slices(batches, "text", GROUP_CHARS):
            found = tokenizer.encode(part.column("text").to_pylist())
            ids = [x for own in found for x in (own, end)]
            counts = np.fromiter(map(len, found), np.int64, len(found)) + 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), lists], ["doc_id", "n_tokens", "ids"])

    end = np.array([end_id], np.int32)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids array<int>")
    (encoded.write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", "true").option("parquet.writer.version", "PARQUET_2_0")
     .option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in written token files.

    start counts the ids of all documents before it, ids_crc32 is the CRC-32
    of the ids as little-endian 32-bit integers. Only these numbers leave the
    scan. start adds the totals of earlier files, one number for each file, to
    a running sum inside the file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids = part.column("ids")
            cuts, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("file", "place", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
                ["file", "place", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    rows = saved(files.select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"),
        "doc_id", "n_tokens", "ids").mapInArrow(
            run, f"file string, place bigint, doc_id {kind}, n_tokens bigint, ids_crc32 bigint"), "token-counts")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy(F.length("file"), "file")) - F.col("total")
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(totals.select("file", earlier.alias("earlier")), "file").select(
        "doc_id", (F.col("inside") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
