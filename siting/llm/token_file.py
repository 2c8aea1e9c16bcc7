"""Token ids in directly addressable codes: any token of a file is read without decoding its neighbours.

A file is one value of bytes and stands for the tokens of whole documents.
Ids are cut into pieces of eight bits, lowest first. The first level holds the
lowest piece of every token and a bitmap of those that go on; the next level
holds the next pieces of those tokens alone, and so on. A count of set bits
before every 512 bits gives a token's place on the next level in one step.

    b"DAC1"            4 bytes
    number of documents, tokens and levels     3 unsigned 32-bit integers
    end of each document                       1 unsigned 32-bit integer each
    for each level:    number of pieces        1 unsigned 32-bit integer
                       pieces                  1 byte each
                       bitmap                  whole 512-bit groups, lowest bit first
                       set bits before groups  1 unsigned 32-bit integer each

All numbers are little-endian. The last level has no set bit.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siting.llm.staging import stage

MAGIC = b"DAC1"
_GROUP = 64  # bytes of a bitmap between two counts
_TOKENS = 1 << 20  # after which a file ends with its document
_TEXT = 1 << 20  # characters encoded at once
_CACHED_WORDS = 800_000
# Latin letters that normalizing leaves single ones (the dotted capital I is none), and what may follow a word.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f]+)([.,;:!?]*)")
_SET_BITS = np.array([k.bit_count() for k in range(256)], np.uint8)
_known: dict[int, WordIds] = {}


def write_file(documents: list[np.ndarray]) -> bytes:
    """The file of some documents' token ids."""
    ids = np.concatenate(documents).astype(np.uint32) if documents else np.zeros(0, np.uint32)
    levels, left = [], ids
    while True:
        more = left > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % _GROUP))
        ranks = np.cumsum(_SET_BITS[bits].reshape(-1, _GROUP).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        ranks = np.concatenate(([0], ranks))[:-1] if len(ranks) else ranks
        levels += [np.uint32(len(left)).tobytes(), left.astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()]
        left = left[more] >> np.uint32(8)
        if not len(left):
            break
    ends = np.cumsum([len(d) for d in documents], dtype="<u4") if documents else np.zeros(0, "<u4")
    head = np.array([len(documents), len(ids), len(levels) // 4], "<u4")
    return b"".join((MAGIC, head.tobytes(), ends.tobytes(), *levels))


class TokenFile:
    """Reads a file of token ids, at any place, from its bytes or a memory map of them."""

    def __init__(self, data):
        if bytes(data[:4]) != MAGIC:
            raise ValueError("not a token file")
        self.n_documents, self.n_tokens, n_levels = np.frombuffer(data, "<u4", 3, 4).tolist()
        self.ends = np.frombuffer(data, "<u4", self.n_documents, 16)
        self.levels, at = [], 16 + 4 * self.n_documents
        for _ in range(n_levels):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            groups = -(-n // (8 * _GROUP))
            pieces = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, groups * _GROUP, at + 4 + n)
            self.levels.append((pieces, bits, np.frombuffer(data, "<u4", groups, at + 4 + n + len(bits))))
            at += 4 + n + len(bits) + 4 * groups

    def token(self, place: int) -> int:
        """The token at a place, from at most one piece and one count a level."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for k, (pieces, bits, ranks) in enumerate(self.levels):
            value |= int(pieces[place]) << 8 * k
            if not bits[place >> 3] >> (place & 7) & 1:
                return value
            place = self._rank(bits, ranks, place)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """Set bits before a place."""
        group = place // (8 * _GROUP)
        whole = _SET_BITS[bits[group * _GROUP : place >> 3]].sum(dtype=np.int64)
        return int(ranks[group]) + int(whole) + int(_SET_BITS[bits[place >> 3] & ((1 << (place & 7)) - 1)])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The tokens from `start` up to `end`; each level is read from one place on."""
        out = np.zeros(max(0, end - start), np.uint32)
        where = np.arange(len(out))
        for k, (pieces, bits, ranks) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= pieces[start : start + len(where)].astype(np.uint32) << np.uint32(8 * k)
            first = start >> 3
            more = np.unpackbits(bits[first : (start + len(where) + 7) >> 3], bitorder="little")
            more = more[start - 8 * first :][: len(where)].astype(bool)
            start, where = (self._rank(bits, ranks, start) if more.any() else 0), where[more]
        return out

    def document(self, k: int) -> np.ndarray:
        """All tokens of the k-th document of the file."""
        return self.tokens(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class WordTokenizer:
    """A file of the `tokenizers` library whose tokens never cross a space; it travels with the job."""

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
            self.content = f.read()

    def words(self) -> WordIds:
        """The tokenizer with the words met so far, kept in each Python worker."""
        key = hash(self.content)
        if key not in _known:
            _known[key] = WordIds(self.content)
        return _known[key]


class _Letters(dict):
    """What each letter has become when the merges begin: in lower case, its bytes written as characters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        lower = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = self.tokenizer.pre_tokenizer.pre_tokenize_str(lower)[0][0]
        return self[code]


class WordIds(dict):
    """Ids, as little-endian 32-bit bytes, of what stands between spaces."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        self.letters = _Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        parts = _PLAIN.fullmatch(word)
        if parts and parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        elif parts:  # letters are never split before the merges
            lower = word.translate(self.letters)
            ids = self[lower] if lower != word and lower.isascii() else self._merged(lower)
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 40:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, equal to encoding it in one piece; long texts are cut before spaces."""
        done, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _TEXT)
            end = len(text) if end < 0 else end
            done += map(self.__getitem__, text[start:end].replace("\n", " ").split(" "))
            start = end
        return b"".join(done)


def write_token_files(
    docs: DataFrame, tokenizer: WordTokenizer, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents in ascending order of id into token files, one row each.

    Returns the written table: part and file (both ascending with the ids),
    ids (of the file's documents, in order), n_tokens, start (tokens of all
    files before) and content, the file's bytes. A document is its token ids
    and `end_id`; null counts as empty. Rows without id come first, rows that
    repeat an id each count, ordered by text. A file ends with the document
    that takes it over a million tokens.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = tokenizer.words(), TaskContext.get().partitionId()
        file, ids, documents, held = 0, [], [], 0

        def finished() -> pa.RecordBatch:
            columns = {
                "part": pa.array([part], pa.int32()), "file": pa.array([file], pa.int32()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), pa.concat_arrays(ids)),
                "n_tokens": pa.array([held], pa.int64()), "content": pa.array([write_file(documents)], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            first = 0
            for k, text in enumerate(batch.column(1)):
                documents.append(np.frombuffer(words.encode(text.as_py() or "") + end, "<u4"))
                held += len(documents[-1])
                if held >= _TOKENS:
                    ids.append(batch.column(0)[first : k + 1])
                    yield finished()
                    file, ids, documents, held, first = file + 1, [], [], 0, k + 1
            if first < batch.num_rows:
                ids.append(batch.column(0)[first:])
        if documents:
            yield finished()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = stage(ordered.mapInArrow(run, f"part int, file int, ids array<{id_type}>, n_tokens long, content binary"), "tokens")
    # A row per task is ordered as a whole, and the files of one task among themselves.
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    within = files.select("part", "file", before(Window.partitionBy("part").orderBy("file")).alias("file_start"))
    starts = within.join(parts, "part").select("part", "file", (F.col("part_start") + F.col("file_start")).alias("start"))
    # A few bytes a file: written on its own, Spark knows how small it is and need not shuffle the files to join it.
    starts = stage(starts, "starts")
    return files.join(starts, ["part", "file"])


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows (id, start, n_tokens, ids_crc32) for every document, all read from the files.

    start counts the tokens of all documents before; ids_crc32 covers the ids
    as little-endian unsigned 32-bit integers.
    """
    id_type = files.schema["ids"].dataType.elementType.simpleString()
    names = ["id", "start", "n_tokens", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file = TokenFile(batch.column(2)[k].as_buffer())
                ends = file.ends.astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                tokens = file.tokens(0, file.n_tokens).astype("<u4", copy=False)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [batch.column(0)[k].values, starts + batch.column(1)[k].as_py(), ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    found = files.select("ids", "start", "content").mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)
