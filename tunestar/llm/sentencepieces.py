"""SentencePiece (merge type) encoding and decoding of whole texts.

A merge-type vocabulary splits a text by always joining the neighbouring pair
whose result ranks best.  Two facts allow the same split to be found left to
right: no merge crosses a boundary of the final split, so every prefix of a text
has exactly one last token; and a sequence of tokens is a final split exactly
when each neighbouring pair is.  For every prefix, an automaton lists the tokens
that end there, and the one that goes together with the last token of the rest is
stored.  Walking back from the end of the text gives the ids.

Texts are cut where no piece of the vocabulary can reach across (before a blank,
around line breaks and before closing marks), so each worker splits a word once and reuses its ids.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "▁"


class PieceTable:
    """The vocabulary of a merge-type model file, with its prefix-table encoder."""

    #: Words and token pairs remembered by one worker before it starts afresh.
    REMEMBERED = 600_000

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = sp.eos_id()
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.texts: list[str] = []
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            if sp.is_control(i) or sp.is_unknown(i):
                self.texts.append("")
            elif sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                # Bytes beyond ASCII stand as lone surrogates until whole characters are put together.
                self.texts.append(chr(value) if value < 128 else chr(0xDC00 + value))
            else:
                self.ids[piece] = i
                self.ranks[piece] = sp.get_score(i)
                self.texts.append(piece.replace(BLANK, " "))
        reaching = [p for p in self.ids if BLANK in p.lstrip(BLANK) or "\n" in p or len(p) > 1 and p.startswith(BLANK * 2) and p.strip(BLANK)]
        if reaching or len(self.bytes) != 256:
            raise ValueError("the vocabulary must keep blanks at the start of its pieces and hold all 256 bytes")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        after = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        #: Marks that no piece holds right after a letter, so a word can be cut before them.
        self.closing = "".join(c for c in string.punctuation if c not in after)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words = _Words(self)

    def compatible(self, left: str, right: str) -> bool:
        """Whether the text ``left + right`` splits into exactly these two tokens."""
        known = self._pairs.get((left, right))
        if known is None:
            parts, cut, ranks = list(left + right), len(left), self.ranks
            while True:
                best, at = None, -1
                for k in range(len(parts) - 1):
                    rank = ranks.get(parts[k] + parts[k + 1])
                    if rank is not None and (best is None or rank > best):
                        best, at = rank, k
                if best is None:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if len("".join(parts[:at])) < cut < len("".join(parts[: at + 1])):
                    break
            known = parts == [left, right]
            if len(self._pairs) >= self.REMEMBERED:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def split(self, text: str) -> list[str]:
        """The tokens of ``text``; characters outside the vocabulary stand alone."""
        last: list[str | None] = [None] * (len(text) + 1)
        last[0] = ""
        known = self._pairs
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            alone = [(i, c) for i, c in enumerate(text) if c not in self.characters]
            matches = sorted([*matches, *alone], key=lambda m: m[0])
        for end, token in matches:
            if last[end + 1] is None:
                before = last[end + 1 - len(token)]
                if before is not None and (not before or known.get((before, token)) or self.compatible(before, token)):
                    last[end + 1] = token
        tokens, end = [], len(text)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def word_ids(self, word: str) -> list[int]:
        out = []
        for token in self.split(word):
            if token in self.ids:
                out.append(self.ids[token])
            else:
                out.extend(self.bytes[b] for b in token.encode("utf-8"))
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text with the end id, as 32-bit integers."""
        packed = b""
        if text:
            text = text.replace(BLANK, " ").replace("\n", " \n")
            if "  " in text or text[0] == " " or text[-1] == " ":
                # Parts: blanks with the word that follows them, words after a line break, line breaks.
                parts = re.findall(f"\n|{BLANK}+[^\n{BLANK}]*|[^\n{BLANK}]+", BLANK + text.replace(" \n", "\n").replace(" ", BLANK))
                packed = b"".join([self._words.bare[p] for p in parts])
            else:
                packed = b"".join(map(self._words.__getitem__, text.split(" ")))
        return np.frombuffer(packed + np.int32(self.end_id).tobytes(), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the blank put before the first word is taken off."""
        text = "".join(map(self.texts.__getitem__, ids.tolist()))
        if text.startswith(" "):
            text = text[1:]
        try:
            text.encode("utf-8")
        except UnicodeEncodeError:
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text


class _Parts(dict):
    """Packed ids of each part of a text met so far."""

    def __init__(self, table: PieceTable) -> None:
        self.table = table

    def keep(self, part: str, packed: bytes) -> bytes:
        if len(self) >= PieceTable.REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = packed
        return packed

    def __missing__(self, part: str) -> bytes:
        return self.keep(part, np.array(self.table.word_ids(part), np.int32).tobytes())


class _Words(_Parts):
    """Packed ids of each word with what stands before it: a line break if it begins with one, else a blank."""

    def __init__(self, table: PieceTable) -> None:
        super().__init__(table)
        self.bare = _Parts(table)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.table.closing)
        if stem != word and stem[-1:].isalpha():
            return self.keep(word, self[stem] + self.bare[word[len(stem) :]])
        if word[0] == "\n":
            return self.keep(word, self.bare["\n"] + (self.bare[word[1:]] if len(word) > 1 else b""))
        return self.keep(word, np.array(self.table.word_ids(BLANK + word), np.int32).tobytes())


_TABLES: dict[str, PieceTable] = {}


def _table(file: str) -> PieceTable:
    if file not in _TABLES:
        with open(SparkFiles.get(file), "rb") as f:
            _TABLES[file] = PieceTable(f.read())
    return _TABLES[file]


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids (with an end id) of each text, and the text that these ids decode to.

    Returns ``id_col``, ``ids`` array<int> and ``decoded`` string, one row for each
    input row.  A null text counts as empty: its ids are the end id alone, its
    decoded text is empty.  Null ids and repeated rows are kept; other columns are
    left out.  ``model_path`` is a file the driver can read; Spark ships it to the
    workers.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    file = model_path.rstrip("/").rsplit("/", 1)[-1]
    chosen = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([chosen.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False), T.StructField("decoded", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(file)
        for whole in batches:
            # Small slices bound the ids and texts held at once.
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [table.encode(t) for t in batch.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array([table.decode(x) for x in ids], pa.string())], [id_col, "ids", "decoded"])

    return chosen.mapInArrow(run, schema)
