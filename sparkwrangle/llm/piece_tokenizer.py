"""SentencePiece byte-pair encoding and decoding of whole texts.

Merging starts from single characters and always joins the neighbouring pair whose
joined piece has the best score. The same result is found here by backtracking: at each
position take the longest vocabulary piece that an Aho-Corasick automaton finds, accept it
if merging it together with the piece before gives exactly these two pieces back, else try
the next shorter one. A position from which nothing fits is marked in a bitfield and never
tried again, so the work stays linear in the length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.sources.tables import table_path

SPACE = "\u2581"  # stands for a space inside pieces
_REMEMBERED = 1 << 20  # encoded runs that a worker keeps before it starts afresh


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order with their scores; ``kinds`` is n(ormal), b(yte) or o(ther)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a merge-type model with byte fallback, identity normalization and a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        other = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        kinds = "".join("b" if model.is_byte(i) else "o" if other[i] else "n" for i in ids)
        return cls(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), kinds)


class PieceEncoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        v = vocabulary
        self.id = {p: i for i, (p, kind) in enumerate(zip(v.pieces, v.kinds)) if kind == "n"}
        self.score = v.scores
        byte_ids = [i for i, kind in enumerate(v.kinds) if kind == "b"]
        self.byte_id = {int(v.pieces[i][1:-1], 16): i for i in byte_ids}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id:
            self.automaton.add_word(piece, (len(piece), self.id[piece]))
        self.automaton.make_automaton()
        joined = {c for p in self.id if len(p) > 1 for c in p}
        if any(SPACE in p.lstrip(SPACE) for p in self.id):
            raise ValueError("a piece holds a space after other characters, so texts can't be cut at spaces")
        # Pieces never reach over a space that follows a word, nor over line ends and tabs.
        alone = "".join(c for c in "\n\r\t" if c not in joined)
        # Nor from a letter into a mark that follows no letter in any piece, as in "word,".
        after = {b for p in self.id for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = re.escape("".join(c for c in ".,;:!?" if c not in after)) or SPACE
        numerals = "".join(c for c in set("".join(self.id)) if re.match(r"[^\W\d_]", c) and not c.isalpha())
        self.runs = re.compile(f"{SPACE}*[^\\W\\d_{numerals}]+(?=[{marks}])|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.names = v.pieces
        self.fitting: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        texts = [bytes([int(p[1:-1], 16)]) if k == "b" else b"" if k == "o" else p.replace(SPACE, " ").encode() for p, k in zip(v.pieces, v.kinds)]
        self.texts = pa.array(texts, pa.large_binary())

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost on ties, until none join."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = self.id.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.score[piece] > best):
                    best, at = self.score[piece], i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether both pieces stand next to each other in the encoding of their joined text."""
        if len(self.fitting) >= _REMEMBERED:
            self.fitting.clear()
        pair = [self.text_of(left), self.text_of(right)]
        answer = self.fitting[left, right] = self.merge("".join(pair)) == pair
        return answer

    def text_of(self, piece: int) -> str:
        return self.names[piece] if piece >= 0 else chr(~piece)

    def pieces(self, text: str) -> list[int]:
        """The pieces of one run of text, found by backtracking; an unknown character gives its inverted code."""
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (size, piece) in self.automaton.iter(text):
            starting[end + 1 - size].append((size, piece))  # shorter pieces end earlier
        fitting, stop = self.fitting, len(text)
        found: list[tuple[int, int]] = []
        untried = []  # at each position on the way here, its shorter pieces
        at, last, failed = 0, None, 0
        here = starting[0] or [(1, ~ord(text[0]))]
        while True:
            while here:
                size, piece = here.pop()
                if failed and failed >> (at + size) & 1:
                    continue
                if last is None or fitting.get((last, piece)) or ((last, piece) not in fitting and self.fits(last, piece)):
                    break
            else:
                if not found:
                    raise ValueError(f"no encoding found for {text!r}")
                failed |= 1 << at
                at -= found.pop()[0]
                last = found[-1][1] if found else None
                here = untried.pop()
                continue
            found.append((size, piece))
            at += size
            if at == stop:
                return [piece for _, piece in found]
            untried.append(here)
            last, here = piece, starting[at] or [(1, ~ord(text[at]))]

    def run_ids(self, run: str) -> bytes:
        """The ids of one run as 32-bit integers; a character outside the vocabulary gives its bytes' ids."""
        ids = self.pieces(run)
        if min(ids) < 0:
            ids = [i for piece in ids for i in ([piece] if piece >= 0 else [self.byte_id[b] for b in chr(~piece).encode()])]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text as 32-bit integers."""
        if not text:
            return b""
        known, out = self.known, []
        for run in self.runs.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(run)
            if ids is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                ids = self.run_ids(run)
                if len(run) < 64:
                    known[run] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The texts of lists of ids, without the space that encoding puts in front."""
        pieces = pa.LargeListArray.from_arrays(ids.offsets, self.texts.take(ids.values))
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        return pc.replace_substring_regex(joined.cast(pa.large_string()), r"\A ", "", max_replacements=1)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids array<int>`` and ``decoded string``, the text read back from the ids.

    Whole texts are encoded, without begin or end ids. A null text counts as empty and
    gives no ids. Columns of ``docs`` with the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    shape = docs.select(*kept).withColumns({"token_ids": F.lit(None).cast("array<int>"), "decoded": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                encoded = [encoder.encode(x or "") for x in part.column(text).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])]).astype(np.int64)
                values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                ids = pa.LargeListArray.from_arrays(offsets, values)
                columns = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, ids.cast(pa.list_(pa.int32())), encoder.decode(ids).cast(pa.string())], [*kept, "token_ids", "decoded"])

    return docs.select(*kept).mapInArrow(run, shape)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_job(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    out = encode_texts(docs, Vocabulary.load(model_file or default_model_file()))
    return out.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
