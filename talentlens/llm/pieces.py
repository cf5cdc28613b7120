"""Exact encoding and decoding with a merge-type SentencePiece model.

The merges that define an encoding are not replayed over a whole text. A sequence of pieces is
the encoding exactly when each two neighbours stay apart if the merges run over just the two
(and a first piece is what the merges make of its own text). So the encoder takes the longest
piece at each place, checks it against the piece before, and goes back when nothing fits; a
bitfield marks the places from which no way leads on, so each is left at most once.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from talentlens.llm.words import text_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
RAISED = "²³¹⁰-₟"
LETTER, OTHER = rf"[^\W\d_{RAISED}]", rf"[^\w{SPACE}]|[\d_{RAISED}]"
OTHER = f"(?:{OTHER})"
CHUNK = re.compile(f"{SPACE}*(?:{LETTER}+|{OTHER}+)|{SPACE}+")
#: Encoded chunks that a task keeps for reuse before it starts again.
CACHE_CHUNKS = 200_000
#: Pairs of neighbouring pieces that a task keeps for reuse.
CACHE_PAIRS = 200_000


class PieceCoder:
    """Encodes and decodes texts with the pieces and scores of one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m, self._ids, self._scores, self._bytes = self._model, {}, {}, {}
        for i in range(m.get_piece_size()):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                self._ids[piece], self._scores[piece] = i, m.get_score(i)
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, len(piece))
        self._automaton.make_automaton()
        self._shorter = {piece: self._prefix(piece) for piece in self._ids}
        # Where no piece mixes letters with other characters, or has a space mark after one,
        # the merges never cross such a place, so words and marks are encoded apart.
        mixed = re.compile(f"[^{SPACE}]{SPACE}|{LETTER}{OTHER}|{OTHER}{LETTER}")
        self._apart = not any(mixed.search(p) for p in self._ids)
        self._fits: dict[tuple[str | None, str], bool] = {}
        unknown = m.unk_id()
        self._parts = {i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()}
        self._parts |= {i: bytes([b]) for b, i in self._bytes.items()} | {unknown: m.decode([unknown]).encode()}
        self._chunks = _Chunks(self)

    def merged(self, text: str) -> list[str]:
        """The merges themselves: join the neighbours with the best score, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, before: str | None, piece: str) -> bool:
        key = (before, piece)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > CACHE_PAIRS:
                self._fits.clear()
            own = [piece] if before is None else [before, piece]
            known = self._fits[key] = self.merged("".join(own)) == own
        return known

    def _prefix(self, piece: str) -> str | None:
        """The longest piece, or else character, that ``piece`` begins with but isn't."""
        for n in range(len(piece) - 1, 1, -1):
            if piece[:n] in self._ids:
                return piece[:n]
        return piece[0] if len(piece) > 1 else None

    def split(self, text: str) -> list[str]:
        """The pieces of normalised text; a character without a piece stands alone."""
        longest = [1] * len(text)
        for end, n in self._automaton.iter(text):  # of one start, the longest comes last
            longest[end - n + 1] = n
        fits, fit, dead = self._fits, self._fit, bytearray(len(text) // 8 + 1)
        shorter, out = self._shorter, []
        at, last = 0, None
        while at < len(text):
            piece: str | None = text[at : at + longest[at]]
            while True:
                end = at + len(piece)
                known = fits.get((last, piece))
                if (fit(last, piece) if known is None else known) and not dead[end >> 3] >> (end & 7) & 1:
                    out.append(piece)
                    at, last = end, piece
                    break
                piece = shorter.get(piece)
                if piece is None:  # no piece fits here: go back over the one before
                    dead[at >> 3] |= 1 << (at & 7)
                    piece = out.pop()
                    at, last = at - len(piece), out[-1] if out else None
        return out

    def chunk(self, text: str) -> tuple[str, str]:
        """Ids, joined by commas, of a part of a normalised text, and the text that they decode to."""
        ids = []
        for piece in self.split(text):
            known = self._ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self._bytes:  # a character without a piece is its bytes
                ids += [self._bytes[b] for b in piece.encode()]
            else:
                ids.append(self._model.unk_id())
        return ",".join(map(str, ids)), self._joined(ids)

    def _joined(self, ids) -> str:
        return b"".join([self._parts.get(i, b"") for i in ids]).decode(errors="replace")

    def code(self, text: str | None) -> tuple[str, str]:
        """Ids of ``text``, joined by commas, and the text that they decode to."""
        marked = self._model.normalize(text or "")
        if not marked:
            return "", ""
        if not self._apart:
            ids, back = self.chunk(marked)
        else:
            if len(self._chunks) > CACHE_CHUNKS:
                self._chunks.clear()
            found = [*map(self._chunks.__getitem__, CHUNK.findall(marked))]
            ids, back = ",".join([f[0] for f in found]), "".join([f[1] for f in found])
        # The mark that the model puts before a text is not part of what it decodes.
        return ids, back[1:] if marked[0] == SPACE and back[:1] == " " else back

    def forget(self) -> None:
        """Free what was kept for reuse; Spark's Python workers outlive their tasks."""
        self._chunks.clear()
        self._fits.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, text: str | None) -> np.ndarray:
        ids = self.code(text)[0]
        return np.array(ids.split(",") if ids else [], "int32")

    def decode(self, ids) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD, control ids nothing."""
        text = self._joined(map(int, ids))
        return text[1:] if text[:1] == " " else text


class _Chunks(dict):
    """Encodings of normalised chunks that were seen before."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self._coder = coder

    def __missing__(self, chunk: str) -> tuple[str, str]:
        self[chunk] = got = self._coder.chunk(chunk)
        return got


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    text: str = "text",
    decoded: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``ids array<int>`` and, if asked for, ``decoded`` for each row.

    A null text has no ids. Repeated rows give repeated results.
    """
    model, kept = read_model(model_path), ["doc_id", *(keep or [])]

    def run(batches):
        coder = _coder(model)
        for b in text_batches(batches, "text_to_encode"):
            ids, back = [], []
            for t in b.column(len(kept)):
                i, d = coder.code(t.as_py())
                ids.append(np.array(i.split(",") if i else [], "int32"))
                back.append(d if decoded else None)
            new = [pa.array(ids, pa.list_(pa.int32()))] + [pa.array(back, pa.string())] * decoded
            yield pa.record_batch([*b.columns[: len(kept)], *new], [*kept, "ids", "decoded"][: len(kept) + 1 + decoded])
        coder.forget()

    new = [StructField("ids", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decoded
    rows = docs.select(*kept, F.col(text).alias("text_to_encode"))
    return rows.mapInArrow(run, StructType([*rows.schema.fields[: len(kept)], *new]))


def token_digests(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of each row.

    The digests are taken where the text is encoded, so no ids leave the task. Repeated rows
    give repeated results; a null text counts as empty.
    """
    model = read_model(model_path)

    def run(batches):
        coder, sha = _coder(model), lambda s: hashlib.sha256(s.encode()).hexdigest()
        for b in batches:
            n, ids, decoded = [], [], []
            for t in b.column(1):
                i, back = coder.code(t.as_py())
                n.append(i.count(",") + 1 if i else 0)
                ids.append(sha(i))
                decoded.append(sha(back))
            yield pa.record_batch(
                [b.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
