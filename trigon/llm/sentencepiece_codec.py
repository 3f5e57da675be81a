"""Exact SentencePiece BPE encoding by backtracking over longest matches.

A segmentation of a text is the one that merging would give exactly when
every two adjacent pieces, merged again from their characters, come out as
the same two pieces. So the encoder tries the longest piece at each position
(all pieces are found by one Aho-Corasick pass), checks it against the piece
before it, falls back to shorter pieces, and steps back when none fits. A
bitfield keeps the positions from which no way led on, so each is left once.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from trigon.llm.texts import Memo, map_texts, read_bytes

SPACE = "▁"  # stands for a blank inside pieces


class PieceEncoder:
    """Encodes texts to the ids that the model's own merges would give, as little-endian 32-bit bytes."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self._pieces = {i: sp.id_to_piece(i) for i in ids}
        self._scores = {piece: sp.get_score(i) for i, piece in self._pieces.items()}
        self._bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(c not in self._scores for piece in self._scores for c in piece):
            raise ValueError("a character of some piece is no piece itself")
        if not all(map(sp.is_byte, self._bytes)):
            raise ValueError("the model has no byte fallback")
        self._automaton = ahocorasick.Automaton()
        for i, piece in self._pieces.items():
            self._automaton.add_word(piece, (len(piece), i))
        self._automaton.make_automaton()
        self._part = self._split_pattern()
        probe = " a  b\t\nﬁ ½ "
        self._plain = sp.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        self._fits = Memo(self._remerge)
        self._ids = Memo(self._encode_part)

    def _split_pattern(self) -> re.Pattern:
        """Cuts a text where no piece lies across, so that each part is encoded, and remembered, on its own.

        Pieces of common models hold blanks only at their start and never mix Latin
        letters with punctuation; the finest split that this model allows is taken.
        """
        blanks, line = f"{SPACE}+", "\n"
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        for inner in ([f"[{latin}]+", rf"[^{latin}{SPACE}\n]+"], [rf"[^{SPACE}\n]+"]):
            kinds = [re.compile(x) for x in inner]
            if all(any(k.fullmatch(p) for k in kinds) for p in (p.lstrip(SPACE) for p in self._scores) if p):
                return re.compile("|".join([*(f"{SPACE}*{x}" for x in inner), blanks, line]))
        return re.compile("(?s:.+)")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        text = SPACE + text.replace(" ", SPACE) if self._plain else self.processor.normalize(text)
        return b"".join(map(self._ids.__getitem__, self._part.findall(text)))

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())

    def _remerge(self, pair: tuple[int, int]) -> bool:
        """Whether merging the characters of two adjacent pieces gives just these two again."""
        left, right = pair
        if left < 0 or right < 0:
            return True
        border = len(self._pieces[left])
        joined = self._pieces[left] + self._pieces[right]
        if not any(end >= border > end + 1 - size for end, (size, _) in self._automaton.iter(joined)):
            return True  # no piece lies across the border
        parts = list(joined)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts == [self._pieces[left], self._pieces[right]]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _encode_part(self, part: str) -> bytes:
        size = len(part)
        found: list[list] = [[] for _ in range(size)]  # pieces that start here, shortest first
        for end, match in self._automaton.iter(part):
            found[end - match[0] + 1].append(match)
        for i, matches in enumerate(found):
            if not matches:
                matches.append((1, ~ord(part[i])))  # no piece: the bytes of the character
        open_ends = bytearray(b"\1") * (size + 1)
        path: list[tuple[int, int, int]] = []  # start, rank among the matches there, piece
        at, rank, last = 0, len(found[0]) - 1, None
        while at < size:
            matches = found[at]
            while rank >= 0:
                length, piece = matches[rank]
                if open_ends[at + length] and (last is None or self._fits[last, piece]):
                    break
                rank -= 1
            if rank >= 0:
                path.append((at, rank, piece))
                at, last = at + length, piece
                rank = len(found[at]) - 1 if at < size else 0
            else:
                open_ends[at] = 0
                at, rank, _ = path.pop()
                rank -= 1
                last = path[-1][2] if path else None
        ids: list[int] = []
        for _, _, piece in path:
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(self._bytes[b] for b in chr(~piece).encode())
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    begin_end: bool = True,
) -> DataFrame:
    """``id_col``, ``ids`` (binary: little-endian 32-bit ids) and ``decoded`` (the text that the ids stand for).

    Each row is encoded whole and on its own; repeated rows give repeated
    results. A null text counts as empty: its ids are the begin and end ids
    alone (none without ``begin_end``) and it decodes to an empty text.
    """
    model = read_bytes(model_path)

    def encode(texts: list) -> tuple[list, list]:
        encoder = _encoder(model)
        first, last = b"", b""
        if begin_end:
            sp = encoder.processor
            first, last = (i.to_bytes(4, "little") for i in (sp.bos_id(), sp.eos_id()))
        ids = [first + encoder.encode(text or "") + last for text in texts]
        return ids, [encoder.decode(x) for x in ids]

    return map_texts(docs, [id_col], text_col, "ids binary, decoded string", encode)
