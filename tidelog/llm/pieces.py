"""Encoding and decoding with a SentencePiece byte-pair model, in linear time.

The encoding of a text ends in exactly one piece, and so does that of each of its
prefixes. A table holds that piece for every prefix: an automaton lists the pieces that end
at a place, and the one that may stand after the piece before it is the right one. Two
pieces may stand side by side if no earlier merge joins them across their border. The ids
are then read off backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.tables import columns_of
from tidelog.llm.words import small_batches

SPACE = "▁"
NEVER = 1 << 60
REMEMBERED = 300_000


class PieceModel:
    """The pieces of a model whose normaliser changes nothing but spaces, with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kinds = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        ordinary = [i for i in range(len(self.pieces)) if not any(is_kind(i) for is_kind in kinds)]
        self.ids = {self.pieces[i]: i for i in ordinary}
        self.bytes = {self.pieces[i]: int(self.pieces[i][3:5], 16) for i in range(len(self.pieces)) if model.is_byte(i)}
        self.byte_ids = {b: model.piece_to_id(p) for p, b in self.bytes.items()}
        self.silent = {i for i in range(len(self.pieces)) if model.is_control(i)}
        self.end = model.eos_id()
        self.lead = SPACE if model.id_to_piece(model.encode("a")[0]) == SPACE + "a" else ""
        sample = " a  bﬁ "
        if model.decode(model.encode(sample)) != sample or len(self.byte_ids) != 256:
            raise ValueError("only models that keep the text as it is and fall back to bytes are supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("only models whose pieces have spaces at their start are supported")
        joined = sorted((-model.get_score(i), i) for i in ordinary if len(self.pieces[i]) > 1)
        # Runs of spaces share one lowest score; they are joined last, from the left.
        self.runs = {self.pieces[i] for _, i in joined if not self.pieces[i].strip(SPACE)}
        if {self.pieces[i] for _, i in joined[len(joined) - len(self.runs):]} != self.runs:
            raise ValueError("only models that join runs of spaces last are supported")
        self.rank = {self.pieces[i]: r for r, (_, i) in enumerate(joined) if self.pieces[i] not in self.runs}
        self.halves: dict[str, tuple[str, str]] = {}
        for p in sorted(self.rank, key=self.rank.get):
            parts = self._merged(p)
            if len(parts) == 2:
                self.halves[p] = (parts[0], parts[1])
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = None

    def __getstate__(self) -> dict:
        """Tasks build their own automaton."""
        return self.__dict__ | {"automaton": None, "fits": {}}

    def _matches(self, text: str) -> Iterator[tuple[int, str]]:
        """The last character's place and the piece, for every piece that occurs in the text."""
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for p in self.ids:
                if len(p) == 1 or p in self.halves:
                    self.automaton.add_word(p, p)
            self.automaton.make_automaton()
        return self.automaton.iter(text)

    def _merged(self, piece: str) -> list[str]:
        """The two parts whose merge makes the piece, if merging its characters gets there."""
        parts, own = list(piece), self.rank[piece]
        while len(parts) > 2:
            rank, at = min((self.rank.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= own:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, a: str, b: str) -> bool:
        """Whether pieces a and b can stand side by side in an encoding.

        Merges are undone from the latest; if what then meets at the border has a merge
        that comes before the one undone, the border would not have survived. Of equal
        merges the left one comes first.
        """
        pair, limit = (a, b), NEVER
        known = self.fits.get(pair)
        if known is not None:
            return known
        while True:
            if self.rank.get(a + b, NEVER) < limit:
                found = False
                break
            left, right = self.rank.get(a, -1), self.rank.get(b, -1)
            if left < 0 and right < 0:
                found = True
                break
            if left > right:
                limit, a = left, self.halves[a][1]
            else:
                limit, b = right + 1, self.halves[b][0]
        if len(self.fits) < REMEMBERED:
            self.fits[pair] = found
        return found

    def _known(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        last = [""] * (len(text) + 1)
        for end, piece in self._matches(text):
            end += 1
            if not last[end]:
                before = last[end - len(piece)]
                if not before or self.may_follow(before, piece):
                    last[end] = piece
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def _run(self, n: int) -> list[str]:
        """A run of n spaces, joined from the left."""
        parts: list[str | None] = [SPACE] * n
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(i, SPACE + SPACE) for i in range(n - 1)] if SPACE * 2 in self.runs else []
        heapify(waiting)
        while waiting:
            i, joined = heappop(waiting)
            j = after[i] if parts[i] else n
            if j >= n or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                if parts[i] + parts[after[i]] in self.runs:
                    heappush(waiting, (i, parts[i] + parts[after[i]]))
            if before[i] >= 0 and parts[before[i]] + parts[i] in self.runs:
                heappush(waiting, (before[i], parts[before[i]] + parts[i]))
        return [p for p in parts if p]

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text in which spaces, written as U+2581, only stand at the start."""
        ids: list[int] = []
        at = 0
        while at < len(unit):
            if unit[at] not in self.ids:
                ids.extend(self.byte_ids[b] for b in unit[at].encode())
                at += 1
                continue
            end = at
            while end < len(unit) and unit[end] in self.ids:
                end += 1
            found = self._known(unit[at:end])
            spaces = 0
            while spaces < len(found) and found[spaces] == SPACE:
                spaces += 1
            if spaces > 1:
                found[:spaces] = self._run(spaces)
            ids.extend(self.ids[p] for p in found)
            at = end
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for unit in self.units(text) for i in self.encode_unit(unit)]

    def units(self, text: str) -> list[str]:
        """Cuts a text where no piece can reach across: before spaces and around line ends."""
        return _units(self.lead + text.replace(" ", SPACE)) if text else []

    def spelt(self, ids: list[int]) -> str:
        """What the ids spell: bytes join into characters, control ids are silent."""
        out, raw = [], bytearray()
        for i in ids:
            piece = self.pieces[i]
            if piece in self.bytes:
                raw.append(self.bytes[piece])
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            if i not in self.silent:
                out.append(piece)
        out.append(raw.decode(errors="replace"))
        return "".join(out).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids of a whole encoding."""
        return self.spelt(ids)[len(self.lead):]


_units = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall


def _encoded(model: PieceModel):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        changed: dict[str, str] = {}

        def ids_of(unit: str) -> bytes:
            ids = model.encode_unit(unit)
            back = model.spelt(ids)
            if back != unit.replace(SPACE, " "):
                changed[unit] = back
            found = np.array(ids, np.int32).tobytes()
            if len(known) < REMEMBERED and len(unit) < 64:
                known[unit] = found
            return found

        end = np.array([model.end], np.int32).tobytes()
        for batch in small_batches(batches, "text", 4 << 20):
            ids, ends, decoded = [], [0], []
            for value in batch.column("text"):
                parts = model.units(value.as_py() or "")
                own = b"".join([known.get(u) or ids_of(u) for u in parts]) + end
                ids.append(own)
                ends.append(ends[-1] + len(own) // 4)
                decoded.append("".join([changed.get(u, u) for u in parts] if changed else parts)[len(model.lead):].replace(SPACE, " "))
            tokens = pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, pa.array(decoded, pa.string())], ["id", "token_ids", "decoded"])
    return encode


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, token_ids, decoded) of every row: the ids of its whole text with the end id last, and the text they give back.

    A null or empty text has the end id alone. The driver reads the model file; the tasks
    get the model with the job.
    """
    own = columns_of(docs, id=id_column, text=text_column)
    return own.mapInArrow(_encoded(PieceModel(model_path)), "id long, token_ids array<int>, decoded string")
