"""Encode texts into SentencePiece ids, and decode them, with work shared between words.

No piece spans the mark that begins a word, so a text is encoded word by word,
and each distinct word once.  The distinct words are visited in sorted order,
which is the depth-first order of their trie: the forward pass over a word
resumes where it leaves the word before, and common prefixes are never
computed again.

The forward pass keeps the last piece of the best segmentation of every
prefix.  For a unigram model the best one has the highest summed score.  For a
merge (BPE) model it is the one that the merges produce: a piece extends a
prefix exactly if merging it together with the prefix's last piece leaves the
two apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: Distinct words that a worker remembers; beyond it, it starts afresh.
CACHED_WORDS = 500_000
#: Documents encoded together.
DOCUMENTS_AT_ONCE = 256
_WORD = regex.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def merge_symbols(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the characters of ``text``, the neighbours of the highest score first."""
    parts = list(text)
    values = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
    while values and (best := max(values)) > -np.inf:
        at = values.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del values[at]
        for i in range(max(0, at - 1), min(at + 1, len(values))):
            values[i] = scores.get(parts[i] + parts[i + 1], -np.inf)
    return parts


class PrefixSegmenter:
    """Segments sorted words, resuming each forward pass at the prefix shared with the last word."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.fits: dict[tuple[str, str], bool] = {}
        #: Length of the longest piece that ends in the same two characters.
        self.reach: dict[str, int] = {}
        for piece in scores:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 1))

    def _extend_merged(self, word: str, last: list[str]) -> None:
        """Complete ``last``, the last merged piece of every prefix of ``word``."""
        scores, fits, reach = self.scores, self.fits, self.reach
        for end in range(len(last), len(word) + 1):
            for start in range(max(0, end - reach.get(word[max(0, end - 2):end], 1)), end - 1):
                piece = word[start:end]
                if piece in scores:
                    pair = last[start], piece
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = merge_symbols("".join(pair), scores) == [p for p in pair if p]
                    if fit:
                        last.append(piece)
                        break
            else:
                last.append(word[end - 1])

    def _extend_scored(self, word: str, last: list[str], total: list[float]) -> None:
        """Complete ``last`` and ``total``, the last piece and the summed score of every prefix's best segmentation."""
        for end in range(len(last), len(word) + 1):
            best, piece = max((total[start] + self.scores.get(word[start:end], self.unknown if start == end - 1 else -np.inf),
                               word[start:end]) for start in range(max(0, end - self.longest), end))
            total.append(best)
            last.append(piece)

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word, in sorted order, with its pieces."""
        before, last, total = "", [""], [0.0]
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], total[shared + 1:]
            if self.merges:
                self._extend_merged(word, last)
            else:
                self._extend_scored(word, last, total)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]
            before = word


class PieceCodec:
    """Encoder and decoder for one model file; the model's own rules normalise the text."""

    def __init__(self, model_file: str, merges: bool = True):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.segmenter = PrefixSegmenter({piece: model.get_score(i) for piece, i in self.ids.items()}, merges)
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.bytes = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}

    def _packed_ids(self, pieces: list[str]) -> bytes:
        """The ids of pieces as 32-bit integers; a character without a piece is spelt in bytes."""
        try:
            return b"".join([self.packed[piece] for piece in pieces])
        except KeyError:
            return b"".join([self.packed.get(piece) or np.array([self.byte_ids.get(b, self.model.unk_id()) for b in piece.encode()],
                                                                np.int32).tobytes() for piece in pieces])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        split = [_WORD.findall(t) if MARK * 2 in t or not t.startswith(MARK) else [MARK + w for w in t[1:].split(MARK)]
                 for t in map(self.model.normalize, texts)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word, pieces in self.segmenter.segment(set().union(*split).difference(self.known)):
            self.known[word] = self._packed_ids(pieces)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32) for found in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def codec(model_file: str, merges: bool) -> PieceCodec:
    """The worker's codec, kept from task to task."""
    return PieceCodec(model_file, merges)


def encode_documents(docs: DataFrame, model_file: str, merges: bool = True) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` of every document.

    ``restored`` says whether decoding the ids gives the text back.  A null or
    empty text has no ids.  ``model_file`` must be readable on every worker;
    ``merges`` is false for a unigram model.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(model_file, merges)
        for batch in (rows[at:at + DOCUMENTS_AT_ONCE] for rows in batches for at in range(0, len(rows), DOCUMENTS_AT_ONCE)):
            texts = [t or "" for t in batch["text"]]
            ids = pieces.encode(texts)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "n_ids": [len(x) for x in ids],
                                "restored": [pieces.decode(x) == t for x, t in zip(ids, texts)]})
    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, n_ids long, restored boolean")
