"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates all vocabulary pieces in a text, and
dynamic programming keeps, for each position, only the best score and how many
pieces lead to it.  Ties go as in the public unigram tokenizers: a longer last
piece wins.  Characters that no piece covers count as their UTF-8 bytes when
the vocabulary has byte pieces, else a run of them counts as one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
_SLICE = 1 << 20
_WORD = re.compile(r" *[^ \n]+| +|\n")
_WORD_END = re.compile(r"(?<! ) |\n")


class Vocabulary(NamedTuple):
    """Pieces with their scores; spaces are written as U+2581."""

    pieces: dict[str, float]
    lowest: float
    byte_pieces: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read the pieces and scores of a SentencePiece model file.

    Rank scores, as in files made by pair merging, serve as they are.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids if i not in special}
    return Vocabulary(pieces, min(pieces.values()), any(model.is_byte(i) for i in ids))


class TokenCounter(dict):
    """Maps a word, with the spaces before it, to its number of tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.longest = max(map(len, vocabulary.pieces), default=1)
        # No piece holds a space after another character or a line break: then the
        # best path never crosses those places, and words can be counted on their own.
        self.by_word = vocabulary.byte_pieces and not any(
            re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in vocabulary.pieces
        )

    def __missing__(self, word: str) -> int:
        n = self.best_path(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def best_path(self, text: str) -> int:
        """Number of tokens on the best path through ``text``."""
        text = text.replace(" ", SPACE)
        if len(text) <= CACHED_LENGTH and self.single.issuperset(text):
            return self._known_path(text)
        unknown = self.vocabulary.lowest - UNKNOWN_PENALTY
        single, as_bytes = self.single, self.vocabulary.byte_pieces
        ends: list[list] = [[] for _ in range(len(text))] if len(text) <= _SLICE else None
        matches = self.automaton.iter(text)
        if ends is not None:
            for end, match in matches:
                ends[end].append(match)
            found = iter(ends)
        else:
            found = _by_end(matches, len(text))
        window = 1 + self.longest
        scores, counts, open_run = [0.0] * window, [0] * window, [False] * window
        for at, pieces in enumerate(found, 1):
            best, length = None, 0
            for size, score in pieces:
                total = scores[(at - size) % window] + score
                if best is None or total > best or total == best and size > length:
                    best, length = total, size
            char = text[at - 1]
            before = (at - 1) % window
            here = at % window
            if char not in single and (best is None or scores[before] + unknown > best):
                scores[here] = scores[before] + unknown
                added = len(char.encode()) if as_bytes else 0 if open_run[before] else 1
                counts[here], open_run[here] = counts[before] + added, True
            else:
                scores[here] = best
                counts[here], open_run[here] = counts[(at - length) % window] + 1, False
        return counts[len(text) % window]

    def _known_path(self, text: str) -> int:
        """The same for a short text without unknown characters."""
        scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for end, (size, score) in self.automaton.iter(text):  # longest first at each end
            total = scores[end + 1 - size] + score
            if total > scores[end + 1]:
                scores[end + 1], counts[end + 1] = total, counts[end + 1 - size] + 1
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return self.best_path(" " + text)
        total, start, text = 0, 0, " " + text.replace(SPACE, " ")
        while start < len(text):
            end = len(text)
            if end - start > _SLICE:
                cut = _WORD_END.search(text, start + _SLICE)
                end = cut.start() if cut else end
            total += sum(map(self.__getitem__, _WORD.findall(text[start:end])))
            start = end
        return total


def _by_end(matches: Iterator, n: int) -> Iterator[list]:
    """The matches grouped by end, for all ends in order, one at a time."""
    upcoming = next(matches, None)
    for at in range(n):
        here = []
        while upcoming and upcoming[0] == at:
            here.append(upcoming[1])
            upcoming = next(matches, None)
        yield here


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id, n_tokens, n_chars``.

    A space is put before each text, as the tokenizers do.  Null and empty texts
    have no tokens.  Repeated rows are counted one by one; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            ids, texts = batch.columns
            n_tokens = [counter.count(t.as_py()) for t in texts]
            n_chars = [len(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n_tokens, pa.int64()), pa.array(n_chars, pa.int64())],
                names=["doc_id", "n_tokens", "n_chars"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").transform(
        map_batches, count, "doc_id long, n_tokens long, n_chars long"
    )
