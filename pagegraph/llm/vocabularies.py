"""Token ids of whole texts from vocabulary files, with words seen lately remembered."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

# The vocabulary's pieces never reach across these places: a single space or line
# feed between other signs, and a full stop or comma after a letter or digit.  So
# the parts of a text between them can be encoded one by one.
PARTS = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=[^\W_])(?=[.,])")
# Without other white space beside a space, every single space is such a place.
WIDE_SPACES = re.compile(r" \s|\s ")
# A single space, or the first of several, begins a new word of sentence pieces.
WORD_SPACE = re.compile(r"(?<=[^ ]) ")
SPACE = "\u2581"  # stands for a space in a piece
MOST_KNOWN = 400_000
MOST_IDS = 8_000_000


def vocabulary_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Known:
    """The ids of strings seen lately, all in one array."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def full(self) -> bool:
        return len(self.places) > MOST_KNOWN or len(self.ids) > MOST_IDS

    def add(self, strings: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        n = len(self.places)
        self.places.update(zip(strings, range(n, n + len(strings)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, np.cumsum(sizes) + self.ends[-1]])

    def take(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in order, and how many each list has."""
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(lists)), np.int64)
        begin, stop = self.ends[places], self.ends[places + 1]
        ends = np.append(0, np.cumsum(stop - begin))
        ids = self.ids[np.repeat(begin - ends[:-1], stop - begin) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum([0] + [len(strings) for strings in lists])])


class ByteLevelIds:
    """Encodes texts with a byte-level vocabulary and remembers words seen lately.

    Special tokens are neither added nor looked for: their strings inside a text
    are plain text.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.parts, self.words = _Known(), _Known()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if self.words.full():
            self.words = _Known()
        # A word stands for itself with a space before it.  The first one has no
        # such space and gets one as a mark; a text that is kept whole gets two.
        lists = []
        for text in texts:
            words = [" " + text] if WIDE_SPACES.search(text) else text.split(" ")
            words[0] = " " + words[0]
            lists.append(words)
        new = list(set(chain.from_iterable(lists)).difference(self.words.places))
        plain = [w[2:] if w.startswith("  ") else w[1:] if w.startswith(" ") else " " + w for w in new]
        self.words.add(new, *self._encode_parts(plain))
        return self.words.take(lists)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.parts.full():
            self.parts = _Known()
        lists = [PARTS.split(text) for text in texts]
        new = list(set(chain.from_iterable(lists)).difference(self.parts.places))
        made = [e.ids for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in made], np.int64)
        self.parts.add(new, np.fromiter(chain.from_iterable(made), np.int64), sizes)
        return self.parts.take(lists)


class PieceIds:
    """Encodes texts with a sentence-piece model, word by word.

    The model puts a space before each text.  Where no piece holds a space behind
    another sign, no piece reaches from one word into the next, so a text's ids are
    those of its words.  With other models, each text is one word.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = _Known()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if self.words.full():
            self.words = _Known()
        lists = [self._words_of(text) for text in texts]
        new = list(set(chain.from_iterable(lists)).difference(self.words.places))
        made = self.processor.encode(new, num_threads=1)
        if "" in new:  # the space before an empty word, as at the end of a text
            made[new.index("")] = [self.processor.piece_to_id(SPACE)]
        sizes = np.array([len(ids) for ids in made], np.int64)
        self.words.add(new, np.fromiter(chain.from_iterable(made), np.int64), sizes)
        return self.words.take(lists)

    def _words_of(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.by_word:
            return [text]
        return WORD_SPACE.split(text) if text.startswith(" ") or "  " in text else text.split(" ")


@lru_cache(maxsize=2)
def byte_level_ids(vocabulary: str) -> ByteLevelIds:
    """The encoder of a vocabulary, given as the text of its file; kept between tasks."""
    return ByteLevelIds(vocabulary)
