"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Words known at a time; the memory of a Python worker bounds it.
MOST_WORDS = 500_000
TOKEN_ID = attrgetter("id")
#: Characters that Unicode normalisation leaves alone and that have one lower-case form.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+").fullmatch


def tokenizer_spec(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the lower-casing one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    return TextEncoder(spec)


class WordTable(dict):
    """White-space separated words and where their ids lie; new words are encoded on demand."""

    def __init__(self, tokenizer: Tokenizer, pattern: str):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.split = regex.compile(pattern).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(c)[0][0] if c > "\x7f" else c for c in map(chr, range(0x100))}
        self.pieces: dict[str, array] = {}
        self.ids, self.ends = array("I"), array("q")

    def as_bytes(self, piece: str) -> str:
        """The characters that stand for the bytes of ``piece`` in the vocabulary."""
        return "".join(map(self.letters.__getitem__, piece))

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isalpha() or PLAIN(text):
            text = text.lower()
            # Most words are letters, with one other character after them at most.
            for piece in ((text,) if text.isalpha() else (text[:-1], text[-1]) if text[:-1].isalpha()
                          else self.split(text)):
                known = self.pieces.get(piece)
                if known is None:
                    known = array("I", map(TOKEN_ID, self.model.tokenize(
                        piece if piece.isascii() else self.as_bytes(piece))))
                    self.pieces[piece] = known
                self.ids.extend(known)
        else:
            self.ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        self[word] = place = len(self.ends) - 1
        return place


class TextEncoder:
    """Ids of texts, the same as the tokenizer gives for each whole text.

    A tokenizer that drops white space and never joins across it gives a
    text the ids of its words, one after the other.  Such texts are encoded
    word by word, each distinct word once.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.pattern = self._word_pattern(json.loads(spec))
        self.table: WordTable | None = None

    @staticmethod
    def _word_pattern(spec: dict) -> str | None:
        """How the tokenizer splits lower-cased words; None if it doesn't work by words."""
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        lowers = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if (lowers == ["NFC", "Replace", "Lowercase"] and len(steps) == 2 and steps[0]["type"] == "Split"
                and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and r"^\s" in steps[0]["pattern"]["Regex"]
                and steps[1]["type"] == "ByteLevel" and not steps[1]["add_prefix_space"]):
            return steps[0]["pattern"]["Regex"]
        return None

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of each text's ids."""
        if self.pattern is None:
            found = [self.tokenizer.encode((t or b"").decode("utf-8", "replace"), add_special_tokens=False).ids
                     for t in texts]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(f) for f in found], np.int64)
        if self.table is None or len(self.table) > MOST_WORDS:
            self.table = WordTable(self.tokenizer, self.pattern)
        # Small letters make fewer distinct words; special tokens must stay as they are.
        words = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        at = np.fromiter(map(self.table.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        ends = np.concatenate(([0], np.array(self.table.ends, np.int64))).astype(np.int32)
        lengths = (ends[1:] - ends[:-1])[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        source = np.repeat((ends[at] - total[:-1]).astype(np.int32), lengths) + np.arange(total[-1], dtype=np.int32)
        per_text = np.diff(total[np.concatenate(([0], np.cumsum(counts)))])
        return np.array(self.table.ids, np.uint32)[source], per_text

    def encode_documents(self, texts: list[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1
