"""Fast encoding with the tokenizers library.

Texts repeat words, and byte-pair merges never cross certain blanks. Cutting a text
at those blanks and keeping each cut's ids gives the ids of encoding the whole text,
several times faster. The cuts are:

* vocabularies that attach a blank to the next word: before a single blank, and around
  a single line end;
* vocabularies that drop blanks: at every blank and line end.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

#: Characters with the Unicode property White_Space, but for blank and line end.
OTHER_BLANKS = "\t\v-\r\x85\xa0  -     　"
#: Cuts that a worker keeps, and as many older ones; of these, only cuts that come again
#: stay when newer ones need their place. At about 200 bytes each.
KEPT = 250_000
#: One word of plain letters, which a tokenizer's pre-splitting leaves whole.
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The same with the marks around it, as most cuts are.
MARKED = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte: the
    printable ones stand for themselves, the others follow from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers; itself the kept cuts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        self.drops_blanks = settings["model"].get("end_of_word_suffix") is not None
        self.lower = "Lowercase" in json.dumps(settings["normalizer"])
        self.letters = _byte_letters()
        self.split = self.tokenizer.model.tokenize
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.other = re.compile(f"[\0{OTHER_BLANKS}]")

    def _word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            text = word.lower() if self.lower else word
            if text.isascii():  # letters stand for themselves, and only the first may be a blank
                text = self.letters[32] + text[1:] if text[0] == " " else text
            else:
                text = text.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.split(text)]).tobytes()
            self.words[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        """Ids without cutting."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, cut: str) -> bytes:
        if len(self) >= KEPT:
            self.older = dict(self)
            self.clear()
            self.words.clear()
        if (ids := self.older.get(cut)) is not None:
            pass
        elif (m := MARKED.fullmatch(cut)) is not None:
            ids = self._word(m[1]) + (self[m[2]] if m[2] else b"")
        else:
            ids = self.whole(cut)
        if len(cut) < 200:
            self[cut] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.drops_blanks:
            cuts = text.replace("\n", " ").split(" ")
        elif any(x in text for x in ("  ", " \n", "\n ", "\n\n")) or self.other.search(text):
            return self.whole(text)
        else:
            cuts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, cuts))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return Encoder(path)
