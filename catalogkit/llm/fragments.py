"""Encoding pieces of text with a tokenizer file, remembering recent pieces.

Words repeat far more often than they are new, so looking a piece up costs
much less than encoding it again. Most different pieces never come back, though:
only those met in a second call are remembered.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

# Pieces after which a Python process forgets those that it hasn't met since as
# many pieces before: up to twice as many are held, in about 60 MB.
REMEMBERED = 200_000
# Marks of the pieces that were met, by hash.
MARKS = 1 << 23


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks with their code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class FragmentEncoder:
    """Encodes fragments one by one; ids are little-endian unsigned 32-bit bytes."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.met = bytearray(MARKS)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, fragments: list[bytes]) -> bytes:
        """The ids of all fragments in a row. Each fragment is valid UTF-8."""
        new = set(fragments).difference(self.known)
        if new and len(self.known) > self.remembered:
            self.earlier, self.known, self.met = self.known, {}, bytearray(MARKS)
            new = set(fragments)
        again = {f: self.earlier[f] for f in new if f in self.earlier}
        self.known.update(again)
        once = []
        if len(again) < len(new):
            new = list(new.difference(again))
            encoded = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
            self.known.update((f, b"".join(map(self.id_bytes.__getitem__, e.ids))) for f, e in zip(new, encoded))
            for f in new:
                mark = hash(f) % MARKS
                if not self.met[mark]:
                    self.met[mark] = 1
                    once.append(f)
        ids = b"".join(map(self.known.__getitem__, fragments))
        for f in once:
            del self.known[f]
        return ids


@lru_cache(maxsize=2)
def encoder(definition: str, remembered: int = REMEMBERED) -> FragmentEncoder:
    """One encoder for each tokenizer and Python process."""
    return FragmentEncoder(definition, remembered)
