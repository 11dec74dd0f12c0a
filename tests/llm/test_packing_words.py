"""The packing tokenizer's ids for letters with combining marks, compared with the library's."""

import string

from tokenizers import Tokenizer

from catalogkit.llm.fragments import FragmentEncoder, encoder, tokenizer_text
from catalogkit.llm.packing import split_words


def test_capitals_before_combining_marks():
    definition = tokenizer_text("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    for mark in map(chr, range(0x300, 0x370)):
        text = " ".join(f"a{c}{mark} {c}{mark}b" for c in string.ascii_uppercase)
        ids = encoder(definition).encode(split_words(text))
        assert ids == b"".join(i.to_bytes(4, "little") for i in plain.encode(text, add_special_tokens=False).ids), hex(ord(mark))


def test_pieces_that_never_come_back_take_no_memory():
    # Made-up words: two in every call, the rest in one.
    fragments = FragmentEncoder(tokenizer_text("word_bpe_49k.json"), remembered=3000)
    common = [b"common", b"words"]
    expected = fragments.encode(common)
    for i in range(100):
        assert fragments.encode([b"rare%d" % n for n in range(i * 100, i * 100 + 100)] + common).endswith(expected)
    assert set(common) <= set(fragments.known)
    assert len(fragments.known) + len(fragments.earlier) < 100
    # Forgotten pieces are encoded anew.
    again = FragmentEncoder(tokenizer_text("word_bpe_49k.json"), remembered=1)
    words = [b"rare%d" % n for n in range(50)]
    assert len({again.encode(words) for _ in range(5)} | {fragments.encode(words)}) == 1
