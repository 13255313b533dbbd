"""Token ids must equal the tokenizers library's own, whatever white space a text holds."""

import random

import pyarrow as pa

from statweave.llm.tokens import encoder, vocabulary_path

SYMBOLS = [*" \t\n\r\x0b\x0cabsZ9.,!'é漢😀", "\x1c", "\x1f", "\x85", "\xa0", " ", "​", "　", "᠎", " the", "don't", "<|endoftext|>"]


def test_ids_equal_plain_encoding():
    pick = random.Random(7)
    texts = [None, "", *("".join(pick.choices(SYMBOLS, k=pick.randint(0, 25))) for _ in range(5000))]
    e = encoder(vocabulary_path())
    plain = [e.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in e.encode(pa.array(texts))] == plain
    assert [ids.tolist() for ids in e.encode(pa.array(texts).slice(40, 100))] == plain[40:140]
