import os
import random

import numpy as np
import pytest
import tiktoken

from roadedits.llm.bpe import SPLIT, Encoder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def coders(spark, path):
    ranks = read_ranks(spark, path)
    return Encoder(ranks), tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_equals_tiktoken_on_random_text(coders):
    ours, theirs = coders
    r = random.Random(5)
    for _ in range(3000):
        text = "".join(r.choice("abcdeinst ERnéßÄ中文0123 .,!\n\t日本'’²") for _ in range(r.randint(0, 40)))
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_append_and_edit_mend_the_table(coders):
    ours, _ = coders
    r = random.Random(6)
    for _ in range(300):
        data = bytes(r.choice("thenation gsé".encode()) for _ in range(r.randint(1, 120)))
        table = ours.extend(data[:50], [])
        assert ours.extend(data, table) == ours.extend(data, [])
        start = r.randrange(len(data))
        end = r.randint(start, len(data))
        changed, mended = ours.edit(data, table, start, end, b"new"[:r.randint(0, 3)])
        assert mended == ours.extend(changed, [])


def test_odd_rows(odd_docs, no_docs, odd_rows, path):
    back = decode(encode(odd_docs, path), path)
    assert sorted((str(x.doc_id), bytes(x.data)) for x in back.collect()) == sorted((str(i), (t or "").encode()) for i, t in odd_rows)
    assert encode(no_docs, path).count() == 0
