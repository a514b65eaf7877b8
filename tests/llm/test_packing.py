import zlib
from collections import defaultdict

import numpy as np
import pytest
from odd_rows import ODD
from tokenizers import Tokenizer

from mailpulse.llm.packing import Example, Packer, packed_documents


def test_every_token_lies_in_one_piece(odd_documents, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packed_documents(odd_documents.coalesce(2), path, max_tokens=64, max_segments=8).collect()

    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and len(parts) <= 8

    expected = defaultdict(list)
    for doc_id, text in ODD:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id, len(ids)].append(ids)
    assert pieces.keys() == expected.keys()
    for name, own in pieces.items():
        assert sum(n for _, n, _ in own) == name[1] * len(expected[name])
        for start, n, crc in own:
            assert crc in {zlib.crc32(ids[start : start + n].tobytes()) for ids in expected[name]}


def test_little_padding(documents, vocabulary):
    rows = packed_documents(
        documents([(i, "some words " * (i % 300)) for i in range(400)]).coalesce(1), vocabulary("byte_bpe_50k.json")
    ).collect()
    lengths = defaultdict(int)
    for r in rows:
        lengths[r.sequence_id] += r.length
    padded = sum(0 if n & (n - 1) == 0 else 1024 - n for n in lengths.values())
    assert padded <= 0.01 * sum(lengths.values())


def test_limits_on_answers_and_segments():
    random = np.random.default_rng(1)
    examples = []
    for i in range(300):
        n = int(random.integers(1, 90))
        examples.append(Example(i, 0, np.arange(n), np.arange(n) >= n // 2))
    seen = defaultdict(list)
    for sequence in Packer(max_tokens=64, max_segments=4, max_loss_tokens=30).pack(examples):
        assert sum(len(p.ids) for p in sequence) <= 64
        assert len(sequence) <= 4 and sum(int(p.loss.sum()) for p in sequence) <= 30
        for p in sequence:
            seen[p.document] += [*p.ids]
    assert {i: sorted(ids) for i, ids in seen.items()} == {e.document: [*e.ids] for e in examples}


def test_empty_table(documents, vocabulary):
    assert packed_documents(documents([]), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("white", [" ", "\n", "\t"])
def test_long_white_space(documents, vocabulary, white):
    path = vocabulary("byte_bpe_50k.json")
    texts = [white * 2_000_000, "some words" + white * 2_000_000 + "and more"]
    rows = packed_documents(documents([*enumerate(texts)]), path).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert sum(n for _, n, _ in pieces) == len(ids)
        assert all(zlib.crc32(ids[at : at + n].tobytes()) == crc for at, n, crc in pieces)


def test_prompts_bear_no_loss(spark, vocabulary):
    # Made-up questions and answers of different lengths.
    rows = [(i, "why " * (i % 40), "because " * (i % 23)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, question string, text string").coalesce(1)
    pieces = packed_documents(
        docs, vocabulary("byte_bpe_50k.json"), 128, 8, prompt_column="question", max_loss_tokens=40
    ).collect()
    loss, tokens, sizes = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in pieces:
        loss[p.sequence_id] += p.loss_tokens
        sizes[p.sequence_id] += p.length
        tokens[p.doc_id] += p.loss_tokens
    assert max(loss.values()) <= 40 and max(sizes.values()) <= 128
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert tokens == {i: len(library.encode(text, add_special_tokens=False).ids) + 1 for i, _, text in rows}
