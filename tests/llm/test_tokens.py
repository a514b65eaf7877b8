import hashlib

import numpy as np
import sentencepiece
from odd_rows import ODD
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailpulse.llm.byte_pairs import BytePairEncoder, encoder, round_trips
from mailpulse.llm.token_counts import counter, token_counts

TEXTS = st.text(st.one_of(st.sampled_from("ab c's .,\n\t 1é漢😀▁"), st.characters(exclude_categories=["Cs"])), max_size=60)


def test_byte_pairs_of_odd_rows(odd_documents, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def expected(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    assert sorted(map(repr, map(tuple, round_trips(odd_documents, path).collect()))) == sorted(repr(expected(*r)) for r in ODD)
    assert round_trips(odd_documents.limit(0), path).count() == 0


def test_byte_pairs_of_any_text(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), encoder(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=4))
    def check(texts):
        for text, ids in zip(texts, own.encode_batch(texts), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
            assert own.decode(ids) == text

    check()


def test_words_of_a_large_corpus_are_merged_once(vocabulary, monkeypatch):
    own = BytePairEncoder(vocabulary("byte_bpe_50k.json"))
    texts = [" ".join(f"w{i}" for i in range(at, at + 40_000)) for at in range(0, 400_000, 40_000)]
    first = [own.encode_batch([t])[0].tolist() for t in texts]
    monkeypatch.setattr(own, "merge_words", None)
    assert [own.encode_batch([t])[0].tolist() for t in texts] == first


def test_token_counts_of_odd_rows(odd_documents, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)

    def expected(doc_id, text):
        n = len(library.encode(text or ""))
        return doc_id, len((text or "").encode()), n, n > 100

    assert sorted(map(repr, map(tuple, token_counts(odd_documents, path, 100).collect()))) == sorted(repr(expected(*r)) for r in ODD)
    assert token_counts(odd_documents.limit(0), path, 100).count() == 0


def test_counts_of_every_prefix(vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), counter(path)

    @settings(max_examples=200, deadline=None)
    @given(TEXTS)
    def check(text):
        assert own.count_batch([text]) == [len(library.encode(text))]
        plain = " ".join(text.split())
        counts, shown = own.prefixes(plain), library.normalize(plain)
        assert len(counts) == len(shown) + 1
        for i in range(2, len(shown) + 1):
            # The library drops a space at the end of a text, which is a token of its own here.
            if shown[i - 1] != "▁" and library.normalize(shown[1:i].replace("▁", " ")) == shown[:i]:
                assert counts[i] == len(library.encode(shown[1:i].replace("▁", " ")))

    check()


def test_a_budget_of_tokens(vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    own, text = counter(path), "Several quite ordinary words, unquestionably."
    for budget in range(15):
        fitting = own.fitting(text, budget)
        assert own.normalize(text).startswith(fitting)
        assert own.count_batch([fitting.replace("▁", " ").strip()])[0] <= budget
