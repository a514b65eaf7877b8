import os

from odd_rows import ODD, words

import corpus_pipeline


def test_documents_to_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} < {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(0 < p.length <= 1024 for p in pieces)
    whole = {p.doc_id: p.doc_tokens for p in pieces}
    assert sum(p.length for p in pieces) == sum(whole.values())


def test_stages_take_odd_rows_and_long_white_space(spark, documents, data_root, tmp_path):
    blank = words(70, 5_000) + " " * 1_200_000 + words(70, 6_000)
    docs = documents([*ODD, (50, blank), (51, words(80, 7_000))]).select("doc_id", "text", "lang", "source", "n_chars")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, f"{data_root}/sf0.001").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    pieces = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {50, 51} <= pieces and not pieces & {3, 4, 5, 6}
