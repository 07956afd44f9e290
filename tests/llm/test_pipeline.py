"""The corpus pipeline from raw documents to packed sequences, on made-up texts."""

import corpus_pipeline
from quarry.llm import packing
from quarry.llm.texts import tokenizer_file
from tests.llm.test_operators import prose


def test_stages_drop_bad_texts_and_copies_and_pack_the_rest(spark, tmp_path):
    good = [(i, prose(i, 80 + i)) for i in range(120)]
    junk = [(200 + i, " | ".join(prose(500 + i, 60).split())) for i in range(12)]
    odd = [(300, None), (301, ""), (302, "too short"), (303, "again and again " * 40), (304, good[5][1]), (305, good[6][1] + " end")]
    rows = [(i, text, "en" if i % 2 else None, "a" if i % 3 else None, "x") for i, text in good + junk + odd]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 120, 2)] + [(i, 0, 0) for i in range(200, 212, 2)] + [(None, 1, 0), (7, None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(120))
    whole = packing.pack_documents(docs.where("doc_id < 120"), tokenizer_file("byte_bpe_50k.json"))
    pieces = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert sorted(packed.select(pieces).collect()) == sorted(whole.select(pieces).collect())

    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and stage(spark, docs.limit(0), str(tmp_path)).isEmpty(), name
