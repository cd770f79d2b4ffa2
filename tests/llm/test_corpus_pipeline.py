from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, generate_text

FOOTER = "ba ne ri to lu"


def write_corpus(spark, folder, rows, high_quality_ids):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    label_rows = [(doc_id, 1, 0) for doc_id in high_quality_ids]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer_file):
    clean_texts = {n: generate_text(n, 300) for n in range(60)}
    rows = [(n, f"{text}\n{FOOTER}") for n, text in clean_texts.items()]
    # The low-quality text and the password are synthetic test data.
    rows[7] = (7, f"{clean_texts[7]} password=not-a-real-one")
    rows += [
        (100, generate_text(100, 300, "#x %y &z")),
        (101, "ba ne " * 100),
        (102, clean_texts[1].upper()),
        (103, f"{clean_texts[2]} ba"),
        (104, None, None, None),
        rows[3],
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, clean_texts)
    )

    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces.collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decode = Tokenizer.from_file(tokenizer_file).decode
    expected = clean_texts | {7: f"{clean_texts[7]} password=[REDACTED]"}
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
