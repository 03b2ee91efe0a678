"""Test that each pipeline stage catches its injected defects and leaves other rows unchanged."""

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.datasets import sorted_values, values


def test_each_stage_catches_injected_defects(spark, tmp_path, tokenizer):
    clean_texts = {doc_id: generate_text(doc_id, 70) for doc_id in range(300)}
    passage = f"[{generate_text(1000, 60)}]"
    benchmark_item = generate_text(1001, 25)
    injected_texts = {
        300: generate_text(300, 70).replace(" ", "$$ "),
        301: generate_text(301, 70).replace(" ", "## "),
        302: "too short",
        303: None,
        310: clean_texts[5],
        311: clean_texts[6].replace(" ", "\n").replace("b", "B"),
        320: f"{generate_text(320, 70)}.{passage}.",
        321: f"{generate_text(321, 70)}:{passage}!",
        330: f"{generate_text(330, 70)} ({benchmark_item})",
    }
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(301)]
    corpus_path = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])
    docs_df = documents(spark, (clean_texts | injected_texts).items())
    docs_df = add_conflicting_columns(docs_df, "lang", "n_chars", "both", "kept")

    texts, changes = clean_texts | injected_texts, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_path).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == input_df.columns
        output_texts = dict(values(docs_df, "doc_id", "text"))
        changes.append(
            {
                doc_id: output_texts.get(doc_id)
                for doc_id in texts
                if output_texts.get(doc_id, "gone") != texts[doc_id]
            }
        )
        texts = output_texts
    assert changes == [
        dict.fromkeys([300, 301, 302, 303]),
        dict.fromkeys([310, 311]),
        {321: f"{generate_text(321, 70)}:!"},
        {330: f"{generate_text(330, 70)} ()"},
    ]
    assert all(
        len(text) == n_chars for text, n_chars in values(docs_df, "text", "n_chars")
    )

    encoded = [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in sorted(texts.items())
    ]
    expected = [
        (doc_id, token_ids, True, len(token_ids)) for doc_id, token_ids in encoded
    ]
    assert (
        sorted_values(corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_path))
        == expected
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    rows = sorted_values(corpus_pipeline.run(spark, odd_corpus), "doc_id", "lossless")
    longest_doc_id = max(EDGE_CASE_DOCUMENTS, key=lambda row: len(row[1] or ""))[0]
    assert rows == [
        (doc_id, True) for doc_id in (None, -(2**63), longest_doc_id, 50, 50, 2**62)
    ]


def test_empty_corpus_yields_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
