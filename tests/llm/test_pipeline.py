import corpus_pipeline
from marginbook.llm.tables import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    preserves_extra_columns,
    make_random_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = make_random_text(30, "question")


def write_side_tables(spark, folder, labels):
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean = {doc_id: make_random_text(150, doc_id) for doc_id in range(60)}
    # The low-quality documents are synthetic, generated by corrupting clean texts.
    low_quality = {
        doc_id: make_random_text(150, doc_id).replace(" ", "$$$ ")
        for doc_id in range(100, 140)
    }
    write_side_tables(
        spark,
        tmp_path,
        [
            (doc_id, int(doc_id in clean))
            for doc_id in [*clean, *low_quality]
            if doc_id % 10
        ],
    )
    footer = "\n".join(make_random_text(20, f"footer {line}") for line in range(3))
    long_text = make_random_text(50_000, "long")
    injected = {
        200: f"{make_random_text(90, 200)}\n{footer}",
        201: f"{make_random_text(90, 201)}\n{footer}",
        202: footer,
        203: f"{make_random_text(90, 203)}\n{footer.splitlines()[1]}",
        300: clean[1],
        301: replace_random_words(clean[2], 2, "near"),
        302: clean[4].replace(" ", "\n", 1),
        400: f"{make_random_text(90, 400)} {replace_random_words(QUESTION, 4, 'leak')}",
        None: long_text,
    }
    rows = [
        *clean.items(),
        *low_quality.items(),
        *injected.items(),
        (3, clean[3]),
        *enumerate(EDGE_CASE_TEXTS, 500),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "kept", "leaks", "ids", "removed"
    )

    columns, dropped_by_stage, ids_before = (
        docs.columns,
        [],
        [doc_id for doc_id, _ in rows],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        output_rows = docs.collect()
        assert docs.columns == columns and preserves_extra_columns(output_rows)
        ids_after = [row.doc_id for row in output_rows]
        dropped_by_stage.append(
            {
                doc_id
                for doc_id in ids_before
                if ids_after.count(doc_id) < ids_before.count(doc_id)
            }
        )
        ids_before = ids_after
    assert dropped_by_stage == [
        {*low_quality, *range(500, 500 + len(EDGE_CASE_TEXTS))},
        {202, 300},
        {3, 301, 302},
        {400},
    ]
    without_footer = {doc_id: make_random_text(90, doc_id) for doc_id in (201, 203)}
    assert {row.doc_id: row.text for row in output_rows} == {
        **clean,
        **without_footer,
        200: injected[200],
        None: long_text,
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert [row.doc_id for row in encoded] == ids_after
    assert all(row.n_tokens == len(row.ids) > 90 for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_side_tables(spark, tmp_path, [])
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
