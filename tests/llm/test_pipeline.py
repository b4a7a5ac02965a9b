from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from kerbside.operators.staging import create_small_dataframe, stage_columnar
from tests.compare import assert_same_rows
from tests.llm.corpus import BYTE_BPE, get_reference_token_ids, generate_text
from tests.llm.test_language_id import SYLLABLES, generate_sentence
from tests.llm.test_packing import validate_and_count_sequences

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row string"


def table(spark, texts: dict[int, str | None], unlabelled=()):
    rows = [
        (
            doc_id,
            text,
            None if doc_id in unlabelled else "xx",
            None,
            text and len(text) or 0,
            "score",
            "row",
        )
        for doc_id, text in texts.items()
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    footer = "\n".join(generate_text(rng, 6) for _ in range(3))
    article = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    unique_texts = [generate_text(rng, 80) for _ in range(5)]
    texts = {
        1: f"{unique_texts[0]}\n{footer}",
        2: f"{unique_texts[1]}\n{footer}",
        3: footer,
        4: article,
        5: f"{article} bako",
        6: f"{unique_texts[2]} {passage}",
        7: f"{passage} {unique_texts[3]}",
        8: unique_texts[4],
        9: None,
        10: "404 ... 500",
        11: "λόγος και μύθος " * 9,
    }
    docs = table(spark, texts, unlabelled=[8, 11])
    expected_changes = [
        ({9, 10, 11}, {}),
        ({3}, {2: unique_texts[1]}),
        ({5}, {}),
        (set(), {7: unique_texts[3]}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        docs = stage_columnar(stage(spark, docs, "unused"))
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        expected_df = table(spark, texts, unlabelled=[8])
        assert docs.dtypes == expected_df.dtypes
        assert_same_rows(docs, expected_df.collect())

    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    assert_same_rows(
        [
            (piece.doc_id, np.frombuffer(piece.token_ids, "<u4").tolist())
            for piece in pieces
        ],
        [
            (doc_id, [*get_reference_token_ids(BYTE_BPE, text), 0])
            for doc_id, text in texts.items()
        ],
    )
    assert validate_and_count_sequences(pieces, 2048) == 2


def test_single_line_footer_is_deduplicated_before_packing(spark):
    rng = random.Random(2)
    footer = generate_text(rng, 3)
    rare_footer = generate_text(rng, 2)
    paragraph = generate_text(rng, 12)
    unique_texts = [generate_text(rng, 80) for _ in range(8)]
    last_lines = [footer] * 6 + [rare_footer] * 2
    texts = {
        doc_id: f"{unique_texts[doc_id]}\n{last_line}"
        for doc_id, last_line in enumerate(last_lines)
    }
    docs = table(
        spark,
        texts
        | {0: f"{paragraph}\n{texts[0]}", 7: f"{paragraph}\n{texts[7]}", 8: footer},
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_columnar(stage(spark, docs, "unused"))
    expected = (
        texts
        | {0: f"{paragraph}\n{texts[0]}"}
        | {doc_id: unique_texts[doc_id] for doc_id in range(1, 6)}
    )
    assert_same_rows(docs, table(spark, expected).collect())


def test_keeps_bilingual_documents_and_drops_those_without_dominant_language(spark):
    labelled_rows = [
        (generate_sentence(language, 500), language) for language in SYLLABLES
    ]
    bilingual = generate_sentence("aa", 45) + generate_sentence("bb", 55)
    trilingual = "".join(generate_sentence(language, 30) for language in SYLLABLES)
    mostly_unknown = generate_sentence("aa", 20) + "λόγος " * 40
    rows = [
        *labelled_rows,
        *((text, None) for text in (bilingual, trilingual, mostly_unknown)),
    ]
    docs = create_small_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [0, 1, 2, 3]


def test_unlabelled_corpus_keeps_all_documents_with_letters(spark):
    docs = table(spark, {1: "Words", 2: "123", 3: None}, unlabelled=[1, 2, 3])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
