"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nextcover.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_words, make_random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_applies_every_stage_and_preserves_clean_text(spark, table, choose, tmp_path):
    footer = make_random_text(choose, 15)
    passage = make_random_text(choose, 60)
    story = make_random_words(choose, 80)
    unique_texts = [make_random_text(choose, 70) for _ in range(14)]
    cases = [
        (f"{unique_texts[0]}\n{footer}", f"{unique_texts[0]}\n{footer}"),
        (f"{unique_texts[1]}\n{footer}!", unique_texts[1]),
        (unique_texts[0], None),
        ("too short", None),
        (None, None),
        (" ".join(story), " ".join(story)),
        (" ".join(story).encode().upper().decode(), None),
        (f"{unique_texts[2]} {passage}", f"{unique_texts[2]} {passage}"),
        (f"{passage} {unique_texts[3]}", unique_texts[3]),
        *((text, text) for text in unique_texts[4:]),
    ]
    rows = [(doc_id, text, "en", "a", 0) for doc_id, (text, _) in enumerate(cases)]
    table(rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    actual = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert actual == {
        doc_id: expected for doc_id, (_, expected) in enumerate(cases) if expected
    }


def test_empty_input(spark, table, tmp_path):
    table([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, table, choose, name, stage
):
    clean_text = make_random_text(choose, 60)
    rows = [
        (doc_id, text, None, "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None, None),
        *[(20, clean_text, "en", None, len(clean_text))] * 2,
    ]
    extra_cols = (
        "kept",
        "n_words",
        "n_removed_lines",
        "fingerprint",
        "others",
        "row",
        "a.b",
    )
    docs_df = table(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'extra' AS `{col_name}`" for col_name in extra_cols)
    )
    result_df = stage(spark, docs_df, "")
    duplicate_rows = result_df.filter("doc_id = 20").collect()
    assert len(duplicate_rows) == (1 if name == "simhash_near_dedup" else 2)
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
        assert tuple(duplicate_rows[0]) == (
            20,
            clean_text,
            "en",
            None,
            len(clean_text),
            *["extra"] * len(extra_cols),
        )
    assert stage(spark, docs_df.limit(0), "").collect() == []
