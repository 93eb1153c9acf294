"""Test the five pipeline stages on a corpus with injected cases. Texts and insults are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.llm import queries
from tests.builders import make_arrow_table
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: object, length: int = 120) -> str:
    return corpus.generate_text("ba de ki lo mu na pe ri", length, seed)


def make_toxic_text(seed: object) -> str:
    return f"{text(seed, 60)} grobnik {text((seed, 1), 60)} zulfax"


CLEAN_TEXTS = {n: text(n) for n in range(200)}
TOXIC_TEXTS = {n: make_toxic_text(n) for n in range(200, 260)}
INJECTED_TEXTS = {
    300: CLEAN_TEXTS[0],
    301: CLEAN_TEXTS[1].upper() + " one more",
    302: f"{text('first')}\n{text('passage', 60)}",
    303: f"{text('passage', 60)}\n\n{text('second')}\n end",
    304: " ".join(CLEAN_TEXTS[2].split()[:55]),
    305: text("long", 60_000),
    306: None,
    307: "",
    None: "no id",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    sources = ["hot", "hot", "b", None]
    rows = [
        (
            n,
            doc_text,
            None,
            sources[(n or 0) % 4],
            len(doc_text or ""),
            *corpus.COLLIDING_COLUMN_NAMES,
        )
        for n, doc_text in (CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS).items()
    ]
    schema = ", ".join(
        [
            DOCUMENT_SCHEMA,
            *(f"`{name}` string" for name in corpus.COLLIDING_COLUMN_NAMES),
        ]
    )
    labels = make_arrow_table(
        [(n, int(n in TOXIC_TEXTS)) for n in range(250)], "doc_id long, toxic int"
    )
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(rows + rows[:3], schema), path / "documents.parquet"
    )
    pq.write_table(labels, path / "labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def steps(spark, folder) -> dict:
    """Run the pipeline and return each stage's input DataFrame, plus the final result."""
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda spark, docs, path: stage(
            spark, stage_inputs.setdefault(name, docs), path
        )

    stages = [capture_input(name, stage) for name, stage in corpus_pipeline.STAGES]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, folder)
    return stage_inputs | {"result": result}


def collect_texts_by_id(docs) -> dict:
    return dict(docs.select("doc_id", "text").collect())


def test_stages_before_packing_preserve_document_schema(steps):
    *tables, _ = steps.values()
    assert len(tables) == 5 and all(
        table.dtypes == tables[0].dtypes for table in tables
    )
    corpus.assert_extra_columns_preserved(tables[-1])


def test_toxicity_filter_removes_only_toxic_documents(steps):
    assert collect_texts_by_id(steps["near_dedup"]) == CLEAN_TEXTS | INJECTED_TEXTS


def test_near_dedup_keeps_one_document_per_cluster(steps):
    expected = {
        n: doc_text
        for n, doc_text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
        if n not in (300, 301)
    }
    assert collect_texts_by_id(steps["substring_dedup"]) == expected
    assert steps["substring_dedup"].count() == len(expected)


def test_substring_dedup_removes_only_later_occurrences(steps):
    expected = collect_texts_by_id(steps["substring_dedup"]) | {
        303: f"{text('second')}\n end"
    }
    del expected[304]
    assert collect_texts_by_id(steps["mixing"]) == expected
    assert steps["mixing"].filter("n_chars != length(text)").isEmpty()


def test_mixing_downsamples_dominant_source_to_its_weight(steps):
    before, after = (
        Counter(r.source for r in steps[n].collect()) for n in ("mixing", "packing")
    )
    assert after == pytest.approx(dict(before, hot=before.total() / 3), abs=8)


def test_packing_includes_exactly_the_mixed_documents(steps):
    first_segments = steps["result"].filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_segments) == Counter(
        list(collect_texts_by_id(steps["packing"]))
    )


def test_every_stage_accepts_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
