import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import toxicity
from starcast.llm.common.ngrams import ngram_counts
from starcast.llm.common.rows import sample_per_class
from starcast.llm.common.texts import Texts
from starcast.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from starcast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import corpus

# The toxic words and the languages are synthetic.
TOXIC_WORDS = ["grobnik", "zulfax", "wompus"]
SYLLABLES = {
    "da": "en er de og ska hav øj mig",
    "nb": "en er de og ska hav øy meg",
    "sv": "en er de och ska hav ö jag",
    "es": "la os que ción ar do ñe",
    "pt-BR": "la os que ção ar do nh",
    "zz": "山 川 日 月 の",
}
LABEL_SCHEMA = "doc_id long, toxic int"


def make_comment(seed: int, is_toxic: bool, word_count: int = 60) -> str:
    words = corpus.generate_text("ba de ki lo mu na pe ri", word_count, seed).split()
    rng = random.Random(seed)
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(word_count), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [(n, make_comment(n, n % 5 == 0)) for n in range(600)]
    docs = corpus.documents(
        spark, rows + rows[:9] + list(enumerate(corpus.EDGE_CASE_TEXTS, 600))
    )
    label_rows = [(n, int(n % 5 == 0 and n < 600)) for n in range(700)]
    labels = make_df(
        spark, [*label_rows, (0, 0), (1, None), (2, 7), (None, 1)], LABEL_SCHEMA
    )
    training_dfs = map(corpus.with_clashing_columns, (docs, labels))
    return train_toxicity_model(*training_dfs, ToxicitySettings(rows_per_class=300))


def test_drops_unseen_toxic_texts_and_keeps_clean_texts(spark, toxicity_model):
    rows = [(n, make_comment(n, n % 2 == 0).upper()) for n in range(1000, 1300)]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    clean_df = drop_toxic(docs, toxicity_model)
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1::2])
    corpus.assert_extra_columns_preserved(clean_df)


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, toxicity_model):
    long_text = make_comment(0, False, 200_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_text,
        " ".join([long_text, *TOXIC_WORDS * 1000]),
    ]
    scored_df = score_toxicity(
        corpus.documents(spark, enumerate(texts)), toxicity_model
    )
    *clean_scores, toxic_score = (
        row.toxicity for row in scored_df.orderBy("doc_id").collect()
    )
    assert (
        len(clean_scores) == len(texts) - 1
        and 0 <= min(clean_scores) <= max(clean_scores) < 0.7 <= toxic_score <= 1
    )


@pytest.mark.parametrize("every", [4, 25])
def test_weights_averaged_over_shards_separate_the_classes(spark, monkeypatch, every):
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 250)
    docs = corpus.documents(
        spark, [(n, make_comment(n, n % every == 0)) for n in range(1500)]
    )
    labels = make_df(
        spark, [(n, int(n % every == 0)) for n in range(1000)], LABEL_SCHEMA
    )
    clean_df = drop_toxic(
        docs.filter("doc_id >= 1000"), train_toxicity_model(docs, labels)
    )
    assert_same_rows(
        clean_df.select("doc_id"), [(n,) for n in range(1000, 1500) if n % every]
    )


def test_toxicity_model_save_load_round_trip(spark, toxicity_model, tmp_path):
    toxicity_model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    docs = corpus.documents(
        spark, [(1, make_comment(1, True)), (None, make_comment(2, False))]
    )
    assert_same_rows(
        score_toxicity(docs, loaded_model), score_toxicity(docs, toxicity_model)
    )
    assert score_toxicity(docs.limit(0), loaded_model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = corpus.documents(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        score_toxicity(docs, model).select("toxicity"), [(score,), (score,)]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (1, corpus.generate_text(syllables, 5 + n % 60, n), language)
        for language, syllables in SYLLABLES.items()
        for n in range(150)
    ]
    invalid_rows = [(2, None, "xx"), (3, "123", "xx"), (None, "no language", None)]
    docs = corpus.documents(spark, rows + rows[:1] * 500 + invalid_rows, "lang string")
    return train_language_model(
        corpus.with_clashing_columns(docs), texts_per_language=100
    )


def test_distinguishes_similar_languages_within_a_family(spark, language_model):
    assert language_model.families == [["da", "nb", "sv"], ["es", "pt-BR"], ["zz"]]
    rows = [
        (
            n,
            corpus.generate_text(syllables, 150_000 if n == 0 else 25, ("unseen", n)),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for n in range(100)
    ]
    predictions_df = identify_languages(
        corpus.documents(spark, rows, "lang string"), language_model
    )
    assert (
        predictions_df.filter(
            "lang_pred = lang AND lang_score BETWEEN 0.4 AND 1"
        ).count()
        >= 594
    )


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, enumerate(corpus.EDGE_CASE_TEXTS))
    )
    predictions_df = identify_languages(docs, language_model)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.lang_score <= 1 if has_letter else row.lang_score == 0
    corpus.assert_extra_columns_preserved(predictions_df)


def test_language_model_save_load_round_trip(spark, language_model, tmp_path):
    language_model.save(spark, str(tmp_path / "model.npz"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array(
        [
            corpus.generate_text(syllables, 20, "saved")
            for syllables in SYLLABLES.values()
        ]
    )
    assert loaded_model.predict(texts) == language_model.predict(texts)


def test_rejects_language_model_too_large_to_broadcast(spark):
    dialect_docs = corpus.documents(
        spark, [(n, "a", f"en-{n}") for n in range(50)], "lang string"
    )
    with pytest.raises(ValueError, match="machines"):
        train_language_model(dialect_docs)


@pytest.mark.parametrize(
    ("rows", "choice"), [([], ("und", 0.0)), ([(1, "a", "en")], ("en", 1.0))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, choice):
    model = train_language_model(corpus.documents(spark, rows, "lang string"))
    assert (
        identify_languages(corpus.documents(spark, [(1, "text")]), model).first()[2:]
        == choice
    )
    assert identify_languages(corpus.documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("id % 20000 AS item", "id % 20000 < 7 AS label")
    sample_df = sample_per_class(df, "label", "item", 50)
    assert dict(sample_df.groupBy("label").count().collect()) == {False: 50, True: 7}
    assert_same_rows(
        sample_per_class(df.repartition(5), "label", "item", 50), sample_df
    )


def test_counts_each_ngram_once_across_chunk_boundaries():
    [(_, texts)] = Texts.slices(pa.array(["Ab, c" * 500_000]))
    _, _, counts = ngram_counts(texts, range(1, 4), 22)
    normalized_length = len(" ab c ") + 4 * 499_999
    assert counts.sum() == 3 * normalized_length - 3 and np.sort(counts)[-1] == 500_002
