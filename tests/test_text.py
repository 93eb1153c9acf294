import random

import numpy as np
import pytest

from starcast.models.text import TopicSettings, tip_sentiment, compute_topic_mixtures
from starcast.plans.activity import queries
from starcast.plans.catalog import build_equivalent_sql
from starcast.sources.schemas import REVIEWS, TIPS
from tests.builders import make_df, settings, measure_shuffle_bytes, tip
from tests.compare import assert_same_rows


def review(index: int, business_id: str, text: str | None, stars: float = 3.0) -> dict:
    ids = {
        "review_id": f"r{index}",
        "user_id": f"u{index % 7}",
        "business_id": business_id,
    }
    return {**ids, "stars": stars, "text": text}


def test_tip_sentiment_correlates_with_review_stars(spark, data_dir, database):
    rows = queries.tip_sentiment_features(spark, data_dir).collect()
    expected = database.execute(build_equivalent_sql("tip_statistics")).fetchall()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in expected])
    assert all(1 <= row.tip_sentiment <= 5 for row in rows)
    high_volume_scores = [
        row[2:] for row in rows if row.tip_count >= 10 and row.review_stars is not None
    ]
    assert np.corrcoef(np.array(high_volume_scores).T)[0, 1] > 0.5


def test_sentiment_uses_full_text_and_ignores_case_and_duplicates(spark):
    training_examples = [
        ("good", 5.0),
        ("not good", 1.0),
        ("not bad", 4.0),
        ("bad", 2.0),
    ] * 10
    reviews = [review(i, "b", *example) for i, example in enumerate(training_examples)]
    reviews += reviews[:1] * 50 + [
        review(98, "b", None),
        review(99, "b", "good", float("nan")),
    ]
    texts = {"b": "good", "loud": "  GOOD ", "negated": "not good", "empty": ""}
    texts |= {
        "late praise": "so " * 20_000 + "good",
        "late blame": "so " * 20_000 + "bad",
    }
    tips = [tip(business_id, text=text) for business_id, text in texts.items()]
    rows = tip_sentiment(
        make_df(spark, reviews, REVIEWS), make_df(spark, tips, TIPS)
    ).collect()
    scores = {row.business_id: row.tip_sentiment for row in rows}
    assert scores["b"] == scores["loud"] > scores["empty"] > scores["negated"]
    assert scores["late praise"] > scores["late blame"]
    assert {row.business_id: row.review_stars for row in rows} == dict.fromkeys(
        texts
    ) | {"b": 3.0}


def test_sentiment_defaults_to_neutral_without_reviews(spark):
    result_df = tip_sentiment(
        make_df(spark, [], REVIEWS), make_df(spark, [tip("b")], TIPS)
    )
    assert_same_rows(result_df, [("b", 1, None, 3.75)])


def test_recovers_synthetic_topics(spark):
    topic_words = {
        "diner": "soup bread salad cake tea",
        "garage": "tyre brake oil engine clutch",
    }
    rng = random.Random(6)
    reviews = [
        review(
            i,
            business_id,
            " ".join(rng.choices(topic_words[business_id].split(), k=12)),
        )
        for i, business_id in enumerate(list(topic_words) * 100)
    ]
    tips = [tip("mute", None, text="unheard")]
    topic_settings = TopicSettings(topics=2, max_text_share=0.9, listed_words=5)
    result_df = compute_topic_mixtures(
        make_df(spark, reviews, REVIEWS), make_df(spark, tips, TIPS), topic_settings
    )
    rows_by_business = {
        row.entity_id: row for row in result_df.collect() if row.kind == "business"
    }
    for business_id, words in topic_words.items():
        assert set(rows_by_business[business_id].main_topic_words) == set(words.split())
        assert max(rows_by_business[business_id].topic_mixture) > 0.9
    assert rows_by_business["mute"][2:] == (1, [0.5, 0.5], None, None)


def test_topics_include_rare_words_and_are_independent_of_cluster_config(
    spark, monkeypatch
):
    """The last two documents share only a word that is rarer than 25,000 others."""
    texts = [
        " ".join(f"w{word_id}" for word_id in range(i % 50, 25_000, 50))
        for i in range(150)
    ]
    reviews = [
        review(i, f"b{i}", text) for i, text in enumerate([*texts, "seldom", "seldom"])
    ]
    input_dfs = make_df(spark, reviews, REVIEWS), make_df(spark, [], TIPS)
    results = []
    for parallelism, threshold in ((2, "1g"), (64, "-1")):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            topic_settings = TopicSettings(
                topics=3, iterations=3, texts_per_partition=60
            )
            results.append(compute_topic_mixtures(*input_dfs, topic_settings).collect())
    assert_same_rows(*results)
    assert all(row.main_topic is not None for row in results[0])


def test_documents_without_shared_words_get_uniform_mixtures(spark):
    reviews_df = make_df(spark, [], REVIEWS)
    tips_df = make_df(spark, [tip("b", text="alone")], TIPS)
    result_df = compute_topic_mixtures(reviews_df, tips_df, TopicSettings(topics=2))
    assert_same_rows(result_df, [("business", "b", 1, [0.5, 0.5], None, None)])


def test_every_user_and_business_with_text_gets_topic_mixture(
    spark, data_dir, database
):
    rows = queries.review_topic_features(spark, data_dir).collect()
    expected = database.execute("""WITH texts AS (
               SELECT DISTINCT review_id, user_id, business_id FROM reviews WHERE text IS NOT NULL
               UNION ALL
               SELECT NULL, user_id, business_id FROM tips WHERE text || likes IS NOT NULL)
           SELECT 'user', user_id, count(*) FROM texts WHERE user_id IS NOT NULL GROUP BY 2
           UNION ALL
           SELECT 'business', business_id, count(*) FROM texts GROUP BY 2""")
    assert_same_rows([row[:3] for row in rows], expected.fetchall())
    assert np.sum([row.topic_mixture for row in rows], axis=1) == pytest.approx(1)


def test_additional_iterations_do_not_shuffle_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    reviews = [review(i, "b", " ".join(rng.choices(words, k=6))) for i in range(5000)]
    input_dfs = make_df(spark, reviews, REVIEWS), make_df(spark, [], TIPS)

    def get_shuffle_bytes(iterations: int) -> int:
        topic_settings = TopicSettings(iterations=iterations)
        return measure_shuffle_bytes(
            spark, lambda: compute_topic_mixtures(*input_dfs, topic_settings).collect()
        )

    assert 0 < (get_shuffle_bytes(4) - get_shuffle_bytes(1)) / 3 < 4 * len(reviews)
