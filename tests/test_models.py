"""Test the predictive models for label correctness, holdout data leakage and accuracy against baselines."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, timestamp_add

from shoptrail.ml.late_shipments import score_late_shipments
from shoptrail.ml.log_templates import assign_templates
from shoptrail.ml.propensity import score_visits
from shoptrail.ml.recommendations import recommend
from shoptrail.operators.lookup import create_dataframe
from shoptrail.queries import inputs, models
from shoptrail.queries.shared_sql import CLICKS_CTE, CREATIONS_CTE, ENTRIES_CTE
from tests.helpers import (
    reference_roc_auc,
    collect_dicts,
    run_sql,
    to_sorted_tuples,
    parse_utc,
)


def test_late_shipment_scores_beat_the_category_baseline(spark, any_dir):
    sql = f"""
        WITH {CREATIONS_CTE}
        SELECT order_id, shipped_at >= approved_at + INTERVAL 72 HOURS AS late,
            coalesce(order_items[1].category, 'unknown') AS category
        FROM creations WHERE late IS NOT NULL
    """
    scores_pdf = (
        models.late_shipment_model(spark, any_dir)
        .toPandas()
        .merge(run_sql(any_dir, sql).to_pandas(), how="outer")
    )
    assert (
        scores_pdf.order_id.is_unique
        and (scores_pdf.is_late == scores_pdf.late).all()
        and scores_pdf.score.between(0, 1).all()
    )
    assert abs(scores_pdf.is_train.sum() - 0.6 * len(scores_pdf)) <= 2.5 * math.sqrt(
        len(scores_pdf)
    )
    train_pdf = scores_pdf[scores_pdf.is_train]
    holdout_pdf = scores_pdf[~scores_pdf.is_train]
    if len(holdout_pdf) >= 500:
        baseline = holdout_pdf.category.map(
            train_pdf.groupby("category").late.mean()
        ).fillna(train_pdf.late.mean())
        assert reference_roc_auc(
            holdout_pdf.late, holdout_pdf.score
        ) > reference_roc_auc(holdout_pdf.late, baseline)


def test_holdout_labels_do_not_leak_into_late_shipment_scores(spark, awkward_dir):
    events_df = inputs.events(spark, awkward_dir)
    original_rows = collect_dicts(score_late_shipments(events_df))
    is_holdout = col("order_id").isin(
        [row["order_id"] for row in original_rows if not row["is_train"]]
    )
    delayed_df = events_df.withColumn(
        "shipped_date",
        timestamp_add("DAY", is_holdout.cast("int") * 99, "shipped_date"),
    )
    delayed_scores = dict(
        to_sorted_tuples(score_late_shipments(delayed_df).select("order_id", "score"))
    )
    assert delayed_scores == pytest.approx(
        {row["order_id"]: row["score"] for row in original_rows}
    )


def test_purchase_propensity_beats_the_product_baseline(spark, any_dir):
    sql = f"""
        WITH {CLICKS_CTE}
        SELECT line_id, product_id, happened_at > max(happened_at) OVER () - INTERVAL 168 HOURS AS held_out,
            EXISTS (FROM purchases p WHERE (p.client_id, p.product_id) = (v.client_id, v.product_id)
                AND date_diff('second', v.happened_at, p.happened_at) BETWEEN 1 AND 3600) AS converts
        FROM visits v ORDER BY line_id
    """
    visits_pdf = run_sql(any_dir, sql).to_pandas()
    train_pdf = visits_pdf[~visits_pdf.held_out]
    holdout_pdf = visits_pdf[visits_pdf.held_out]
    scores_pdf = (
        models.purchase_propensity_model(spark, any_dir).orderBy("line_id").toPandas()
    )
    assert list(scores_pdf.line_id) == list(holdout_pdf.line_id) and list(
        scores_pdf.is_converted
    ) == list(holdout_pdf.converts)
    assert scores_pdf.score.between(0, 1).all()
    if len(scores_pdf) >= 1000:
        baseline = holdout_pdf.product_id.map(
            train_pdf.groupby("product_id").converts.mean()
        ).fillna(train_pdf.converts.mean())
        assert reference_roc_auc(
            scores_pdf.is_converted, scores_pdf.score
        ) > reference_roc_auc(holdout_pdf.converts, baseline)


def test_visit_scores_use_only_earlier_clicks(spark, awkward_dir):
    clicks_df = inputs.read_clicks(spark, awkward_dir)
    cutoff = parse_utc("2024-03-12 00:00")
    is_later_purchase = (col("kind") == "purchase") & (col("happened_at") >= cutoff)
    past_visits_df = clicks_df.where(
        (col("kind") == "visit") & (col("happened_at") <= cutoff)
    ).select("line_id")

    def collect_scores(df):
        return dict(
            to_sorted_tuples(
                score_visits(df, holdout_seconds=40_000)
                .join(past_visits_df, "line_id")
                .drop("is_converted")
            )
        )

    full_data_scores = collect_scores(clicks_df)
    assert len(set(full_data_scores.values())) > 10
    assert collect_scores(clicks_df.where(~is_later_purchase)) == pytest.approx(
        full_data_scores
    )


def test_recommendations_prefer_similar_products_and_fall_back_to_popular(spark):
    baskets = {
        **{f"cook{i}": ["pan", "pot", "whisk"] for i in range(3)},
        **{f"hiker{i}": ["boots", "tent", "map"] for i in range(5)},
        "new cook": ["pan", "pot"],
        "stranger": ["tuba"],
    }
    rows = [
        ("visit", client, product, parse_utc("2024-03-01"))
        for client, basket in baskets.items()
        for product in basket
    ]
    clicks_df = create_dataframe(
        spark,
        rows,
        "kind string, client_id string, product_id string, happened_at timestamp",
    )
    recommendations = collect_dicts(recommend(clicks_df, k=2).orderBy("place"))

    def get_recommendations(client):
        return [
            (row["product_id"], row["basis"])
            for row in recommendations
            if row["client_id"] == client
        ]

    assert get_recommendations("new cook") == [
        ("whisk", "similar"),
        ("boots", "popular"),
    ]
    assert get_recommendations("stranger") == [("boots", "popular"), ("map", "popular")]
    assert Counter(row["client_id"] for row in recommendations) == dict.fromkeys(
        baskets, 2
    )
    assert not any(
        row["product_id"] in baskets[row["client_id"]] for row in recommendations
    )


def test_client_who_viewed_all_popular_products_still_gets_k_recommendations(spark):
    popular = [f"top{i}" for i in range(25)]
    rare = [f"rare{i}" for i in range(10)]
    baskets = {
        **dict.fromkeys("abc", popular),
        "collector": [popular[0], *rare],
        "all but two": popular + rare[2:],
    }
    rows = [
        ("visit", client, product)
        for client, basket in baskets.items()
        for product in basket
    ]
    clicks_df = create_dataframe(
        spark, rows, "kind string, client_id string, product_id string"
    )
    recommendations = collect_dicts(recommend(clicks_df))
    assert Counter(row["client_id"] for row in recommendations) == dict.fromkeys(
        baskets, 5
    ) | {"all but two": 2}
    assert not any(
        row["product_id"] in baskets[row["client_id"]] for row in recommendations
    )


def test_recommendation_hit_rate_beats_the_popularity_baseline(spark, data_root):
    hit_rates = dict(
        to_sorted_tuples(
            models.recommendation_hit_rate(spark, data_root / "sf0.1").select(
                "method", "hit_rate"
            )
        )
    )
    assert hit_rates["collaborative"] > 1.2 * hit_rates["popularity"]


def test_known_templates_are_recovered_without_masking_rules(spark):
    rng = random.Random(8)
    template_counts = {
        "GET <*> answered 200 in <*> ms": 300,
        "POST <*> answered 201 in <*> ms": 60,
        "user <*> signed in from <*> today": 80,
        "cache <*> was flushed": 40,
        "queue is now empty": 30,
        "closed <*>": 40,
        "opened <*>": 40,
        "": 3,
    }
    expected_templates = [
        template for template, count in template_counts.items() for _ in range(count)
    ]

    def render_template(template):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=3)) if token == "<*>" else token
            for token in template.split()
        )

    messages = [render_template(template) for template in expected_templates]
    expected_templates, messages = (
        expected_templates + [expected_templates[0]] * 400,
        messages + [messages[0]] * 400,
    )
    rows = [
        (line_id, "a.B", "INFO", message) for line_id, message in enumerate(messages)
    ]
    entries_df = create_dataframe(
        spark, rows, "line_id bigint, logger string, log_level string, message string"
    )
    assert [
        row["template"]
        for row in collect_dicts(assign_templates(entries_df).orderBy("line_id"))
    ] == expected_templates


def test_every_log_line_is_rebuilt_from_its_template_and_parameters(spark, any_dir):
    messages = dict(
        to_sorted_tuples(
            run_sql(any_dir, f"WITH {ENTRIES_CTE} SELECT line_id, message FROM entries")
        )
    )
    rows = collect_dicts(models.log_template_discovery(spark, any_dir))
    assert sorted(row["line_id"] for row in rows) == sorted(messages)
    for row in rows:
        parameters = iter(row["parameters"])
        rebuilt_tokens = [
            next(parameters) if token == "<*>" else token
            for token in row["template"].split(" ")
            if token
        ]
        assert rebuilt_tokens == [
            token for token in messages[row["line_id"]].split(" ") if token
        ]
    assert len({row["template_id"] for row in rows}) < 60
