"""Validate approximations, predictions and extractions against exact results and ground truth."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from perkmill.learning import classifiers
from perkmill.learning.decision_list import DecisionList
from perkmill.plans import crawl_reports
from perkmill.queries import crawl, deals, labelling, pages, shared
from perkmill.queries.definitions import load_sql_definition
from perkmill.settings import DEFAULT_VOCABULARY, PROMO
from perkmill.sources.dataset import Dataset
from tests.records import deal
from tests.support import data_folder, connect_duckdb, make_input_df, values


def query_exact_results(name: str, select_sql: str, scale: str) -> list[tuple]:
    """Run ``select_sql`` in DuckDB with the named SQL definition available as the ``defined`` CTE."""
    sql = f"WITH defined AS ({load_sql_definition(name)}) {select_sql}"
    return connect_duckdb(data_folder(scale)).sql(sql).fetchall()


def test_approx_distinct_urls_are_within_five_percent(spark):
    exact_counts = query_exact_results(
        "timed_hits",
        """SELECT coalesce(scope, 'all'), coalesce(period, 'all'), count(*), count(DISTINCT url)
        FROM (SELECT url, coalesce(city_key, 'cityless') AS scope,
            strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m') AS period FROM defined)
        WHERE url <> '' GROUP BY CUBE (scope, period)""",
        "sf0.1",
    )
    assert values(crawl.approx_distinct_urls(spark, data_folder("sf0.1"))) == [
        (*row, pytest.approx(n_urls, rel=0.05, abs=2))
        for *row, n_urls in sorted(exact_counts)
    ]


def test_appended_sketches_merge_with_stored_sketches(spark, warehouse):
    sketches_df = crawl_reports.url_sketches(
        shared.load_search_hits(Dataset(spark, data_folder("sf0.001")))
    )
    totals = []
    for _ in range(2):
        warehouse.url_sketches.append(sketches_df)
        estimates_df = crawl_reports.estimate_distinct_urls(
            warehouse.url_sketches.read()
        )
        totals.append(estimates_df.filter("scope = 'all' and period = 'all'").first())
    assert totals[1].n_hits == 2 * totals[0].n_hits
    assert totals[1].approx_urls == totals[0].approx_urls


def test_approx_quantiles_are_within_one_percentile(spark):
    scores = dict(
        query_exact_results(
            "keyed_deals",
            """SELECT city, list_sort(list(final_score))
            FROM (SELECT DISTINCT id, city, final_score FROM defined WHERE final_score NOTNULL)
            GROUP BY city""",
            "sf0.1",
        )
    )
    quantiles = values(deals.approx_score_quantiles(spark, data_folder("sf0.1")))
    assert len(quantiles) == 6 * len(scores)
    for city, percentile, n_deals, score in quantiles:
        assert n_deals == len(scores[city]) and score in scores[city]
        assert 100 * bisect_left(scores[city], score) <= (percentile + 1) * n_deals
        assert 100 * bisect_right(scores[city], score) >= (percentile - 1) * n_deals


@pytest.mark.parametrize(
    ("query", "scale", "floor"),
    [
        (labelling.learn_cuisine, "sf0.01", 0.75),
        (labelling.learn_cuisine, "sf0.1", 0.8),
        (labelling.learn_promo_type, "sf0.01", 0.93),
    ],
)
def test_held_out_accuracy(spark, query, scale, floor):
    rows = query(spark, data_folder(scale)).collect()
    assert len({row[0] for row in rows}) == len(rows)
    assert {row.predicted_label for row in rows} <= set(DEFAULT_VOCABULARY.names())
    is_correct = [
        row.known_label == row.predicted_label for row in rows if row.subset == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= floor


def test_held_out_micro_f1_of_formats(spark):
    test_df = labelling.learn_formats(spark, data_folder("sf0.1")).filter(
        "subset = 'test'"
    )
    pairs = values(test_df, "known_labels", "predicted_labels")
    true_positives = sum(len(set(known) & set(predicted)) for known, predicted in pairs)
    assert (
        2 * true_positives / sum(len(known + predicted) for known, predicted in pairs)
        >= 0.78
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, warehouse):
    rows = [deal(n, rule_text="送蛋糕", promo_type="免費贈送") for n in (1, 2, 3)]
    rows += [
        deal(n, rule_text="打五折", promo_type="帳單折扣") for n in range(0, 200, 5)
    ]
    model_table = warehouse.models[PROMO]
    predictions_df = classifiers.train_and_predict_promo_type(
        make_input_df(spark, "deals", [*rows, deal(4)]), DEFAULT_VOCABULARY, model_table
    )
    assert values(predictions_df, "predicted_label") == ["免費贈送"] * 44
    assert "五折" not in values(model_table.read(), "cue")


def test_model_fit_on_empty_data_predicts_first_label(spark):
    empty_df = spark.createDataFrame([], "text string, labels array<string>")
    model = DecisionList.fit(empty_df, ["b", "a"])
    input_df = spark.sql("select 1 id, 'text' text")
    assert values(model.predict_one(input_df, "label")) == [(1, "b")]
    assert values(model.predict_many(input_df, "labels")) == [(1, [])]


def test_offer_extraction_recall_against_known_deals(spark):
    extracted = set(
        values(pages.extract_offer_rules(spark, data_folder("sf0.01")), "url", "brand")
    )
    ground_truth = query_exact_results(
        "page_texts",
        """SELECT DISTINCT url, brand FROM deals JOIN defined ON url = source_url
        WHERE brand IN (SELECT brand FROM restaurants) AND contains(text, rule_text)
            AND rule_text <> '' AND brand <> ''""",
        "sf0.01",
    )
    assert len(extracted & set(ground_truth)) >= 0.9 * len(ground_truth) > 500
