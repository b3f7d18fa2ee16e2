"""Compare estimates with exact results and evaluate models on outcomes after their cutoff."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from perkmill.insights import queries, reach, risk
from perkmill.insights.queries import LEDGER_CUTOFF, LEDGER_START
from perkmill.insights.recommendations import recommend_partners
from perkmill.insights.segments import segment_clients
from perkmill.marks.feed import read_events
from perkmill.sources.inputs import read_input
from perkmill.sources.lookups import Lookups
from perkmill.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from tests.cashback_world import stored
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    records,
    collect_tuples,
)

FROM_ACTIVE_LEDGER = "FROM cashback_ledger WHERE row_status IS DISTINCT FROM 'D'"


@pytest.fixture
def accruals(folder):
    return records(
        folder,
        f"SELECT *, tran_datetime::DATE AS day {FROM_ACTIVE_LEDGER} AND is_return = 0",
    )


@pytest.fixture
def purchases(accruals):
    return [row for row in accruals if row["cli_code"] and row["day"]]


@pytest.fixture
def partners(folder):
    return {
        row["code"]
        for row in records(folder, "FROM lookup_entries WHERE kind = 'partner_rate'")
    }


def area_under_curve(scored_df, label_col):
    pdf = scored_df.toPandas()
    assert pdf["score"].between(0, 1).all()
    n_pos = pdf[label_col].sum()
    n_neg = (~pdf[label_col]).sum()
    return (
        (pdf["score"].rank()[pdf[label_col]].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )


def test_active_clients(spark, folder, purchases):
    groups = defaultdict(list)
    for row in purchases:
        for key in product(
            [row["channel_type"] or "(none)", "(all)"], [f"{row['day']:%Y-%m}", "(all)"]
        ):
            groups[key].append(row["cli_code"])
    expected = [
        (*key, len(clients), len(set(clients))) for key, clients in groups.items()
    ]
    assert_rows_equal(queries.approx_active_clients(spark, folder), expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    generated_df = spark.range(400_000).selectExpr(
        "string(id) AS cli_code",
        "0S AS is_return",
        "timestamp_ntz'2025-06-01' + make_dt_interval(int(id % 2) * 40) AS tran_datetime",
    )
    ledger_df = conform_to_schema(generated_df, INPUT_SCHEMAS["cashback_ledger"])
    estimates = collect_tuples(
        reach.estimate_active_clients(ledger_df), "purchases", "clients"
    )
    estimates_with_duplicates = collect_tuples(
        reach.estimate_active_clients(ledger_df.union(ledger_df).repartition(5)),
        "purchases / 2",
        "clients",
    )
    assert estimates == estimates_with_duplicates
    assert all(
        estimate == pytest.approx(exact, rel=0.03) for exact, estimate in estimates
    )
    rolling_counts = [
        row[2:] for row in collect_tuples(reach.estimate_rolling_clients(ledger_df))
    ]
    assert len(rolling_counts) == 41
    assert rolling_counts[7] == (0, 0, pytest.approx(200_000, rel=0.03))
    assert rolling_counts[30] == (0, 0, 0)


def test_rolling_clients(spark, folder, purchases):
    clients_by_day = defaultdict(list)
    for row in purchases:
        clients_by_day[row["day"]].append(row["cli_code"])

    def count_active_clients(day, window_days):
        return len(
            {
                client
                for offset in range(window_days)
                for client in clients_by_day[day - timedelta(days=offset)]
            }
        )

    days = pd.date_range(min(clients_by_day), max(clients_by_day)).date
    expected = [
        (
            day,
            len(clients_by_day[day]),
            *(count_active_clients(day, window_days) for window_days in (1, 7, 30)),
        )
        for day in days
    ]
    assert_rows_equal(queries.approx_rolling_clients(spark, folder), expected)


def test_partner_overlap(spark, folder, accruals, partners):
    buyers = defaultdict(set)
    for row in accruals:
        if row["cli_code"] and row["channel_type"] in partners:
            buyers[row["channel_type"]].add(row["cli_code"])
    expected = [
        (a, b, len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        for a, b in combinations(sorted(buyers), 2)
    ]
    assert_rows_equal(queries.approx_partner_overlap(spark, folder), expected)


def test_amount_quantiles(spark, folder, accruals):
    amounts_by_product = defaultdict(list)
    for row in accruals:
        if (row["amount"] or 0) > 0:
            amounts_by_product[row["product_name"] or "(none)"].append(row["amount"])
    actual = collect_tuples(queries.approx_amount_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        name: len(amounts) for name, amounts in amounts_by_product.items()
    }
    for name, count, *estimates in actual:
        ranked = list(enumerate(sorted(amounts_by_product[name]), 1))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in {
                v
                for rank, v in ranked
                if abs(rank - quantile * count) <= 0.002 * count + 1
            }


def test_cost_forecast_matches_least_squares_fit(spark, folder):
    days = [LEDGER_START + timedelta(days=n) for n in range(122)]
    design_matrix = np.array(
        [[*np.eye(7)[day.weekday()], n, day.day] for n, day in enumerate(days)]
    )
    costs = defaultdict(lambda: np.zeros(92))
    training_filter = "tran_datetime::DATE BETWEEN '2025-06-01' AND '2025-08-31'"
    for row in records(
        folder,
        f"SELECT * {FROM_ACTIVE_LEDGER} AND {training_filter} AND channel_type IS NOT NULL",
    ):
        day_index = (row["tran_datetime"].date() - LEDGER_START).days
        costs[row["channel_type"]][day_index] += float(row["cashback_amount"] or 0)
    expected = {
        (channel, day): value
        for channel, series in costs.items()
        for day, value in zip(
            days[92:],
            design_matrix[92:] @ np.linalg.lstsq(design_matrix[:92], series)[0],
        )
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.cashback_cost_forecast(spark, folder))
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_post_cutoff_ledger_rows_do_not_leak_into_scores(spark):
    ledger_df = read_input(spark, data_dir(), "cashback_ledger")
    post_cutoff = f"(to_date(tran_datetime) >= date'{LEDGER_CUTOFF}') IS TRUE"
    for model, holdout_filter in (
        (risk.refund_risk, f"{post_cutoff} AND is_return = 1"),
        (risk.churn_risk, post_cutoff),
    ):
        full_scores_df, filtered_scores_df = (
            model(df, LEDGER_CUTOFF)
            for df in (ledger_df, ledger_df.where(f"NOT ({holdout_filter})"))
        )
        key_col = full_scores_df.columns[0]
        assert dict(collect_tuples(full_scores_df, key_col, "score")) == pytest.approx(
            dict(collect_tuples(filtered_scores_df, key_col, "score"))
        )


def test_post_cutoff_grades_do_not_leak_into_scores(spark):
    events_df = read_events(read_input(spark, data_dir(), "mark_pages"))
    cutoff = queries.GRADE_CUTOFF
    modified_df = events_df.withColumn(
        "new_score", F.expr(f"IF(action_day >= date'{cutoff}', '10', new_score)")
    )
    scores = [
        dict(
            collect_tuples(
                risk.predict_top_grade_probability(df, cutoff), "mark_uuid", "score"
            )
        )
        for df in (events_df, modified_df)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_refund_risk_falls_back_to_base_rate_without_training_refunds(spark):
    rows = [
        stored("a", 1, "2025-08-01"),
        stored("b", 1, "2025-08-02"),
        stored("c", 1, amount=None),
    ]
    assert collect_tuples(
        risk.refund_risk(create_df(spark, "cashback_ledger", rows), LEDGER_CUTOFF)
    ) == [("c", False, 0.25)]


@pytest.mark.parametrize(("amounts", "segments"), [([5, 5, 5], 1), ([5, 5, 900], 2)])
def test_clients_with_identical_features_share_segment(spark, amounts, segments):
    rows = [
        stored("r", 1, cli_code=str(n), amount=amount)
        for n, amount in enumerate(amounts)
    ]
    result_df = segment_clients(
        create_df(spark, "cashback_ledger", rows), queries.SEGMENT_DATE
    )
    assert (
        len(set(collect_tuples(result_df, "segment")))
        == len(set(collect_tuples(result_df, "spend", "segment")))
        == segments
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.refund_risk_scores,
        queries.client_churn_scores,
        queries.marks_top_grade_forecast,
    ],
)
def test_models_return_one_probability_per_key_on_dirty_data(
    spark, dirty_folder, query
):
    scored_pdf = query(spark, dirty_folder).toPandas()
    assert len(scored_pdf) > 100 and scored_pdf.iloc[:, 0].is_unique
    assert scored_pdf["score"].between(0, 1).all()


def test_recommendations_are_limited_to_available_candidates(spark):
    lookup_df = create_df(
        spark, "lookup_entries", [("partner_rate", code, "GOODS") for code in "ABCDE"]
    )
    interactions = [
        ("1", "A"),
        ("1", "A"),
        ("2", "A"),
        ("2", "B"),
        ("2", "C"),
        ("3", "a"),
        (None, "D"),
    ]
    rows = [
        stored("r", 1, "2025-08-31", cli_code=c, channel_type=p)
        for c, p in interactions
    ]
    ledger_df = create_df(
        spark, "cashback_ledger", [*rows, stored("r", 1, channel_type="E")]
    )
    result_df = recommend_partners(ledger_df, Lookups(lookup_df), LEDGER_CUTOFF)
    assert collect_tuples(result_df) == [("1", 1, "B"), ("1", 2, "C")]


def test_recommendations_scale_to_five_thousand_partners(spark):
    lookup_df = create_df(
        spark, "lookup_entries", [("partner_rate", f"P{n}", "X") for n in range(5000)]
    )
    interactions = [(f"pair {n // 2}", f"P{n}") for n in range(5000)] + [
        ("new", "P4998")
    ]
    rows = [
        stored("r", 1, "2025-08-31", cli_code=c, channel_type=p)
        for c, p in interactions
    ]
    ledger_df = create_df(spark, "cashback_ledger", rows)
    actual = collect_tuples(
        recommend_partners(ledger_df, Lookups(lookup_df), LEDGER_CUTOFF)
    )
    assert len(actual) == 3 * 2501 and ("new", 1, "P4999") in actual


@pytest.mark.parametrize("n_partners, most_tried", [(60, 25), (60, 55), (700, 600)])
def test_recommendations_match_cosine_similarity_over_full_history(
    spark, n_partners, most_tried
):
    rng = np.random.default_rng(0)
    codes = [f"P{n:03}" for n in range(n_partners)]
    counts = np.zeros((40, n_partners), int)
    for client, n_seen in enumerate(
        [most_tried, most_tried // 2, *rng.integers(1, 25, 38)]
    ):
        counts[client, rng.choice(n_partners, n_seen, replace=False)] = rng.integers(
            1, 4, n_seen
        )

    weights = np.log1p(counts)
    buyer_counts = np.count_nonzero(counts, axis=0)
    normalized = weights / np.where(buyer_counts, np.linalg.norm(weights, axis=0), 1)
    scores = (weights @ (normalized.T @ normalized).round(9)).round(9)
    expected = []
    for client, score in enumerate(scores):
        candidates = [
            n
            for n in np.lexsort((-buyer_counts, -score))
            if buyer_counts[n] and not counts[client, n]
        ]
        expected += [
            (str(client), rank, codes[n]) for rank, n in enumerate(candidates[:3], 1)
        ]

    lookup_df = create_df(
        spark, "lookup_entries", [("partner_rate", code, "X") for code in codes]
    )
    rows = [
        stored("r", 1, "2025-08-31", cli_code=str(client), channel_type=codes[n])
        for (client, n), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    ledger_df = create_df(spark, "cashback_ledger", rows)
    assert_rows_equal(
        recommend_partners(ledger_df, Lookups(lookup_df), LEDGER_CUTOFF), expected
    )


class TestAccuracy:
    @pytest.fixture
    def folder(self):
        """Use the largest dataset, the only one with enough outcomes to evaluate a model."""
        return data_dir("sf0.1")

    def test_refund_risk_meets_auc_threshold_and_is_calibrated(self, spark, folder):
        scored_df = queries.refund_risk_scores(spark, folder)
        assert area_under_curve(scored_df, "refunded") >= 0.72
        [(predicted, observed)] = collect_tuples(
            scored_df, "avg(score)", "avg(int(refunded))"
        )
        assert predicted == pytest.approx(observed, rel=0.25)

    def test_churn_risk_meets_auc_threshold(self, spark, folder):
        assert (
            area_under_curve(queries.client_churn_scores(spark, folder), "lapsed")
            >= 0.78
        )

    def test_top_grade_forecast_meets_auc_threshold(self, spark, folder):
        assert (
            area_under_curve(
                queries.marks_top_grade_forecast(spark, folder), "rewarded"
            )
            >= 0.75
        )

    def test_segments_explain_most_of_the_variance(self, spark, folder):
        clients_pdf = queries.client_segments(spark, folder).toPandas()
        features = np.log(clients_pdf[["purchases", "spend"]].astype(float)).assign(
            idle=clients_pdf["idle_days"]
        )
        standardized = (features - features.mean()) / features.std(ddof=0)
        residuals = standardized - standardized.groupby(
            clients_pdf["segment"]
        ).transform("mean")
        assert set(clients_pdf["segment"]) == set(range(5))
        assert (residuals**2).sum().sum() <= 0.22 * (standardized**2).sum().sum()

    def test_recommendations_outperform_popularity_baseline(
        self, spark, folder, purchases, partners
    ):
        train = defaultdict(set)
        holdout = defaultdict(set)
        for row in purchases:
            if row["channel_type"] in partners:
                (train if row["day"] < LEDGER_CUTOFF else holdout)[row["cli_code"]].add(
                    row["channel_type"]
                )
        popular_partners = [
            name
            for name, _ in Counter(
                p for seen in train.values() for p in seen
            ).most_common()
        ]
        recommended = defaultdict(list)
        for client, _, partner in collect_tuples(
            queries.partner_recommendations(spark, folder)
        ):
            recommended[client].append(partner)

        hits = baseline_hits = 0
        for client, seen in train.items():
            candidates = [
                partner for partner in popular_partners if partner not in seen
            ]
            assert (
                len(set(recommended[client]) & set(candidates))
                == len(recommended[client])
                == len(candidates[:3])
            )
            hits += bool(holdout[client] & set(recommended[client]))
            baseline_hits += bool(holdout[client] & set(candidates[:3]))
        assert hits >= 1.15 * baseline_hits
