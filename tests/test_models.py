"""Validate models and estimates against brute-force implementations, exact counts and held-out outcomes."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from campaignmart.models import response
from campaignmart.models.clusters import CLUSTER_FEATURES, donor_clusters
from campaignmart.models.forecast import donor_file_forecast
from campaignmart.models.next_year import (
    donor_renewal_model,
    donor_value_model,
    predict_value,
)
from campaignmart.operators.gifts import latest_gifts, positive_gifts
from campaignmart.reports import linked_donors, sketches
from campaignmart.sources.raw import RawTables
from campaignmart.sql import with_shared_ctes
from tests.support import create_df, gift, rows, run_sql, write_tables


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(query: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(with_shared_ctes(query), data_dir))


def test_approx_donor_counts_are_within_tolerance(spark, folder):
    exact_counts = select(
        """SELECT client, period, count(*), count(DISTINCT donor_id) FROM (
               SELECT *, unnest([strftime(gift_date, '%Y-%m'), strftime(gift_date, '%Y'), 'all']) AS period FROM usable
           ) GROUP BY ALL""",
        folder,
    )
    expected = [
        (*group, pytest.approx(donor_count, rel=0.05, abs=2))
        for *group, donor_count in exact_counts
    ]
    assert rows(sketches.approx_donor_counts(spark, folder)) == expected


def test_sketches_merge_across_batches(spark):
    gifts_df = spark.range(60_000).selectExpr(
        "id", "'a' client", "string(id % 40000) donor_id", "DATE '2024-01-05' day"
    )
    gifts_df = gifts_df.withColumnRenamed("day", "gift_date")
    first_df, second_df = (
        sketches.build_monthly_donor_sketches(gifts_df.where(predicate))
        for predicate in ("id < 30000", "id >= 30000")
    )
    estimates = rows(
        sketches.estimate_donors_per_period(first_df.union(second_df)),
        "gifts",
        "donors",
    )
    assert estimates == [(60_000, pytest.approx(40_000, rel=0.03))] * 3


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = select(
        "SELECT client, year(gift_date), list(gift_amount) FROM positive GROUP BY ALL",
        folder,
    )
    amounts = {(client, year): values for client, year, values in groups}
    estimates = rows(sketches.approx_gift_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*group, pct) for group in amounts for pct in sketches.PERCENTILES
    ]
    for client, year, pct, gift_count, amount in estimates:
        values = amounts[client, year]
        assert gift_count == len(values) and amount in values
        assert (
            sum(value < amount for value in values)
            <= (pct / 100 + 0.005) * gift_count + 1
        )
        assert (
            sum(value <= amount for value in values)
            >= (pct / 100 - 0.005) * gift_count - 1
        )


def test_finds_all_frequent_values(spark, folder):
    counts = select(
        """SELECT client, name, cell, count(*), any_value(n)
           FROM (SELECT *, count(*) OVER (PARTITION BY client) AS n FROM gift_bronze)
           UNPIVOT (cell FOR name IN (donor_id, source_code)) GROUP BY ALL""",
        folder,
    )
    reported = {
        row[:3]: row[3:] for row in rows(sketches.approx_frequent_values(spark, folder))
    }
    assert {row[:3] for row in counts if row[3] >= 0.01 * row[4]} <= reported.keys()
    allowed = {
        tuple(key): (count, total_rows)
        for *key, count, total_rows in counts
        if count >= 0.005 * total_rows
    }
    for key, actual in reported.items():
        count, total_rows = allowed[key]
        assert actual == (pytest.approx(count, abs=0.005 * total_rows), total_rows)


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END AS code"
    df = spark.range(200_000, numPartitions=8).selectExpr("'a' AS client", code_expr)
    actual = rows(
        sketches.find_frequent_values(df, ["code"]), "raw_value", "row_estimate"
    )
    assert actual == [("frequent", pytest.approx(2000, abs=500))]


def test_connected_components_converge_quickly_on_long_chains(spark, monkeypatch):
    shuffled = [f"{i:04}" for i in random.Random(1).sample(range(400), 400)]
    ordered = [f"x{i:04}" for i in range(300)]
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ordered, ordered[1:]),
        *(("z", f"y{i}") for i in range(200)),
    ]
    edges_df = create_df(
        spark,
        "client string, donor_id string, group_id string",
        [("a", max(edge), min(edge)) for edge in edges],
    )
    iterations = []
    original_large_star = linked_donors._large_star
    monkeypatch.setattr(
        linked_donors,
        "_large_star",
        lambda df: iterations.append(1) or original_large_star(df),
    )
    groups = Counter(
        rows(
            linked_donors.find_connected_components(edges_df), "group_id", "group_size"
        )
    )
    assert groups == {("0000", 400): 400, ("x0000", 300): 300, ("y0", 201): 201}
    assert len(iterations) <= 12


def test_forecast_matches_reference_markov_chain(spark, folder):
    histories_by_client = defaultdict(list)
    for client, _, years in select(
        "SELECT client, donor_id, list(year(gift_date)) FROM positive GROUP BY ALL",
        folder,
    ):
        histories_by_client[client].append(set(years))
    expected = []
    for client, histories in histories_by_client.items():
        latest_year, transitions, state = (
            max(map(max, histories)),
            np.zeros((4, 4)),
            np.zeros(4),
        )
        for years in histories:
            idle = [
                min(year - max(y for y in years if y <= year), 3)
                for year in range(min(years), latest_year + 1)
            ]
            np.add.at(transitions, (idle[:-1], idle[1:]), 1)
            state[idle[-1]] += 1
        transitions += np.diag(transitions.sum(axis=1) == 0)
        for horizon in range(1, 11):
            state = state @ (transitions / transitions.sum(axis=1, keepdims=True))
            expected += [
                (client, latest_year + horizon, idle, pytest.approx(state[idle]))
                for idle in range(4)
            ]
    assert rows(donor_file_forecast(spark, folder)) == expected


def test_states_without_observed_transitions_are_absorbing(spark, tmp_path):
    forecast_df = donor_file_forecast(
        spark,
        write_tables(tmp_path, gift_bronze=[gift(1, "1", "2024-01-01", "5", None)]),
    )
    final_year = rows(
        forecast_df.where("forecast_year = 2034"), "idle_years", "expected_donors"
    )
    assert final_year == [(0, 1.0), (1, 0.0), (2, 0.0), (3, 0.0)]


def fit_reference_effects(data_dir: str, steps: int) -> list[tuple]:
    mail_drops = select(
        """SELECT client, package_code, rfm_code, quantity, coalesce(n, 0) FROM sourcecode_bronze LEFT JOIN (
               SELECT sourcecode_bronze_sk, count(*) AS n FROM newest JOIN first_drops USING (client, source_code)
               GROUP BY ALL
           ) USING (sourcecode_bronze_sk) WHERE package_code IS NOT NULL AND rfm_code IS NOT NULL AND quantity > 0""",
        data_dir,
    )
    fitted = {}
    for factor, other_factor in [
        ("package", "segment"),
        ("segment", "package"),
    ] * steps:
        sums = defaultdict(lambda: np.zeros(3))
        for client, package, segment, quantity, gifts in mail_drops:
            codes = {"package": package, "segment": segment}
            effect = fitted.get((client, other_factor, codes[other_factor]), [1.0])[-1]
            sums[client, factor, codes[factor]] += (quantity, gifts, quantity * effect)
        fitted |= {
            key: (pieces, gifts, gifts / exposure if exposure else 0)
            for key, (pieces, gifts, exposure) in sums.items()
        }
    return [
        (*key, pieces, gifts, pytest.approx(effect))
        for key, (pieces, gifts, effect) in sorted(fitted.items())
    ]


def test_package_and_segment_effects_match_reference_fit(spark, folder):
    assert rows(
        response.package_segment_effects(spark, folder)
    ) == fit_reference_effects(folder, steps=20)


def test_effects_match_reference_fit_when_input_exceeds_max_cells(spark, messy_dir):
    raw = RawTables(spark, messy_dir)
    cells_df = response.response_cells(
        latest_gifts(raw.gifts(), "source_code"), raw.mail_plan()
    )
    min_cell_count = min(count for _, count in rows(cells_df.groupBy("client").count()))
    assert rows(
        response.fit_effects(cells_df, steps=3, max_cells=min_cell_count)
    ) == fit_reference_effects(messy_dir, steps=3)


def fit_max_likelihood_shape(delays: np.ndarray) -> float:
    """Estimate the gamma shape parameter by ternary search on the profile log-likelihood."""

    def log_likelihood(shape: float) -> float:
        return (
            (shape - 1) * mean_log
            - shape
            - shape * math.log(mean / shape)
            - math.lgamma(shape)
        )

    mean = delays.mean()
    mean_log = np.log(delays).mean()
    low = 1e-3
    high = 1e5
    for _ in range(200):
        third = (high - low) / 3
        low, high = (
            (low + third, high)
            if log_likelihood(low + third) < log_likelihood(high - third)
            else (low, high - third)
        )
    return low


def test_response_curves_match_maximum_likelihood_estimates(spark, folder):
    groups = select(
        """SELECT client, campaign_code[:2], list(gift_date::DATE - start_date + 0.5::DOUBLE) AS delays
           FROM dated JOIN campaign_starts USING (client, campaign_code)
           WHERE gift_date >= start_date AND is_recurring IS NOT TRUE
           GROUP BY ALL HAVING len(delays) >= 30 AND list_unique(delays) > 1""",
        folder,
    )
    expected = []
    for client, prefix, delays in groups:
        shape = fit_max_likelihood_shape(np.array(delays))
        params = (
            pytest.approx(value, rel=1e-5) for value in (shape, np.mean(delays) / shape)
        )
        expected.append((client, prefix, len(delays), *params))
    assert expected and rows(response.response_curve_fit(spark, folder)) == expected


OUTCOMES_SQL = """SELECT client, donor_id, sum(if(year(gift_date) = 2024, gift_amount, 0)) FROM positive
              GROUP BY ALL HAVING min(year(gift_date)) < 2024"""


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.78), ("sf0.1", 0.85)])
def test_renewal_model_exceeds_minimum_auc(spark, sample_dir, scale, least):
    data_dir = str(Path(sample_dir).with_name(scale))
    scored_df = donor_renewal_model(spark, data_dir)
    expected = [
        (client, donor, total > 0)
        for client, donor, total in select(OUTCOMES_SQL, data_dir)
    ]
    assert rows(scored_df, "client", "donor_id", "renewed") == expected
    donors_pdf = scored_df.toPandas()
    ranks = donors_pdf.renewal_probability.rank()
    renewals = donors_pdf.renewed.sum()
    u_statistic = ranks[donors_pdf.renewed].sum() - renewals * (renewals + 1) / 2
    assert donors_pdf.renewal_probability.between(0, 1).all()
    assert u_statistic / (renewals * (len(donors_pdf) - renewals)) > least


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.3), ("sf0.1", 0.5)])
def test_predicted_totals_correlate_with_actuals(spark, sample_dir, scale, least):
    data_dir = str(Path(sample_dir).with_name(scale))
    scored_df = donor_value_model(spark, data_dir)
    assert rows(scored_df, "client", "donor_id", "actual_total") == select(
        OUTCOMES_SQL, data_dir
    )
    predicted, actual = np.array(
        rows(scored_df, "predicted_total", "actual_total"), dtype=float
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.corrcoef(np.log1p(predicted), np.log1p(actual))[0, 1] > least


def test_predictions_have_no_target_year_leakage(spark, messy_dir):
    gifts_df = positive_gifts(RawTables(spark, messy_dir).gifts(), "is_recurring")
    columns = ("client", "donor_id", "predicted_total")
    baseline = rows(predict_value(gifts_df.where("year(gift_date) < 2024")), *columns)
    assert rows(predict_value(gifts_df), *columns) == [
        (*key, pytest.approx(total)) for *key, total in baseline
    ]


def test_clusters_have_low_within_cluster_variance(spark, sample_dir):
    donors_pdf = (
        donor_clusters(spark, sample_dir).toPandas().sort_values(["client", "donor_id"])
    )
    expected_features = select(
        """SELECT client, donor_id,
                  ln(1 + (max(max(gift_date)::DATE) OVER (PARTITION BY client) - max(gift_date)::DATE)),
                  ln(count(*)), ln(avg(gift_amount)) FROM positive GROUP BY client, donor_id""",
        sample_dir,
    )
    points, labels = (
        donors_pdf[list(CLUSTER_FEATURES)].to_numpy(),
        donors_pdf.cluster_id.to_numpy(),
    )
    assert points == pytest.approx(np.array([row[2:] for row in expected_features]))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert distances[np.arange(len(points)), labels].sum() < 0.45 * (points**2).sum()


TINY_DATASETS = {
    "no gifts": [],
    "one gift": [("1", "2023-05-01")],
    "donors all alike": [(donor, "2022-05-01") for donor in "123"],
    "alike but for the outcome": [
        ("1", "2022-05-01"),
        ("2", "2022-05-01"),
        ("2", "2023-05-01"),
    ],
    "perfectly predictable": [
        ("1", "2020-05-01"),
        *(("2", f"{year}-12-01") for year in range(2020, 2025)),
    ],
}


@pytest.mark.parametrize("case", TINY_DATASETS)
def test_models_handle_tiny_datasets(spark, tmp_path, case):
    gifts = [
        gift(key, donor, gift_date, "25", None)
        for key, (donor, gift_date) in enumerate(TINY_DATASETS[case])
    ]
    data_dir = write_tables(tmp_path, gift_bronze=gifts)
    donor_count = len({row["donor_id"] for row in gifts})
    totals = [
        total
        for (total,) in rows(donor_value_model(spark, data_dir), "predicted_total")
    ]
    assert len(totals) == donor_count and all(0 <= total <= 26 for total in totals)
    assert (
        len(rows(donor_clusters(spark, data_dir).where("cluster_id BETWEEN 0 AND 4")))
        == donor_count
    )
