"""Test approximate and ML jobs against brute-force results and held-out metrics."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, zip_longest
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from ledgerscore.analysis import farming
from ledgerscore.ledger.cleaning import dated_rows, read_ledger
from ledgerscore.plans import behaviour, links, models, reports, scores, stages
from ledgerscore.scoring.model import INPUTS
from ledgerscore.sources.tables import Table
from tests.compare import assert_same_rows
from tests.samples import DAY, START, address, make_dirty_tables, write_data_folder, txn


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_data")


def get_scaled_inputs(spark, data) -> pd.DataFrame:
    return (
        scores.scaled_model_inputs(spark, data)
        .toPandas()
        .set_index("user")[list(INPUTS)]
    )


def band_of(score: int) -> str:
    return "High Risk" if score < 200 else "Medium Risk" if score < 800 else "Low Risk"


def assert_within_rank_error(values, estimate: float, quantile: float) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def auc(risk: pd.Series, label: pd.Series) -> float:
    positives = risk[label == 1].to_numpy()
    negatives = risk[label == 0].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def log_loss(probability, label: pd.Series) -> float:
    return -np.mean(np.log(np.where(label == 1, probability, 1 - probability)))


def test_active_wallet_estimates_are_within_tolerance(spark, data):
    ledger = dated_rows(read_ledger(spark, data)).select("user", "timestamp").toPandas()
    days = pd.to_datetime(ledger.timestamp, unit="s").dt.normalize()
    actual = behaviour.approx_active_wallets(spark, data).collect()
    assert {row.day: row.txns for row in actual} == Counter(
        days.dt.strftime("%Y-%m-%d")
    )
    for row in actual:
        age_days = (pd.Timestamp(row.day) - days).dt.days
        for estimate, lookback_days in ((row.wallets_1d, 0), (row.wallets_30d, 29)):
            exact_count = ledger.user[age_days.between(0, lookback_days)].nunique()
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_value_quantiles_are_within_rank_error(spark, data):
    ledger = (
        read_ledger(spark, data).select("type", "assetSymbol", "amountUSD").toPandas()
    )
    ledger = ledger[np.isfinite(ledger.amountUSD) & (ledger.amountUSD > 0)]
    groups = dict(list(ledger.groupby(["type", "assetSymbol"]).amountUSD))
    actual = behaviour.approx_value_quantiles(spark, data).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_within_rank_error(groups[row[:2]], estimate, quantile)


def test_cohort_quartiles_are_within_rank_error(spark, data):
    wallets = stages.join_scores(spark, data).toPandas()
    melted = wallets.assign(band=wallets.credit_score.map(band_of)).melt("band", INPUTS)
    groups = dict(
        list(melted[np.isfinite(melted.value)].groupby(["band", "variable"]).value)
    )
    actual = reports.approx_cohort_quartiles(spark, data).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75)):
            assert_within_rank_error(groups[row[:2]], estimate, quantile)


def test_review_sample_represents_each_band(spark, data):
    population = (
        scores.credit_scores(spark, data).toPandas().set_index("user").credit_score
    )
    sample = scores.review_sample(spark, data).toPandas().set_index("user")
    assert sample.index.is_unique
    for band, band_scores in population.groupby(population.map(band_of)):
        band_sample = sample[sample.band == band]
        assert len(band_sample) == min(50, len(band_scores))
        assert band_sample.credit_score.equals(band_scores[band_sample.index])
        assert band_sample.weight.sum() == pytest.approx(len(band_scores))
        standard_error = band_scores.std(ddof=0) / math.sqrt(len(band_sample))
        assert (
            abs(band_sample.credit_score.mean() - band_scores.mean())
            <= 4 * standard_error
        )


def test_review_sample_ignores_row_order(spark, awkward_data, tmp_path):
    reversed_data = write_data_folder(
        tmp_path, wallet_txns=make_dirty_tables()["wallet_txns"][::-1]
    )
    expected = scores.review_sample(spark, awkward_data, size=5).collect()
    assert_same_rows(scores.review_sample(spark, reversed_data, size=5), expected)


def test_lookalikes_are_exact_nearest_neighbours(spark, data):
    points = get_scaled_inputs(spark, data)
    actual = models.lookalike_wallets(spark, data).toPandas().sort_values("place")
    assert len(actual) == 5 * len(points)
    for user, rows in actual.groupby("user"):
        distances = np.sqrt(((points.drop(user) - points.loc[user]) ** 2).sum(axis=1))
        assert list(rows.place) == [1, 2, 3, 4, 5] and rows.lookalike.is_unique
        assert list(rows.distance) == pytest.approx(list(distances.nsmallest(5)))
        assert list(rows.distance) == pytest.approx(list(distances[rows.lookalike]))


def test_copycat_pairs_match_brute_force(spark, larger_data):
    token_sets = defaultdict(set)
    actions_df = read_ledger(spark, larger_data).select(
        "user", "timestamp", "type", "assetSymbol"
    )
    for user, timestamp, *action in actions_df.dropna().collect():
        token_sets[user].add((timestamp // 3600, *action))
    users_by_token = defaultdict(list)
    for user in sorted(token_sets):
        for token in token_sets[user] if len(token_sets[user]) >= 5 else ():
            users_by_token[token].append(user)
    overlaps = Counter(
        pair for users in users_by_token.values() for pair in combinations(users, 2)
    )
    expected = {
        (a, b): n / (len(token_sets[a]) + len(token_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    expected = {
        pair: similarity for pair, similarity in expected.items() if similarity >= 0.7
    }
    rows = links.copycat_wallet_pairs(spark, larger_data).collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows) >= 0.99 * len(expected) > 0
    assert actual.items() <= expected.items()
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_rings_require_links_and_matching_timing_and_amounts(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(5)

    def make_txns(seed, user, funder, delay=0, scale=1):
        action_rng = random.Random(seed)
        return [
            txn(
                user,
                action_rng.choice(["Deposit", "Borrow", "Repay"]),
                START
                + (step * 9 + action_rng.randrange(9)) * DAY
                + delay
                + rng.randrange(300),
                str(action_rng.randrange(10**3, 10**6) * scale),
                counterpartyId=None if step else funder,
            )
            for step in range(8)
        ]

    expected_rings = {
        name: [f"{name}{i:02}" for i in range(30)]
        for name in ("star", "chain", "siblings")
    }
    rows = make_dirty_tables()["wallet_txns"]
    for i in range(30):
        rows += make_txns("star", expected_rings["star"][i], "star00")
        rows += make_txns(
            "chain",
            expected_rings["chain"][i],
            expected_rings["chain"][i - 1] if i else None,
        )
        rows += make_txns("siblings", expected_rings["siblings"][i], "exchange")
        rows += make_txns(i, f"customer{i}", "exchange")
        rows += make_txns("unlinked", f"unlinked{i}", None)
        rows += make_txns("other times", f"later{i}", "later0", delay=i * 7200)
        rows += make_txns("other amounts", f"larger{i}", "larger0", scale=1000**i)
    actual = links.sybil_rings(
        spark, write_data_folder(tmp_path, wallet_txns=rows)
    ).toPandas()
    rings = {ring: sorted(users) for ring, users in actual.groupby("ring_id").user}
    assert rings == {members[0]: members for members in expected_rings.values()}
    assert (actual.ring_size == 30).all() and (actual.timing_match == 1).all()


def test_detects_ring_among_similar_customers_across_bucket_boundaries(spark, tmp_path):
    rng = random.Random(0)

    def make_boundary_txn(user: str, hour: int, exponent: int) -> dict:
        amount = 1.02 ** (exponent + 0.5) * rng.uniform(0.998, 1.002)
        return txn(
            user,
            "Borrow",
            START + hour * 3_600 + rng.randint(-120, 120),
            str(round(amount)),
        )

    ring, rows = [f"ring{i}" for i in range(10)], []
    for i in range(200):
        user = f"honest{i}" if i % 20 else ring[i // 20]
        user_rng = random.Random("ring" if user in ring else user)
        rows += [txn(user, "Deposit", START + i, "1000", counterpartyId="exchange")]
        rows += [
            make_boundary_txn(
                user, user_rng.randrange(9, 4_000), user_rng.randrange(500, 900)
            )
            for _ in range(6)
        ]
    actual = links.sybil_rings(spark, write_data_folder(tmp_path, wallet_txns=rows))
    expected = [(user, ring[0], 1.0, 1.0) for user in ring]
    assert_same_rows(
        actual.select("user", "ring_id", "timing_match", "amount_match"), expected
    )


def test_rings_in_large_funder_group_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    wallets = {f"ring{i}": (set(range(5)), {"exchange"}) for i in range(3)}
    wallets |= {
        f"honest{i}": ({i % 5, 100 + 2 * i, 101 + 2 * i}, {"exchange"})
        for i in range(2_000)
    }
    wallets |= {
        f"clone{i}": (set(range(5, 10)), {"exchange", f"clone{i + 1}"})
        for i in range(400)
    }
    for i in range(150):
        funders = rng.sample(
            ["exchange", "bank", "desk", f"mixed{i + 1}", "mixed0"], rng.randint(1, 2)
        )
        actions = (
            rng.sample(range(10, 30), rng.randint(3, 10))
            if i % 30 < 15
            else range(10, rng.randint(13, 14))
        )
        wallets[f"mixed{i}"] = (set(actions), set(funders) - {f"mixed{i}"})
    rows = [
        txn(
            user,
            "Deposit",
            START + action * 7_200,
            "1000",
            assetSymbol=f"A{action}",
            counterpartyId=funder,
        )
        for user, (actions, funders) in wallets.items()
        for action, funder in zip_longest(actions, funders)
    ]
    matches = defaultdict(dict)
    for (a, (actions_a, funders_a)), (b, (actions_b, funders_b)) in combinations(
        wallets.items(), 2
    ):
        overlap = len(actions_a & actions_b)
        if overlap >= 3 and (funders_a & funders_b or a in funders_b or b in funders_a):
            if (similarity := overlap / max(len(actions_a), len(actions_b))) >= 0.4:
                matches[a][b] = matches[b][a] = similarity
    expected, unvisited = [], set(matches)
    while unvisited:
        ring, frontier = set(), {min(unvisited)}
        while frontier:
            ring |= frontier
            frontier = {
                neighbour for user in frontier for neighbour in matches[user]
            } - ring
        unvisited -= ring
        if len(ring) >= 3:
            expected += [
                (
                    user,
                    min(ring),
                    len(ring),
                    len(matches[user]),
                    max(matches[user].values()),
                )
                for user in ring
            ]
    assert {("ring2", "ring0", 3, 2, 1.0), ("clone7", "clone0", 400, 399, 1.0)} < set(
        expected
    )
    actual = links.sybil_rings(spark, write_data_folder(tmp_path, wallet_txns=rows))
    assert_same_rows(
        actual.select("user", "ring_id", "ring_size", "twins", "timing_match"), expected
    )


def make_deposits(user: str, funder: str, time_slots, amount_exponents) -> list[dict]:
    return [
        txn(
            user,
            "Deposit",
            START + slot * 7_200,
            str(round(10**6 * 1.05**exponent)),
            counterpartyId=funder,
        )
        for slot, exponent in zip(time_slots, amount_exponents)
    ]


def test_coincidental_candidate_pairs_are_pruned_before_exact_comparison(
    spark, tmp_path
):
    rng = random.Random(2)
    slots_by_user = {f"casual{i}": rng.sample(range(1_000), 12) for i in range(300)}
    slots_by_user |= {f"punctual{i}": range(12) for i in range(40)}
    slots_by_user |= {f"busy{i}": rng.sample(range(20_000), 300) for i in range(40)}
    rows, ring = [], ["ring0", "ring1", "ring2"]
    for user, slots in slots_by_user.items():
        rows += make_deposits(
            user, "exchange", slots, rng.sample(range(1_000), len(slots))
        )
    for offset, user in enumerate(ring):
        rows += make_deposits(
            user, "exchange", range(offset, offset + 10), range(offset, offset + 10)
        )
    with patch.object(
        farming, "common_members", wraps=farming.common_members
    ) as common_members_spy:
        actual = links.sybil_rings(spark, write_data_folder(tmp_path, wallet_txns=rows))
    assert_same_rows(
        actual.select("user", "twins", "timing_match"),
        [(user, 2, 0.9) for user in ring],
    )
    assert common_members_spy.call_args.args[0].count() <= 10


def test_wallets_of_any_size_match_at_minimum_action_overlap(spark, tmp_path):
    rows, expected = [], []
    for size, shared in [
        (7, 3),
        (15, 6),
        (16, 7),
        (32, 13),
        (80, 32),
        (333, 134),
        (2_000, 800),
    ]:
        wallets = {
            "a": (size, shared),
            "b": (size - 1, shared),
            "c": (shared, shared),
            "outsider": (size, shared - 1),
        }
        for index, (name, (action_count, overlap)) in enumerate(wallets.items()):
            rows += [
                txn(
                    f"{name}{size}",
                    "Deposit",
                    START,
                    "1000",
                    assetSymbol=f"A{action}",
                    counterpartyId=f"bank{size}",
                )
                for action in (
                    *range(overlap),
                    *(f"{size}-{index}-{i}" for i in range(overlap, action_count)),
                )
            ]
        best_matches = {
            "a": shared / size,
            "b": shared / (size - 1),
            "c": shared / (size - 1),
        }
        expected += [
            (f"{name}{size}", f"a{size}", 2, match, match)
            for name, match in best_matches.items()
        ]
    actual = links.sybil_rings(spark, write_data_folder(tmp_path, wallet_txns=rows))
    assert_same_rows(
        actual.select("user", "ring_id", "twins", "timing_match", "amount_match"),
        expected,
    )


def test_default_model_beats_the_base_rate_on_held_out_wallets(
    spark, larger_data, tmp_path
):
    predictions = models.default_model(spark, larger_data, tmp_path).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert predictions.probability.between(0, 1).all()
    assert predictions.label.isna().equals(predictions.split == "unlabelled")
    assert set(test.user.str[-1]) == set("0123") and set(train.user.str[-1]).isdisjoint(
        "0123"
    )
    for split in (train, test):
        assert log_loss(split.probability, split.label) < log_loss(
            train.label.mean(), split.label
        )
    metrics = dict(Table(spark, tmp_path / "metrics").read().collect())
    assert metrics["auc"] == pytest.approx(auc(test.probability, test.label))
    assert metrics["log_loss"] == pytest.approx(log_loss(test.probability, test.label))
    assert metrics["auc"] > 0.65


def test_default_model_has_no_test_label_leakage(spark, awkward_data, tmp_path):
    tables = make_dirty_tables()
    for outcome in tables["wallet_outcomes"]:
        if (outcome["wallet"] or "x")[-1] in "0123":
            outcome["defaulted"] = 1
    before_df, after_df = (
        models.default_model(spark, folder).select("user", "probability")
        for folder in (awkward_data, write_data_folder(tmp_path, **tables))
    )
    assert_same_rows(after_df, before_df.collect())


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)]
)
def test_models_handle_empty_or_single_class_labels(
    spark, tmp_path, labels, probability
):
    outcomes = [
        {"wallet": user, "defaulted": label} for user, label in zip("ab", labels)
    ]
    data = write_data_folder(
        tmp_path, wallet_txns=[txn(user) for user in "abc"], wallet_outcomes=outcomes
    )
    assert [row.probability for row in models.default_model(spark, data).collect()] == [
        probability
    ] * 3
    assert [
        row.weight for row in models.learned_score_weights(spark, data).collect()
    ] == [None] * 7


def test_liquidation_forecast_beats_the_standard_score(spark, larger_data, tmp_path):
    predictions = (
        models.liquidation_forecast(spark, larger_data, tmp_path)
        .toPandas()
        .set_index("user")
    )
    ledger = (
        dated_rows(read_ledger(spark, larger_data))
        .select("user", "type", "timestamp")
        .toPandas()
    )
    after_cutoff = ledger.timestamp >= 1_714_521_600
    borrowers = set(ledger.user[~after_cutoff & (ledger.type == "Borrow")])
    liquidated = set(ledger.user[after_cutoff & (ledger.type == "LiquidationCall")])
    assert predictions.label.to_dict() == {
        user: int(user in liquidated) for user in borrowers
    }
    test = predictions[predictions.split == "test"]
    metrics = dict(Table(spark, tmp_path / "metrics").read().collect())
    assert metrics["auc"] == pytest.approx(auc(test.probability, test.label))
    assert metrics["auc"] > max(0.8, metrics["standard_score_auc"])


def test_liquidation_forecast_has_no_post_cutoff_leakage(spark, awkward_data, tmp_path):
    future_txns = [
        txn(address(i), "Borrow", 1_714_521_600 + i, "99999") for i in range(100)
    ]
    extended_data = write_data_folder(
        tmp_path, wallet_txns=make_dirty_tables()["wallet_txns"] + future_txns
    )
    expected = models.liquidation_forecast(spark, awkward_data).collect()
    assert_same_rows(models.liquidation_forecast(spark, extended_data), expected)


def test_learned_weights_converge_to_zero_gradient(spark, data):
    fitted = dict(models.learned_score_weights(spark, data).collect())
    outcomes = pd.read_parquet(f"{data}/wallet_outcomes.parquet").query(
        "defaulted in (0, 1)"
    )
    labelled = get_scaled_inputs(spark, data).join(
        outcomes.groupby("wallet").defaulted.max(), how="inner"
    )
    inputs = labelled[list(INPUTS)].to_numpy()
    weights = np.array([fitted[name] for name in INPUTS])
    errors = 1 / (1 + np.exp(-fitted["intercept"] - inputs @ weights)) - (
        1 - labelled.defaulted
    )
    gradient = [
        errors.mean(),
        *(errors @ inputs / len(labelled) + 2 * 0.0005 * weights),
    ]
    assert np.abs(gradient).max() < 1e-12


def test_segments_converge_with_inertia_no_worse_than_rank_buckets(
    spark, data, tmp_path
):
    points = get_scaled_inputs(spark, data)
    actual = models.wallet_segments(spark, data, tmp_path).toPandas().set_index("user")
    segment = actual.segment[points.index]
    centroids = points.groupby(segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert list(actual.distance[points.index]) == pytest.approx(
        list(assigned_distances)
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (
        points.assign(segment=segment).groupby(list(INPUTS)).segment.nunique().max()
        == 1
    )
    position = scores.score_ranks(spark, data).toPandas().set_index("user").position
    bucket_means = points.groupby((position - 1) * 6 // len(points)).transform("mean")
    assert (assigned_distances**2).sum() <= (
        (points - bucket_means) ** 2
    ).to_numpy().sum()
    summary = Table(spark, tmp_path / "segments").read().toPandas().set_index("segment")
    assert summary.wallets.to_dict() == Counter(segment)


def test_segment_count_does_not_exceed_distinct_points(spark, tmp_path):
    rows = [txn(f"w{i}", amount=str(10 ** min(i, 3))) for i in range(30)]
    actual = models.wallet_segments(
        spark, write_data_folder(tmp_path, wallet_txns=rows)
    ).collect()
    assert {row.segment for row in actual} == {0, 1, 2, 3}
    assert {row.distance for row in actual} == {0.0}


def test_anomalies_match_brute_force(spark, data):
    points = get_scaled_inputs(spark, data)
    centred = points - points.mean()
    expected = np.sqrt(
        ((centred @ np.linalg.inv(points.cov())) * centred.to_numpy()).sum(axis=1)
    )
    actual = models.wallet_anomalies(spark, data).toPandas().set_index("user")
    assert list(actual.distance[points.index]) == pytest.approx(list(expected))
    ranked_users = sorted(
        points.index, key=lambda user: (-round(expected[user], 6), user)
    )
    assert set(actual.index[actual.flagged]) == set(
        ranked_users[: math.ceil(len(points) / 100)]
    )


def test_anomalies_break_ties_by_address(spark, tmp_path):
    data = write_data_folder(
        tmp_path, wallet_txns=[txn(f"w{i:03}") for i in range(150)]
    )
    actual = models.wallet_anomalies(spark, data).collect()
    assert {row.distance for row in actual} == {0.0}
    assert {row.user for row in actual if row.flagged} == {"w000", "w001"}
