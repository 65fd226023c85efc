"""Tests for top-k recommendations and campaign detection, including users who rate almost everything."""

import random

from halfstar.models.campaigns import find_campaigns, remove_campaign_ratings
from halfstar.models.recommend import get_top_unrated
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows, table


def test_users_who_rated_top_movies_still_get_full_recommendations(spark):
    movies = range(5000)
    rated = {1: [], 2: [0, 2], 3: range(4500), 4: range(4999), 5: movies}
    users = literal_table(
        spark, [(user, "r") for user in rated], "user_id BIGINT, ranking STRING"
    )
    ratings = table(
        spark, "ratings", [(u, m, 3.0, 0) for u in rated for m in rated[u]] * 2
    )
    scores = [("r", movie, float(-(movie // 2))) for movie in movies]
    scores = literal_table(
        spark, scores, "ranking STRING, movie_id BIGINT, score DOUBLE"
    )

    actual = get_top_unrated(users, ratings, scores, k=3).select(
        "user_id", "place", "movie_id"
    )
    expected = {1: [0, 1, 2], 2: [1, 3, 4], 3: [4500, 4501, 4502], 4: [4999]}
    assert_same_rows(
        actual, [(u, *entry) for u in expected for entry in enumerate(expected[u], 1)]
    )


def test_detects_campaign_without_flagging_organic_bursts(spark):
    rng = random.Random(0)
    burst_ts = 86_400 * 100 - 1800

    def build_baseline(movie, choices):
        return [
            (user, movie, rng.choice(choices), 86_400 * user)
            for user in range(200, 400)
        ]

    campaign = [(user, 1, 0.5, burst_ts + 100 * user) for user in range(30)]
    single_user_burst = [(50, 2, 0.5, burst_ts + second) for second in range(300)]
    top_rated_movie_burst = [(user, 3, 5.0, burst_ts + user) for user in range(30)]
    mixed_rating_burst = [
        (user, 4, rng.choice([1.0, 3.0, 5.0]), burst_ts + user) for user in range(150)
    ]
    organic = (
        build_baseline(1, [3.0, 4.0])
        + build_baseline(2, [3.0, 4.0])
        + build_baseline(3, [5.0] * 9 + [4.0])
    )
    organic += build_baseline(4, [1.0, 3.0, 5.0]) + [
        (7, 1, 0.5, None),
        (8, 1, 0.5, 2**63 - 1),
    ]
    organic += (
        single_user_burst
        + top_rated_movie_burst
        + mixed_rating_burst
        + [(60, 1, 4.0, burst_ts)]
    )
    ratings = table(spark, "ratings", organic + campaign)

    members = find_campaigns(ratings)
    actual = members.select("movie_id", "direction", "n_accounts", "user_id")
    assert_same_rows(actual, [(1, "down", 30, user) for user in range(30)])
    assert members.first().clean_effect > members.first().effect + 0.3
    assert_same_rows(remove_campaign_ratings(ratings, members), organic)
