"""Operators on small hand-made tables with known answers, including text files."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratinglens.operators import catalog as cat
from ratinglens.operators import cleaning, profiling, reports
from ratinglens.sources.text_files import read_movies, read_ratings

# Made-up catalog lines: an accent, an alternate title, no year, two years, a
# repeated title, a leading quote and a leading parenthesis.
MOVIE_LINES = [
    "1::Harbor Lights (1995)::Action|Drama",
    "2::Café Noir (1995)::Film-Noir|Drama",
    "3::Long Road, The (Route longue, La) (1987)::Action|Sci-Fi",
    "4::Untitled::Comedy",
    "5::Rewind (1984) (2001)::Comedy|Drama",
    "6::Harbor Lights (1995)::Action",
    '7::"Quoted" Tale (1999)::Children\'s',
    "8::(500) Steps (2009)::Drama",
]

# Made-up ratings: user 1 rates movie 1 twice; movie 99 is not in the catalog.
RATING_LINES = [
    "1::1::5::1000", "1::2::3::1001", "1::1::4::1002", "2::1::4.5::1003",
    "2::3::2::1004", "2::6::1::1005", "3::2::3.5::1006", "3::4::5::1007",
    "3::99::4::1008", "4::5::3::1009",
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    movies_path = folder / "movies.dat"
    movies_path.write_bytes(("\n".join(MOVIE_LINES) + "\n").encode("latin-1"))
    ratings_path = folder / "ratings.dat"
    ratings_path.write_text("\n".join(RATING_LINES) + "\n")
    movies = read_movies(spark, str(movies_path))
    ratings = read_ratings(spark, str(ratings_path))
    return movies, ratings


def test_text_reader_keeps_accents_and_quotes(small):
    movies, _ = small
    titles = {r.movieId: r.title for r in movies.collect()}
    assert titles[2] == "Café Noir (1995)"
    assert titles[7] == '"Quoted" Tale (1999)'
    assert len(titles) == 8


def test_year_rules_and_search_title(small):
    movies, _ = small
    rows = {r.movieId: r for r in cat.parse_movie_catalog(movies).collect()}
    assert rows[4].year is None and rows[4].year_first is None
    assert (rows[5].year_first, rows[5].year) == (1984, 2001)
    assert rows[3].search_title == "Long Road, The"
    assert rows[8].search_title == ""
    assert rows[1].genre_list == ["Action", "Drama"]


def test_catalog_reports(small):
    movies, ratings = small
    counts = {r.genre: r["count"] for r in cat.genre_counts(movies).collect()}
    assert counts == {"Drama": 4, "Action": 3, "Comedy": 2, "Children's": 1,
                      "Film-Noir": 1, "Sci-Fi": 1}
    years = {r.year: r.movie_count for r in cat.movies_per_year(movies).collect()}
    assert years == {1987: 1, 1995: 3, 1999: 1, 2001: 1, 2009: 1}
    assert reports.total_movies(movies).first()[0] == 8
    assert reports.total_users(ratings).first()[0] == 4
    assert reports.total_ratings(ratings).first()[0] == 10


def test_merged_reports(small):
    movies, ratings = small
    merged = reports.merge_ratings(ratings, movies)
    assert merged.count() == 10
    assert merged.where(F.col("title").isNull()).count() == 1
    by_year = {r.year: (r.avg_rating, r.rating_count)
               for r in reports.avg_rating_by_year(merged).collect()}
    assert by_year == {1987: (2.0, 1), 1995: (3.5, 6), 2001: (3.0, 1)}
    top = reports.top_rated(merged, "Action", 10, min_ratings=1).collect()
    assert [(r.title, r.avg_rating, r.rating_count) for r in top] == [
        ("Harbor Lights (1995)", 3.625, 4),
        ("Long Road, The (Route longue, La) (1987)", 2.0, 1)]


def test_rating_profiles(small):
    _, ratings = small
    d = profiling.describe_numeric(ratings, ["rating"]).first()
    assert d["count"] == 10
    assert d["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (d.q25, d.q50, d.q75) == (3.0, 3.75, 4.375)
    hist = [r["count"] for r in profiling.histogram(ratings, "rating", 10).orderBy("bin").collect()]
    assert hist == [1, 0, 1, 0, 0, 2, 1, 2, 1, 2]
    box = profiling.boxplot_stats(ratings, "rating").first()
    assert (box.low_whisker, box.high_whisker, box.outliers, box.n) == (1.0, 5.0, 0, 10)
    stats = reports.rating_statistics(ratings).first()
    assert (stats.min_rating, stats.max_rating, stats.mean_rating, stats.total_count) == (1.0, 5.0, 3.5, 10)
    assert stats.median_rating == 3.5


def test_constant_column_histogram_and_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, float("nan")), (None, 4.0)], "a double, b double")
    hist = profiling.histogram(df, "a", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in hist] == [(0.5, 1.0, 0), (1.0, 1.5, 3)]
    corr = {(r.x, r.y): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert corr[("a", "b")] is None and corr[("b", "b")] == pytest.approx(1.0)


def test_dedup_keeps_latest_and_no_split_below_ten(small):
    _, ratings = small
    cleaned = cleaning.dedup_latest(ratings)
    assert cleaned.count() == 9
    kept = cleaned.where("userId = 1 AND movieId = 1").first()
    assert kept.rating == 4.0
    parts = {r.part for r in cleaning.split_ratings(cleaned).collect()}
    assert parts == {"train"}


# Made-up event messages: valid, an extra field, a missing field, a string id,
# not JSON, and an out-of-range rating.
EVENTS = [
    '{"userId":1,"movieId":2,"rating":4.5,"timestamp":1700000000}',
    '{"userId":1,"movieId":3,"rating":4,"timestamp":1700000001,"x":1}',
    '{"userId":1,"rating":4.0,"timestamp":1700000002}',
    '{"userId":"a","movieId":2,"rating":4.0,"timestamp":1700000003}',
    "not json",
    '{"userId":2,"movieId":2,"rating":9.0,"timestamp":1700000004}',
    '{"userId":null,"movieId":2,"rating":4.0,"timestamp":1700000005}',
    '{"userId":12.0,"movieId":2,"rating":4.0,"timestamp":1700000006}',
    '{"userId":99999999999999999999,"movieId":2,"rating":4.0,"timestamp":1}',
    '[1, 2, 4.0, 5]',
    ' {"userId":3,"movieId":4,"rating":"4","timestamp":7}\n',
    '',
]


def test_quantiles_over_several_sort_ranges(spark):
    rows = [(float(i % 997), float(i % 13) if i % 7 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.column: r for r in profiling.describe_numeric(df).collect()}
        box = profiling.boxplot_stats(df, "b").first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for i, name in enumerate("ab"):
        values = np.array([r[i] for r in rows if r[i] is not None])
        want = np.percentile(values, [25, 50, 75])
        assert found[name]["count"] == len(values)
        assert [found[name][q] for q in ("q25", "q50", "q75")] == pytest.approx(list(want))
        assert found[name]["mean"] == pytest.approx(values.mean())
        assert found[name]["std"] == pytest.approx(values.std(ddof=1))
    assert [box.q1, box.median, box.q3] == pytest.approx(list(want))


def test_genre_match_modes_and_views(spark, small):
    movies, ratings = small
    def ids(df):
        return sorted(r.movieId for r in df.collect())

    assert ids(cat.filter_genre(movies, "Action")) == [1, 3, 6]
    assert ids(cat.filter_genre(movies, "Noir", "token")) == []
    assert ids(cat.filter_genre(movies, "^Comedy", "regex")) == [4, 5]
    reports.register_views(movies, ratings)
    assert spark.sql("SELECT count(*) FROM merged WHERE title IS NULL").first()[0] == 1
    assert spark.sql("SELECT year FROM movies WHERE movieId = 5").first()[0] == 2001


def test_lookup_and_exclusion(spark, small):
    from ratinglens.operators import serving
    _, ratings = small
    # Made-up store records for the test.
    store = spark.createDataFrame([("user:1", '[{"movieId": 5, "rating": 4.5}]'),
                                   ("user:2", "not json")], "storeKey string, storeValue string")
    users = spark.createDataFrame([(1,), (2,), (3,)], "userId bigint")
    got = [tuple(r) for r in serving.lookup_recommendations(store, users).collect()]
    assert got == [(1, 1, 5, 4.5)]
    pairs = spark.createDataFrame([(1, 1), (1, 5), (4, 5)], "userId bigint, movieId bigint")
    left = sorted(tuple(r) for r in cleaning.exclude_rated(pairs, ratings).collect())
    assert left == [(1, 5)]
    parts = cleaning.split_ratings(ratings, method="random", min_rows=1)
    assert parts.count() == 10


def test_running_total_over_sorted_ranges(spark):
    from ratinglens.operators.ordering import with_running_total
    rows = [(i % 50, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pos = with_running_total(df, ["v"], name="pos").collect()
        weighted = with_running_total(df, ["g", "v"], weight="g", name="cum").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.v, r.pos) for r in pos) == [(v, v + 1) for v in range(2000)]
    ordered = sorted(rows)
    running, want = 0, {}
    for g, v in ordered:
        running += g
        want[v] = running
    assert {r.v: r.cum for r in weighted} == want


def test_store_keys_of_any_length(spark):
    from ratinglens.operators.serving import stale_store_keys
    keys = ["user:12", "user:12\n", "user:12345678901234567890", "user:x", "session:5"]
    store = spark.createDataFrame([(k, "[]") for k in keys], "storeKey string, storeValue string")
    log = spark.createDataFrame([], "userId long, movieId long, rating double, timestamp long")
    found = {r.storeKey: r.reason for r in stale_store_keys(store, log).collect()}
    assert found == dict(zip(keys, ["no_longer_published", "bad_key", "no_longer_published", "bad_key", "bad_key"]))


def test_log_keeps_ratings_unchanged_and_empty_history_counts_zero(spark, small, tmp_path):
    from ratinglens.sources.rating_log import append_rating_log, read_rating_log
    rows = spark.createDataFrame([(1, 2, 4.3, 5)], "userId long, movieId long, rating double, timestamp long")
    append_rating_log(rows, f"{tmp_path}/log")
    assert read_rating_log(spark, f"{tmp_path}/log").first().rating == 4.3
    found = reports.reports_from_summaries(reports.rating_summaries(rows.limit(0)), small[0])
    assert found["total_ratings"].first().total_ratings == 0
    assert found["rating_statistics"].first().total_count == 0


def test_reports_on_tiny_tables(spark, small, tmp_path):
    import json
    from ratinglens.plans import jobs
    movies, ratings = small
    rows = jobs.run_reports(movies, ratings, str(tmp_path)).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append((r.row_index, json.loads(r.row_json)))
    # No title reaches ten ratings, so that report has no rows at all.
    assert "top_rated_action" not in by_report
    assert by_report["total_movies"] == [(0, {"total_movies": 8})]
    stats = by_report["rating_statistics"][0][1]
    assert (stats["min_rating"], stats["max_rating"], stats["mean_rating"], stats["median_rating"],
            stats["total_count"]) == (1.0, 5.0, 3.5, 3.5, 10)
    years = [v["year"] for _, v in sorted(by_report["avg_rating_by_year"])]
    assert years == [1987, 1995, 2001]
