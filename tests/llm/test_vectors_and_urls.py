"""Neighbour search against brute force, and URL rules and classifier on small tables."""

from collections import Counter

import numpy as np

from tripwright.llm.prefix_forest import nearest
from tripwright.llm.url_examples import labelled_urls
from tripwright.llm.url_filter import judged_urls


def test_forest_finds_most_neighbours_with_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 32))
    vectors[40:60] = vectors[40]  # ties
    odd = [(9001, None), (9002, []), (9003, [0.0] * 32), (9004, [float("nan")] * 32), (9005, [None, *[1.0] * 31]), (None, [1.0] * 32), (9006, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id long, vector array<double>")
    found = nearest(table.union(table.limit(5)), table.where("id % 20 = 0 or id > 9000"), k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 20):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        scores = unit @ unit[q]
        scores[q] = -2
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], scores[[r.id for r in mine]])
        hits += len({r.id for r in mine} & set(np.lexsort((np.arange(1200), -scores.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 300
    assert [r.id for r in found if r.query_id == 40] == [41, 42, 43, 44, 45]
    assert {r.query_id for r in found} == set(range(0, 1200, 20))
    assert nearest(table.limit(0), table).count() == 0


def test_small_tables_give_every_neighbour_they_can(spark):
    rng = np.random.default_rng(2)
    for n in (3, 10, 50, 100):
        vectors = rng.normal(size=(n, 16))
        if n == 100:
            vectors[1:4] = vectors[0]  # copies of a query
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
        found = Counter(r.query_id for r in nearest(table, table, k=5).collect())
        assert found == {i: min(5, n - 1) for i in range(n)}


def test_longest_rule_decides_and_the_classifier_does_the_rest(spark):
    cases = {
        "https://A.Example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://super-casino-bets.net/en/5": ("super-casino-bets.net", "/en/5", None, "block"),
        "https://village-bakery.net/en/5": ("village-bakery.net", "/en/5", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    labelled = spark.createDataFrame(labelled_urls(), "url string, blocked int")
    got = judged_urls(pages, labelled).select("document.page_id", "host", "path", "rule", "verdict").collect()
    assert {list(cases)[r[0]]: tuple(r[1:]) for r in got} == cases
    assert judged_urls(pages.limit(0), labelled).count() == 0
