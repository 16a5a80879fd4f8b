"""All URLs here are made up for the tests."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from daybook.frames import create_local_df
from daybook.llm import url_filter
from daybook.llm.markov import MarkovModel, count_grams
from daybook.llm.queries import URL_RULES
from daybook.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.support import WORDS, add_conflicting_columns
from tests.support import collect_rows

URL_RULE_CASES = {
    "https://WWW.Example.ORG/en/12?x=/es/": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
    ),
    "http://example.org/es/#top": ("example.org", "/es/", "example.org/es/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org?a=/b": ("example.org", "", None),
    "http://cyborg/": ("cyborg", "/", None),
    "x://Ä.com/de/\n://a.org/": ("Ä.com", "/de/\n://a.org/", "com/de/"),
    "://com/fr/" + "x" * 200_000: ("com", "/fr/" + "x" * 200_000, "com/fr/"),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = sorted(
        url_filter.classify_pages(
            create_pages_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]), URL_RULES
        ).collect()
    )
    assert [(row.host, row.path, row.rule) for row in rows] == 2 * list(
        URL_RULE_CASES.values()
    )
    verdicts_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in rows:
        assert row.verdict == verdicts_by_rule.get(
            row.rule, [ALLOW, BLOCK][row.block_probability > 0.5]
        )
    assert rows[-1].log_ratio == 0


@pytest.mark.parametrize("max_context, min_count", [(0, 1), (3, 1), (7, 3)])
def test_log_likelihoods_match_recursive_formula(max_context, min_count):
    train_urls = [f"{word}.org/{n % 7}" for n, word in enumerate(WORDS[:90])]
    sequences = [("begin", *text.encode(), "end") for text in train_urls]
    lengths = range(1, max_context + 2)
    counts = Counter(
        seq[n : n + k]
        for seq in sequences
        for k in lengths
        for n in range(len(seq) - k + 1)
    )
    counts = Counter(
        {gram: count for gram, count in counts.items() if count >= min_count}
    )

    def compute_probability(gram):
        backoff_prob = compute_probability(gram[1:]) if len(gram) > 1 else 1 / 256
        successor_counts = [
            n
            for other, n in counts.items()
            if other[:-1] == gram[:-1] and other != ("begin",)
        ]
        total = (counts[gram[:-1]] if len(gram) > 1 else sum(successor_counts)) + max(
            len(successor_counts), 1
        )
        return (counts[gram] + (total - sum(successor_counts)) * backoff_prob) / total

    def compute_mean_log_likelihood(text):
        sequence = ("begin", *text.encode(), "end")
        grams = [
            sequence[max(n - max_context, 0) : n + 1] for n in range(1, len(sequence))
        ]
        return sum(math.log(compute_probability(gram)) for gram in grams) / len(grams)

    grams, gram_counts = count_grams(pa.array(train_urls), max_context)
    model = MarkovModel.of(
        grams[gram_counts >= min_count],
        gram_counts[gram_counts >= min_count],
        max_context,
    )
    test_urls = [train_urls[0], "", "bakodü.net/3\x00😀"]
    assert model.mean_log_likelihoods(pa.array(test_urls)) == pytest.approx(
        list(map(compute_mean_log_likelihood, test_urls))
    )


def test_model_classifies_urls_without_matching_rule(spark):
    templates_by_tld = {
        "ok": "library-{}.{}/articles/{}",
        "bad": "win-big-{}.{}/casino?ref={}",
    }
    urls = [
        "https://" + template.format(word, tld, n)
        for labeled_tld, template in templates_by_tld.items()
        for tld in (labeled_tld, "new")
        for n, word in enumerate(WORDS[:150])
    ]
    classified_df = url_filter.classify_pages(
        create_pages_df(spark, urls), [Rule(ALLOW, "ok", "/"), Rule(BLOCK, "bad", "/")]
    )
    unmatched_df = classified_df.filter("rule IS NULL").selectExpr(
        "host LIKE 'win%' AS bad", "verdict"
    )
    assert Counter(collect_rows(unmatched_df)) == {
        (False, ALLOW): 150,
        (True, BLOCK): 150,
    }


def test_rare_rejected_host_stays_blocked_among_many_unrelated_urls(spark):
    host_labels = {"qxzjwq.test": True, "fyhgcf.test": False}
    rare_host_rows = [
        (f"http://{host}/{n}", label)
        for host, label in host_labels.items()
        for n in range(15)
    ]
    unrelated_df = spark.range(400_000).selectExpr(
        "concat(if(id < 300, 'library.example/books/', 'win-big.example/casino?ref='), id % 500)",
        "id >= 300",
    )
    rare_hosts_df = create_local_df(
        spark, rare_host_rows, "url string, rejected boolean"
    )
    model = url_filter.train(rare_hosts_df.union(unrelated_df))
    classified_df = url_filter.classify_pages(
        create_pages_df(spark, [f"http://{host}/99" for host in host_labels]), [], model
    )
    assert collect_rows(classified_df, "host", "verdict") == [
        ("fyhgcf.test", ALLOW),
        ("qxzjwq.test", BLOCK),
    ]


@pytest.mark.parametrize("max_context, max_grams", [(6, 0), (7, 300)])
def test_ngram_broadcast_limit_does_not_change_results(spark, max_context, max_grams):
    rows = [
        (f"http://{word}.test/{n % 9}", n % 200 < 70)
        for n, word in enumerate(WORDS[:600])
    ]
    train_df = create_local_df(spark, rows, "url string, rejected boolean")
    pages_df = create_pages_df(
        spark, [*URL_RULE_CASES, *URL_RULE_CASES, *(url for url, _ in rows[::7])]
    )
    default_model = url_filter.train(train_df, max_context)
    capped_model = url_filter.train(train_df, max_context, max_grams=max_grams)
    assert all(len(model.grams) <= max_grams for model in capped_model.models.value)
    expected, actual = (
        sorted(url_filter.classify_pages(pages_df, [], model).collect())
        for model in (default_model, capped_model)
    )
    assert actual == expected


def test_probabilities_are_calibrated(spark):
    rng = random.Random(1)
    rejection_rates = {"maple": 0.1, "quartz": 0.7}
    rows = [
        (f"http://{name}.test/{n}", rng.random() < rate)
        for name, rate in rejection_rates.items()
        for n in range(4000)
    ]
    model = url_filter.train(
        create_local_df(spark, rows, "url string, rejected boolean"), min_count=200
    )
    classified_df = url_filter.classify_pages(
        create_pages_df(spark, [url for url, _ in rows]), [], model
    )
    means = collect_rows(classified_df.groupBy("host").avg("block_probability"))
    assert [mean for _, mean in means] == pytest.approx(
        list(rejection_rates.values()), abs=0.06
    )


def test_blocks_nothing_without_rejected_examples(spark):
    classified_df = url_filter.classify_pages(
        create_pages_df(spark, ["http://a.org/", "http://b.net/"]), URL_RULES
    )
    assert (
        collect_rows(classified_df, "verdict", "block_probability")
        == [(ALLOW, 0.0)] * 2
    )
    assert url_filter.classify_pages(create_pages_df(spark, []), URL_RULES).count() == 0
