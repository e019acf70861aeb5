from pyspark.sql.functions import col, lit

from riskloom.llm.queries import URL_RULES, url_verdicts
from riskloom.llm.url_filter import classify_urls
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.support import make_table

PAGE_SCHEMA = "page_id long, url string, bad boolean"
LONG_PATH = "/a" * 5000

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.NET/en/1?q=/x#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net?to=/en/", "example.net", "", None, "allow"),
    (
        "http://a.example.com/de/x#://org/fr/",
        "a.example.com",
        "/de/x",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("x://org/fr/\n1", "org", "/fr/\n1", "org/fr/", "allow"),
    ("http://ÉCOLE.internet/", "École.internet", "/", None, "allow"),
    ("http://example.com" + LONG_PATH, "example.com", LONG_PATH, None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_rules_handle_edge_cases_and_duplicate_rows(spark):
    pages = with_conflicting_columns(
        make_table(spark, [(None, url, None) for url, *_ in CASES * 2], PAGE_SCHEMA)
    )
    pages = pages.withColumns(
        dict.fromkeys(["host", "verdict", "segments"], lit("extra"))
    )
    classified_df = classify_urls(pages, URL_RULES, keep=pages.columns).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert to_sorted_tuples(classified_df.collect()) == to_sorted_tuples(CASES * 2)


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    labelled = [
        *(
            (f"/{section}/{n}", True)
            for section in ("deals", "offers", "sale")
            for n in range(3)
        ),
        *((f"/news/{n}", False) for n in range(40)),
        *((f"/forum/{n}", n < 4) for n in range(8)),
        *((f"/news/by/{letter * 3}", True) for letter in "abcdefghijkl"),
        ("/once/1", True),
    ]
    expected = {
        "http://shop.test/deals/99.html": ("/{deals..sale}/*", "block"),
        "http://shop.test/forum/99": ("/forum/*", "allow"),
        "http://shop.test/news/99": ("/{forum..news}/*", "allow"),
        "http://shop.test/news/by/zed": ("/{forum..news}/by/*", "block"),
        "http://shop.test/once/2": ("/once/*", "allow"),
        "http://other.test/deals/99": ("/deals/*", "allow"),
    }
    labelled += [(f"/news/{n}", False) for n in range(100, 200)]
    rows = [(0, f"http://shop.test{path}", is_bad) for path, is_bad in labelled] + [
        (1, url, None) for url in expected
    ]
    classified_df = classify_urls(
        make_table(spark, rows, PAGE_SCHEMA), bad=col("bad"), keep=["page_id", "url"]
    ).where("page_id = 1")
    assert {
        row.url: (row.template, row.verdict) for row in classified_df.collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_table(spark, [], PAGE_SCHEMA), URL_RULES).collect() == []


def test_url_verdicts_classifies_every_page_and_applies_longest_matching_rule(
    spark, data_dir
):
    rows = url_verdicts(spark, data_dir).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )
    for row in rows:
        host_rules = [
            rule for rule in URL_RULES if f".{row.host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        learned_verdict = "block" if row.purity >= 0.7 else "allow"
        assert (row.rule, row.verdict) == (
            (rule.name, rule.verdict) if rule else (None, learned_verdict)
        )
