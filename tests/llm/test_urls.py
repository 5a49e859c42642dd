import random

import pytest

from insightmill.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from tests.llm.corpora import create_df, generate_text, with_conflicting_columns

# All URLs in this module are synthetic.
RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "shop.test", "/cart/"),
    UrlRule(ALLOW, "www.shop.test", "/cart/"),
    UrlRule(ALLOW, "tie.example"),
    UrlRule(BLOCK, "tie.example"),
]
CASES = [
    (
        "ftp://WWW.Shop.test/cart/1?/y#z",
        "www.shop.test",
        "/cart/1",
        "www.shop.test/cart/",
        ALLOW,
    ),
    ("http://a.b.shop.test/cart/", "a.b.shop.test", "/cart/", "shop.test/cart/", BLOCK),
    ("http://shop.test/Cart/", "shop.test", "/Cart/", "test/", ALLOW),
    ("http://myshop.test/cart/", "myshop.test", "/cart/", "test/", ALLOW),
    ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
    ("http://shop.test?u=http://x/cart/", "shop.test", "", None, ALLOW),
    ("http://shop.test:81/cart/", "shop.test:81", "/cart/", None, ALLOW),
    ("a\n://\u00c9X.test/b\nc://d", "\u00c9x.test", "/b\nc://d", "test/", ALLOW),
    (
        "http://long.test/" + "p" * 300_000,
        "long.test",
        "/" + "p" * 300_000,
        "test/",
        ALLOW,
    ),
    ("shop.test/cart/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        create_df(spark, "pages", [(None, case[0]) for case in CASES * 2])
    )
    classified_df = filter_urls(
        pages, train_url_model(create_labelled_df(spark, [])), RULES
    )
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "key"
    ).collect()
    assert list(map(tuple, rows)) == [(*case, "own key") for case in CASES * 2]


def test_model_generalises_to_unseen_hosts_and_distinguishes_host_from_path(spark):
    rng, rows = random.Random(0), []
    for seed in range(900):
        site, page = generate_text(seed, 2).split()
        host, path, blocked = rng.choice(
            [(site, page, False)] * 5
            + [(site, f"casino/{page}", False)]
            + [(f"{site}casino", page, True), (site, f"buy-pills/{page}", True)]
        )
        rows.append((f"https://{host}.example/{path}", blocked))
    model = train_url_model(
        create_labelled_df(spark, [*rows[:600], (None, True), ("x://y", None)])
    )
    predictions = filter_urls(create_labelled_df(spark, rows[600:]), model).collect()
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in predictions)
        / len(predictions)
        > 0.98
    )


@pytest.mark.parametrize(("blocked", "verdict"), [(True, BLOCK), (False, ALLOW)])
def test_single_class_training_data_yields_constant_verdict(spark, blocked, verdict):
    model = train_url_model(
        create_labelled_df(spark, [("http://a.example/b", blocked)])
    )
    pages = create_df(spark, "pages", [(1, "ftp://other/"), (2, None)])
    assert {row.verdict for row in filter_urls(pages, model).collect()} == {verdict}
