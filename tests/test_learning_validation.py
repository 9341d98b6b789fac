"""The country classifier on texts it has not seen, and the rules that posts are checked against."""

from __future__ import annotations

from datetime import datetime

from geocorpus.operators import learning as LR
from geocorpus.operators import validation as V
from geocorpus.schemas import POSTS


def test_classifier_is_right_on_held_out_texts(spark):
    """Made-up texts whose words tell the label."""
    rows = [("A", k, f"{'monsoon delhi' if k % 2 else 'snow oslo'} word{k % 17}", float(k % 2)) for k in range(400)]
    train, test = LR.split_by_hash(spark.createDataFrame(rows, "file_name string, tweet_id bigint, text string, label double"))
    assert train.count() + test.count() == 400 and test.count() > 40
    assert LR.held_out_accuracy(LR.fit_country_classifier(train), test) > 0.95


def test_each_broken_rule_is_reported(spark):
    """Made-up posts, each with its own fault."""
    def post(seq, tweet_id, author, mentions):
        return ("A", seq, tweet_id, datetime(2020, 2, 1), 1, None, author, None, None, mentions)

    good = ("in", None, None, None)
    posts = [post(0, 1, good, [good]), post(1, None, good, []), post(2, 2, None, [good]), post(3, 3, good, None), post(4, 4, good, [None]),
             post(5, 5, ("in\n", None, None, None), []), post(6, 6, good, [("IN", None, None, None)])]
    found = {(r.seq, r.rule) for r in V.violations(spark.createDataFrame(posts, POSTS)).collect()}
    assert found == {(1, "null_id"), (2, "null_user_location"), (3, "null_tweet_locations"), (4, "null_tweet_locations"),
                     (5, "bad_country_code"), (6, "bad_country_code")}
