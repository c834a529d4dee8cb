"""Who buys again: hand-computed cases and the laws of the return model.  All persons and orders are made up."""

import math

import pytest
from builders import customer, item, order, payment, product, table, ts

from basketry import jobs
from basketry.operators.publish import read_published
from basketry.plans import  return_model
from basketry.plans.orders import order_fact


def exact_fact(spark, buys):
    """Sales fact of (order, person, time, amount paid, delivery time) rows."""
    return order_fact(table(spark, "order_headers", [order(o, bought=at, delivered=done) for o, _, at, _, done in buys]),
                      table(spark, "order_customers", [customer(f"c-{o}", p) for o, p, *_ in buys]),
                      table(spark, "order_items", [item(o, 1, 1) for o, *_ in buys]),
                      table(spark, "order_payments", [payment(o, v) for o, _, _, v, _ in buys]), totals="exact")


def _log_loss(rows, chance):
    return -sum(math.log(max(chance(r) if r.retornou else 1 - chance(r), 1e-15)) for r in rows) / len(rows)


def test_return_model_beats_the_overall_share(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    first = jobs.run_churn_model(spark, folder)
    rows = first.collect()
    train, test = ([r for r in rows if r.conjunto == part] for part in ("treino", "teste"))
    share = sum(r.retornou for r in train) / len(train)
    assert 0.15 <= len(test) / len(rows) <= 0.25 and len({r.customer_unique_id for r in rows}) == len(rows)
    assert abs(sum(r.probabilidade for r in train) / len(train) - share) < 0.01
    for part in (train, test):
        assert _log_loss(part, lambda r: r.probabilidade) <= _log_loss(part, lambda r: share)
    assert sorted(jobs.run_churn_model(spark, folder).collect()) == sorted(rows)
    today = read_published(spark, jobs.gold_root(spark, folder), "return_probability")
    assert today.count() == jobs.run_rfm_features(spark, folder).where("last_purchase is not null").count()
    assert today.where("probabilidade between 0 and 1").count() == today.count()


@pytest.mark.parametrize("outcome", [True, False])
def test_return_model_of_one_outcome(spark, outcome):
    people = spark.createDataFrame([(1, 1, 3, 0, outcome), (2, 5, 3, 1, outcome)], [*return_model.FEATURES, "retornou"])
    weights = return_model.fit(people)
    assert {r[0] for r in people.select(return_model.probability(weights)).collect()} == {float(outcome)}


def test_features_know_nothing_of_later_days(spark):
    fact = exact_fact(spark, [("o1", "a", "2018-01-01 00:00:00", 3, "2018-02-20 00:00:00"), ("o2", "a", "2018-03-01 00:00:00", 500, None)])
    bought = return_model.purchases(fact)
    assert tuple(return_model.features(bought, ts("2018-02-01")).first()) == ("a", 1, 1, 2, 0)
    assert tuple(return_model.features(bought, ts("2018-02-21")).first()) == ("a", 1, 1, 2, 1)
    assert tuple(return_model.features(bought, ts("2018-03-01")).first()) == ("a", 0, 2, 8, 1)
