"""The best client found by rules on all clients at once, against the fit of every pair."""

import random

import numpy as np
import pytest

from leadmill.operators import matching
from leadmill.operators.matching import ProfileSet
from leadmill.operators.prepare import active_profiles
from leadmill.sources.tables import open_tables


@pytest.mark.parametrize("n_clients", [1, 7, 400])
def test_best_equals_the_highest_fit(n_clients):
    draw = random.Random(n_clients)
    words = [f"w{i}" for i in range(40)] + ["roof repair"]
    some = lambda n: draw.sample(words, draw.randint(0, n))
    clients = ProfileSet([(3 * i + 1, f"n{i}", draw.choice([*words, "", None]), draw.choice(["york", "", None]), draw.choice(["toronto, york", ""]),
                           draw.choice([0, 100]), draw.choice([50, 900]), some(3), some(3), some(3), some(2)) for i in range(n_clients)])
    texts = lambda: [" ".join(draw.choices(words, k=draw.randint(0, 6))) for _ in range(300)]
    leads = texts(), [draw.choice(["York", "Toronto", ""]) for _ in range(300)], texts(), np.array(draw.choices([-5, 0, 100, 700], k=300))
    _, fit, _, *rules = clients.score(*leads)
    _, best, best_fit, *met = clients.best(*leads)
    rows = np.arange(300)
    assert (best == fit.argmax(axis=1)).all() and (best_fit == fit[rows, best]).all()
    assert all((a == b[rows, best]).all() for a, b in zip(met, rules))


def test_leads_go_to_python_once_for_all_clients(spark, root, monkeypatch):
    monkeypatch.setattr(matching, "PROFILES_PER_SLICE", 3)
    tables = open_tables(spark, root)
    leads = tables.leads.select("id", "category", "city", "context", "budget")
    plan = matching.best_client(leads, active_profiles(tables.client_profiles), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
