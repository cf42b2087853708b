"""Test that `Clients` behaves the same whether backed by in-memory names or a DataFrame."""

import pytest

from campaignmart.clients import Clients
from tests.support import create_df, rows


@pytest.mark.parametrize("max_named", [2, 100])
def test_clients_supports_set_operations_and_filtering(spark, monkeypatch, max_named):
    monkeypatch.setattr("campaignmart.clients.MAX_NAMED", max_named)
    df = create_df(spark, "client string", [(name,) for name in "aabcdef"])
    clients = Clients.found_in(df.filter("client != 'f'"))
    assert (clients.names is None) == (max_named == 2)
    assert (list(clients), len(clients), "c" in clients, "f" in clients) == (
        list("abcde"),
        5,
        True,
        False,
    )
    assert (clients - ["a"], clients & ["a", "f"], clients | ["f"]) == (
        set("bcde"),
        {"a"},
        set("abcdef"),
    )
    assert clients.halves() == (set("ab"), set("cde"))
    assert clients and not clients - clients
    assert (clients.keep(df).count(), rows(clients.drop(df))) == (6, [("f",)])
