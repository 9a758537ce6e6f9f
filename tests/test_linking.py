"""Tests for account linking and fuzzy duplicate detection. All personal data is synthetic."""

import random

import pytest

from shoplens.operators.combining import create_literal_table
from shoplens.operators.components import connected_components
from shoplens.operators.linking import fuzzy_duplicate_users, linked_accounts
from tests.support import force_large_table_paths, assert_rows, user, user_table


@pytest.mark.parametrize("rows_per_task", [40, 10_000])
def test_chain_and_star_graphs_each_form_one_component(spark, rows_per_task):
    nodes = random.Random(9).sample(range(-(10**12), 10**12), 400)
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    with force_large_table_paths(spark, rows_per_task):
        components_df = connected_components(
            create_literal_table(spark, edges, "src bigint, dst bigint")
        )
    nodes_by_component = {}
    for node, component_id in components_df.collect():
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_links_accounts_only_on_valid_emails_and_phones(spark):
    contacts = [
        (5, "a@shop.example", "1"),
        (3, "a@shop.example", None),
        (3, None, "2"),
        (9, "A@shop.example", "2"),
        (6, "no-at-sign", ""),
        (7, "no-at-sign", ""),
        (8, None, "a@shop.example"),
        (None, "b@shop.example", "1"),
        (1, "b@shop.example", None),
    ]
    rows = [
        user(n, id=user_id, email=email, phone_number=phone)
        for n, (user_id, email, phone) in enumerate(contacts)
    ]
    assert_rows(
        linked_accounts(user_table(spark, rows)),
        [(3, 3, 3), (5, 3, 3), (9, 3, 3), (6, 6, 1), (7, 7, 1), (8, 8, 1), (1, 1, 1)],
    )


def test_fuzzy_matching_groups_only_spelling_variants_of_same_person(spark):
    same_person = [
        ("zoe_k", "Zoé Kim", "zoe@shop.example"),
        ("ZOE_K", "Zoé  Kim　", "ｚoe@shop.example "),
        ("zoe_k", "Zoé Kim", "zeo@shop.example"),
        ("zoe_k", "Zoé Kimm", "zoe@shop.example"),
        ("zoe-k", "Zoé Kim", "zoe@shop.example"),
        ("zoe_k", "Zoé Kim", "zoeshop.example"),
        ("zoe_k", None, "zoe@shop.example"),
        ("zoe_k", "Zoé Kim", "zoe@shop.example"),
    ]
    other_users = [
        ("zoe_k2", "Zoé Kim", "zoe2@shop.example"),
        ("zoe_k", "Zoé Kim", "someone.else@shop.example"),
        ("twice", "Exact Copy", "twice@shop.example"),
        ("twice", "Exact Copy", "twice@shop.example"),
        (None, None, None),
        (None, " ", ""),
        (None, "Zoé Kim", None),
    ]
    rows = [
        user(n, user_name=user_name, fullname=fullname, email=email)
        for n, (user_name, fullname, email) in enumerate(same_person + other_users)
    ]
    duplicates_df = fuzzy_duplicate_users(user_table(spark, rows))
    assert_rows(
        duplicates_df.select("row_order", "person", "n_spellings"),
        [(n, 0, 7) for n in range(8)],
    )
