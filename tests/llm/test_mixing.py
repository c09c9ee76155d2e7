import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from orderloom.llm import mixing, queries, runtime, settings
from orderloom.llm.mixing import MixtureLevel, MixtureRecipe, mix_sources
from tests.llm.corpora import make_documents_df, edge_case_rows

LEVELS = (
    MixtureLevel("lang", {"aa": 3, "never": 0}),
    MixtureLevel("source", {"hot": 0.5, "s1": 4}),
)


def water_fill(available_tokens, levels, budget, epochs):
    """Compute each leaf's exact token budget by bisecting on the fill rate at every node."""
    if not levels:
        return {(): budget}
    children = defaultdict(dict)
    for (name, *subpath), token_count in available_tokens.items():
        children[name][tuple(subpath)] = token_count

    def allocate(rate):
        weights = {
            name: levels[0].weights.get(name, levels[0].default) for name in children
        }
        return {
            n: min(epochs * sum(children[n].values()), rate * weights[n])
            for n in children
        }

    low, high = 0, 1e12
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(allocate(mid).values()) < budget else (low, mid)
    return {
        (name, *path): tokens
        for name, child_budget in allocate(high).items()
        for path, tokens in water_fill(
            children[name], levels[1:], child_budget, epochs
        ).items()
    }


@pytest.mark.parametrize("tokens", [900, 30_000, 10**7])
def test_leaf_budgets_are_filled_in_epoch_order(spark, nothing_is_small, tokens):
    rng = random.Random(0)
    rows = edge_case_rows()
    for n in range(300):
        leaf = rng.choice(["bb", "cc", "never"]), rng.choice(["hot", "hot", "s1", "s2"])
        rows.append((1000 + n, "word " * rng.randint(1, 40), *leaf))
    available_tokens = Counter()
    for _, text, *leaf in rows:
        available_tokens[tuple(leaf)] += len((text or "").encode().split())

    rows_by_leaf = defaultdict(list)
    for row in mix_sources(
        make_documents_df(spark, rows), MixtureRecipe(LEVELS, tokens, max_epochs=3)
    ).collect():
        rows_by_leaf[row.lang, row.source].append(row)

    expected_budgets = water_fill(available_tokens, LEVELS, tokens, epochs=3)
    assert rows_by_leaf.keys() == {
        leaf for leaf, budget in expected_budgets.items() if budget > 0.5
    }
    assert sum(
        leaf_rows[0].leaf_budget for leaf_rows in rows_by_leaf.values()
    ) == round(sum(expected_budgets.values()))
    for leaf, leaf_rows in rows_by_leaf.items():
        budget = leaf_rows[0].leaf_budget
        assert abs(budget - expected_budgets[leaf]) <= 2
        epoch_tokens, doc_tokens = Counter(), Counter()
        for row in leaf_rows:
            epoch_tokens[row.epoch] += row.n_tokens
            doc_tokens[row.epoch, row.doc_id, row.text] += row.n_tokens
        full_epochs = budget // available_tokens[leaf]
        assert all(
            epoch_tokens[epoch] == available_tokens[leaf]
            for epoch in range(full_epochs)
        )
        assert max(epoch_tokens) <= min(full_epochs, 2)
        assert budget <= epoch_tokens.total() < budget + max(doc_tokens.values())


def test_unused_budget_is_reallocated_to_siblings_first(spark):
    leaf_sizes = {("x", "scarce"): 10, ("x", "ample"): 200, ("y", "ample"): 900}
    rows = [
        (n, "word", *leaf) for leaf, count in leaf_sizes.items() for n in range(count)
    ]
    for tokens, expected in ((200, [10, 90, 100]), (600, [10, 200, 390])):
        mixed_df = mix_sources(
            make_documents_df(spark, rows),
            MixtureRecipe([MixtureLevel("lang"), MixtureLevel("source")], tokens),
        )
        assert Counter((r.lang, r.source) for r in mixed_df.collect()) == dict(
            zip(leaf_sizes, expected)
        )


def test_full_budget_is_split_evenly_across_many_equal_weight_siblings(
    spark, nothing_is_small
):
    sizes = {f"host{n}": (2, 9, 9, 40)[n % 4] for n in range(4000)}
    rows = [(n, "word " * sizes[host], "aa", host) for n, host in enumerate(sizes)]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), MixtureRecipe(LEVELS, tokens=18_001)
    )
    budgets = dict(mixed_df.select("source", "leaf_budget").collect())
    assert sum(budgets.values()) == 18_001
    assert all(
        budgets[host] in ((2,) if size == 2 else (5, 6)) for host, size in sizes.items()
    )


def test_sample_is_deterministic_per_seed_and_larger_budget_gives_superset(spark):
    documents_df = make_documents_df(
        spark, [(n, "word", "aa", "s1") for n in range(400)]
    )
    recipe = MixtureRecipe(LEVELS, tokens=100)

    def sample_doc_ids(df, **overrides):
        return {
            row.doc_id
            for row in mix_sources(df, replace(recipe, **overrides)).collect()
        }

    baseline_ids = sample_doc_ids(documents_df)
    assert baseline_ids < sample_doc_ids(documents_df.repartition(7), tokens=101)
    assert len(baseline_ids & sample_doc_ids(documents_df, seed=1)) < 50


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(make_documents_df(spark, []), MixtureRecipe(LEVELS)).collect() == []
    )
    assert (
        mix_sources(
            make_documents_df(spark, [(1, None), (2, " ")]), MixtureRecipe(LEVELS, 10)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"aa": -1})


def test_sample_mixture_matches_domain_weights_without_python_udfs(
    spark, large_shop, monkeypatch
):
    intermediate_dfs = []

    def spy_store(rows):
        intermediate_dfs.append(rows)
        return runtime.store(rows)

    monkeypatch.setattr(mixing, "store", spy_store)
    mixed_df = queries.source_mixture(spark, large_shop)
    tokens = dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(settings.MIXTURE.levels[0].weights, abs=0.01)
    for df in (*intermediate_dfs, mixed_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
        )
