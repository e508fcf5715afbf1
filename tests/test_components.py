import random

from almoner.operators import network
from almoner.operators.components import connected_components
from almoner.plans.reports import volunteer_network_rank
from tests.support.compare import assert_matches_sql


def test_long_chain_and_star_each_form_one_component(spark):
    node_ids = random.Random(0).sample(range(-5000, 5000), 1502)
    chain = node_ids[:1000]
    star = node_ids[1000:1500]
    pair = node_ids[1500:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], leaf) for leaf in star)]
    edges += [tuple(pair), tuple(reversed(pair)), (9999, 9999)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {
        node: min(component) for component in (chain, star, pair) for node in component
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_salting_edges_does_not_change_scores(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(network, "LINKS_PER_LANE", 3)
    scores_df = volunteer_network_rank(spark, awkward_dir)
    assert_matches_sql(scores_df, volunteer_network_rank, awkward_dir)
