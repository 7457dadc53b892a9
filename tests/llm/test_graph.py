import random

import numpy as np

from recordlake.llm.graph import propagate_min_labels, with_component_min
from tests.builders import frame, collect_as_dict
from tests.llm.corpora import reference_connected_components


def make_chain_star_and_pair_edges():
    nodes = random.Random(0).sample(range(400), 400)
    chain = list(zip(nodes[:150], nodes[1:150]))
    star = [(nodes[150], leaf) for leaf in nodes[150:250]]
    return chain + star + list(zip(nodes[250:300], nodes[300:350]))


def test_edges_can_be_added_incrementally():
    min_labels = np.arange(400)
    edges = make_chain_star_and_pair_edges()
    for batch in np.array_split(np.array(edges), 5):
        min_labels = propagate_min_labels(*batch.T, min_labels)
    assert dict(enumerate(min_labels)) == reference_connected_components(
        range(400), edges
    )


def test_components_are_independent_of_partitioning(either_spark):
    edges = make_chain_star_and_pair_edges()
    nodes_df = frame(
        either_spark, "node bigint, first bigint", [(-n, n) for n in range(400)]
    )
    components_df = with_component_min(
        nodes_df,
        frame(either_spark, "a bigint, b bigint", [(-a, -b) for a, b in edges]),
    )
    assert collect_as_dict(
        components_df, "first", "group_first"
    ) == reference_connected_components(range(400), edges)
