import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.llm.components import with_components
from tallyspan.llm.kernels.forest import build_star_edges
from tallyspan.settings import BLOCK_BYTES
from tests.llm.brute_force import connected_components
from tests.support import configured, make_df, rows


@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(-5, 30))))
def test_star_edges_map_nodes_to_component_roots(edges):
    nodes, roots = build_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = connected_components(range(-5, 31), edges)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        node: root for node, root in expected.items() if node != root
    }


def test_chains_and_hubs_exceeding_block_size(spark):
    ids = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:150], ids[1:151]),
        *((ids[160], neighbor) for neighbor in ids[161:380]),
        (ids[390], ids[390]),
    ]
    edges_df = make_df(
        spark, "a long, b long", [*edges, *edges[:9], (None, ids[0])]
    ).repartition(4)
    with configured(spark, {BLOCK_BYTES.key: 160}):
        actual = rows(
            with_components(make_df(spark, "id long", zip(ids)), "id", edges_df)
        )
    assert dict(actual) == connected_components(ids, edges)
