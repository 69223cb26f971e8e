"""What the graph operators store between rounds: numbers for edges, and each name once."""

from __future__ import annotations

from pathlib import Path

import pytest

from eventlake.operators import graph
from eventlake.session import shared_dir


@pytest.mark.parametrize("operator", [graph.actor_repo_components, graph.influence])
def test_names_are_stored_once_however_many_edges(spark, operator):
    # Made-up names of 2,000 characters: 20 actors that all act on the same 20 repositories.
    fact = spark.createDataFrame([(f"{a:02}" * 1000, f"{r:02}" * 1000) for a in range(20) for r in range(20)],
                                 "actor_login string, repo_name string")

    def stored() -> int:
        return sum(file.stat().st_size for file in Path(shared_dir(spark).removeprefix("file:")).rglob("rdd-*/part-*"))

    before = stored()
    assert operator(fact).count() == 40
    assert stored() - before < 5 * 40 * 2000
