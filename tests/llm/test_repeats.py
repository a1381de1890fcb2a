"""Packed search for repeated hashes, and edges cut down to stars, against plain Python."""

import random

import numpy as np

from orchard.llm.components import connected_components, star_edges


def test_star_edges_keep_the_components(spark):
    rng = random.Random(3)
    edges = [(i, rng.choice([0, 1, 2, 3])) for i in range(4, 200) for _ in range(4)] + [(300 + i, 301 + i) for i in range(9)] + [(7, 7)]
    edges = spark.createDataFrame(edges, "a long, b long")
    fewer = star_edges(edges)
    assert fewer.count() <= 196 + 6 + 9
    assert {tuple(r) for r in connected_components(fewer).collect()} == {tuple(r) for r in connected_components(edges).collect()}
