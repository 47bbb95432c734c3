"""Links among vectors that crowd together, held against a comparison of all pairs."""

import numpy as np

from encore.llm import vector_dedup


def test_dense_groups_beside_looser_ones(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 15)  # so that cores fill several blocks
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(3, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    spread = [(0, 90, 0.05), (1, 40, 0.14), (2, 40, 0.2)]  # the first lies in a core, the last hardly links
    groups = [centres[i] + chance.normal(size=(n, 32)) * width / np.sqrt(32) for i, n, width in spread]
    vectors = np.vstack([*groups, groups[0][:5], groups[0][:5] * 3, chance.normal(size=(60, 32))])
    labels = chance.integers(0, 2, len(vectors))
    rows = [(int(i), int(label), vector.tolist()) for i, (label, vector) in enumerate(zip(labels, vectors))]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>")).collect()

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    reached = np.arange(len(vectors))
    for _ in vectors:
        reached = np.minimum(reached, np.where(linked, reached, len(vectors)).min(axis=1))
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {
        i: (int(linked[i].sum()), int(reached[i])) for i in range(len(vectors))}
