import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallycast.llm import simhash
from tallycast.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import collect_by_id, make_df, edge_case_rows, generate_text

FINGERPRINTS_SCHEMA = pa.schema({"node": pa.int64(), "simhash": pa.int64()})


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    hashes = np.array(list(counts), np.uint64)
    weights = np.array(list(counts.values()))
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * weights[hashes >> bit & 1 == 1].sum() > len(shingles)
    )


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_edges(fingerprints, radius):
    return [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if a < b and (x ^ y).bit_count() <= radius
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_text(0, 400).split()
    rows = edge_case_rows()
    for i in range(200, 320):
        edited = list(original)
        edited[rng.randrange(400)] = f"edit{i}"
        rows.append((i, " ".join(edited)))
    fingerprints = [
        (row[0], reference_fingerprint(row[1])) for row in rows if row[0] is not None
    ]
    component_ids = reference_components(
        [doc_id for doc_id, _ in fingerprints], brute_force_edges(fingerprints, 2)
    )

    actual = simhash.find_near_duplicate_groups(make_df(spark, rows)).collect()

    assert sorted(
        (row.doc_id, row.simhash % 2**64, row.component_id) for row in actual
    ) == sorted((doc_id, bits, component_ids[doc_id]) for doc_id, bits in fingerprints)
    assert component_ids[1] == component_ids[2] == 0
    assert (
        len({bits for doc_id, bits in fingerprints if component_ids[doc_id] == 200}) > 5
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_oversized_buckets_preserve_connected_components(spark, radius):
    rng = random.Random(1)
    values = {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(12):
        bits = rng.getrandbits(64)
        for _ in range(60):
            for bit_index in rng.sample(range(40, 64), rng.randint(1, 4)):
                bits ^= 1 << bit_index
            values.add(bits)
    fingerprints = list(enumerate(rng.sample(sorted(values), len(values))))
    signed_df = make_df(
        spark,
        [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints],
        FINGERPRINTS_SCHEMA,
    )

    edges = simhash.link_fingerprints(signed_df, radius, bucket_size=8).collect()

    nodes = range(len(fingerprints))
    assert reference_components(nodes, edges) == reference_components(
        nodes, brute_force_edges(fingerprints, radius)
    )


def test_tiles_with_distant_popcounts_are_skipped():
    fingerprints = np.random.default_rng(0).integers(
        0, 2**64, 16 * simhash.TILE_SIZE, np.uint64
    )
    compared = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for rows, columns in simhash.tile_pairs(fingerprints, fingerprints, 2):
        compared[np.ix_(rows, columns)] = True
    popcounts = np.bitwise_count(fingerprints).astype(np.int8)
    assert compared[abs(popcounts[:, None] - popcounts) <= 2].all()
    assert compared.mean() < 0.5


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(2).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            make_df(spark, edges, EDGE_SCHEMA), links_per_task=100
        ).collect()
    )
    assert roots == {node: 1000 for node in range(1001, 1300)} | {
        node: 0 for node in [*range(1, 300), 500]
    }


def test_drop_near_duplicates_keeps_min_id_per_group(spark):
    text = generate_text(3, 300)
    rows = [
        (5, text.upper()),
        (3, text),
        (3, text),
        (4, generate_text(4, 300)),
        (None, text),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_df(spark, rows).withColumn("kept", F.lit("mine"))
    )
    assert deduped_df.count() == 3
    assert collect_by_id(deduped_df, "kept") == {3: "mine", 4: "mine", None: "mine"}
