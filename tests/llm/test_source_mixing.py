"""Source weights, passes and token budgets on small tables."""

import math
from collections import Counter, defaultdict

import pytest

from folio.llm.source_mixing import mix_sources


def corpus(spark):
    rows = [(i, "big", "a b c d " * 5) for i in range(1000)]
    rows += [(2000 + i, "small", "x y " * (1 + i % 7)) for i in range(300)]
    rows += [(3000 + i, None, "n\tn") for i in range(400)]
    return spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, source string, text string, mix_plan string")


def test_passes_reach_the_weights(spark):
    found = mix_sources(corpus(spark), max_passes=2.5).collect()
    uses, tokens = Counter(r.doc_id for r in found), defaultdict(int)
    for r in found:
        tokens[r.source] += len(r.text.split())
        assert 0 <= r.mix["place"] < 1 and r.mix_plan == "kept"
    assert len(uses) == 1700 and set(uses.values()) <= {1, 2, 3}
    weights = {r.source: r.mix["target_weight"] for r in found}
    assert math.isclose(sum(weights.values()), 1)
    # The smallest source is used 2.5 times; a budget is missed by less than one text.
    assert abs(tokens[None] - 2.5 * 800) <= 2
    for source in weights:
        assert abs(tokens[source] - weights[source] / weights["big"] * tokens["big"]) <= 14
    early = Counter(r.source for r in found if r.mix["place"] < 0.25)
    assert all(abs(early[s] / Counter(r.source for r in found)[s] - 0.25) < 0.06 for s in weights)


def test_entropy_target(spark):
    found = mix_sources(corpus(spark), max_passes=None, min_entropy=0.7).collect()
    weights = {r.source: r.mix["target_weight"] for r in found}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.7, abs=1e-4)


def test_odd_rows(spark):
    rows = [(1, "a", None), (2, "a", ""), (None, "b", "x"), (3, "b", "y"), (3, "b", "y")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in found).keys() == set(rows)
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_passes=None)
