"""The search for similar texts ends soon, even if many texts share a passage but aren't similar."""

from __future__ import annotations

from tracefold.llm import similar_texts


def test_a_shared_passage_does_not_prolong_the_search(spark, monkeypatch):
    # Made-up texts: 80 of their 100 shingles are common to all. The last text is a near copy of the first.
    passage = " ".join(f"common{i}" for i in range(84))
    texts = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(20)) for n in range(120)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rounds, compare = [], similar_texts.similar_pairs
    monkeypatch.setattr(similar_texts, "similar_pairs", lambda *args: rounds.append(1) or compare(*args))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_groups(docs).collect()}
    assert got == {**{i: (100, i) for i in range(120)}, 120: (101, 0)}
    assert len(rounds) <= 2
