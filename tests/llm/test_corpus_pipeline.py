"""The pipeline's stages one after the other on a small table."""

import random

import corpus_pipeline


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_stages(spark, scratch):
    rng = random.Random(5)
    passage = sentence(rng, 60)
    clean = [f"{sentence(rng, 80)}\n{sentence(rng, 20)}" for _ in range(10)]
    texts = dict(enumerate(clean))
    texts[20] = clean[0] + " end"
    texts[21] = "again and " * 50
    texts[22] = None
    texts[30], texts[31] = (f"{sentence(rng, 70)} {passage} {sentence(rng, 70)}" for _ in range(2))
    rows = [(i, t, "en", f"src{i % 3 and 1}", len(t or "")) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")

    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{len(after)}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.dtypes == [tuple(c.split()) for c in columns.replace("long", "bigint").split(", ")]
        after[name] = {r.doc_id: r for r in docs.collect()}
    assert after["quality rules"].keys() == texts.keys() - {21, 22}
    assert after["near-duplicates"].keys() == texts.keys() - {20, 21, 22}
    cut = after["repeated passages"]
    assert all(cut[i].text == texts[i] for i in (*range(10), 30))
    assert cut[31].text == texts[31].replace(f" {passage} ", " ") and cut[31].n_chars == len(cut[31].text)
    assert after["source mixing"].keys() == cut.keys()

    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} == cut.keys()
    assert all(r.n_tokens == len(r.ids) and r.ids[-1] == 2 for r in result)
