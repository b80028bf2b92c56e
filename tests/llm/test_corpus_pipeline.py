"""The corpus pipeline from documents to token ids, on made-up documents and labels."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(21)

    def text(n=60):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    toxic = [int(i % 4 == 0) for i in range(400)]
    texts = [text() + " grobnik" * t for t in toxic]  # a made-up insult marks the toxic ones
    texts += [texts[1], texts[2] + " end", "password=abcdef123456 " + text(), None, ""]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    left = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and not [i for i in left if i < 400 and toxic[i]] and len(left) >= 300
    single = corpus_pipeline.drop_near_copies(spark, clean, str(tmp_path))
    assert left - {r.doc_id for r in single.collect()} == {400, 401}
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()}
    assert masked[402].text.startswith("[secret] w") and masked[402].n_chars == len(masked[402].text) and masked[1].text == texts[1]

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} <= left - {400, 401} and all(r.exact and r.n_tokens == len(r.ids) for r in tokens if r.ids is not None)
