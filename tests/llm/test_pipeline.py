"""The corpus pipeline as a whole, on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, topic string, tokens string, copy int"
VOCABULARY = {"en": "the of and with this that from there which", "de": "der die und nicht ein ist auf sich dem"}


def text(seed: int, lang: str, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(VOCABULARY[lang].split())} {''.join(draw.choices('abcdefgh', k=6))}" for _ in range(n // 2))


def documents(spark, languages: bool = True):
    """120 different texts, a copy, a near copy, a text that repeats a passage, and texts without letters."""
    rows = [(i, text(i, ["en", "de"][i % 2]), ["en", "de"][i % 2], ["web", "books", None][i % 3]) for i in range(120)]
    first = rows[0][1].split()
    rows += [(200, rows[0][1], "en", "web"), (201, " ".join([*first[:-1], "changed"]), "en", "web")]
    rows += [(202, text(300, "en") + "\n\n" + " ".join(first[:30]), "en", "web"), (203, None, "en", None), (204, "", None, "web"), (205, "12 !?", "de", "web")]
    whole = [(i, value, lang if languages else None, source, len(value or ""), f"topic {i % 2}", f"own {i}", i) for i, value, lang, source in rows]
    return spark.createDataFrame(whole, SCHEMA).repartition(3)


def after(spark, docs, last: str) -> list:
    """Rows that leave the stage named ``last``."""
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        if name == last:
            break
        assert docs.columns == columns
    return docs.collect()


@pytest.mark.parametrize("languages", [True, False])
def test_stages_remove_copies_passages_and_texts_without_letters(spark, languages):
    rows = {r.doc_id: r for r in after(spark, documents(spark, languages), "substring dedup")}
    assert set(rows) == {*range(120), 202}
    assert rows[202].text == text(300, "en") + "\n\n" and rows[202].n_chars == len(rows[202].text)
    assert {r.lang for r in rows.values()} == ({"en", "de"} if languages else {None})


def test_mixing_leaves_columns_with_the_names_of_its_own_as_they_are(spark):
    docs = documents(spark)
    own = {r.doc_id: r for r in docs.collect()}
    drawn = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(drawn) > 90
    assert all(r == own[r.doc_id] for r in drawn)


def test_whole_run_encodes_what_is_left(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/some/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert len(rows) > 90 and {r.doc_id for r in rows} <= {*range(120), 202}
    assert all(r.decodes and r.n_tokens > 0 for r in rows)
    documents(spark).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
