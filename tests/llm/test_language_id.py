from insightmill.llm import jobs
from insightmill.llm.corpus import read_corpus
from insightmill.llm.language_id import (
    identify_language,
    filter_identified_language,
    learn_dictionaries,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_docs, tmp_path
):
    docs_by_id = {doc["doc_id"]: doc for doc in sample_docs}

    def predict(hidden=()):
        rows = [
            (doc_id, doc["text"], "xx" if doc_id in hidden else doc["lang"])
            for doc_id, doc in docs_by_id.items()
        ]
        return jobs.document_languages(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()

    rows = predict()
    held_out = [row for row in rows if row.held_out]
    held_out_correct = {
        row.doc_id: row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in held_out
    }
    assert (
        len(held_out_correct) > 150
        and sum(held_out_correct.values()) / len(held_out_correct) > 0.97
    )
    long_doc_kept_flags = [
        row.kept for row in rows if len(docs_by_id[row.doc_id]["text"].split()) >= 50
    ]
    assert sum(long_doc_kept_flags) / len(long_doc_kept_flags) > 0.995
    assert to_multiset(predict(hidden=held_out_correct)) == to_multiset(rows)


def test_only_texts_without_letters_are_undetermined(spark, sample_dir):
    dictionaries = learn_dictionaries(read_corpus(spark, sample_dir, "documents"))
    docs = create_df(spark, "documents", enumerate(EDGE_CASE_TEXTS))
    rows = identify_language(docs, dictionaries).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for doc_id, lang, score, is_kept in rows:
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert lang in dictionaries and 0 <= score <= 1
        else:
            assert (lang, score, is_kept) == ("und", 0, False)


def test_scores_full_text_and_rejects_ambiguous_documents(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    dictionaries = {"a": text_a.encode(), "b": text_b.encode()}
    texts = [f"{text_a} " * 10 + f"{text_b} " * 100, generate_text(3, 600), text_a]
    docs = with_conflicting_columns(create_df(spark, "documents", enumerate(texts)))
    predictions = identify_language(docs, dictionaries).collect()
    assert [row.lang_pred if row.kept else None for row in predictions] == [
        "b",
        None,
        "a",
    ]
    assert to_multiset(filter_identified_language(docs, dictionaries)) == to_multiset(
        docs.filter("doc_id != 1")
    )


def test_handles_ties_single_language_and_no_dictionaries(spark):
    docs = create_df(spark, "documents", [(None, "some words")])
    for dictionaries, expected in [
        ({"b": b"words", "a": b"words"}, ("a", 0, False)),
        ({"a": b"x"}, ("a", 1, True)),
        ({}, ("und", 0, False)),
    ]:
        assert tuple(identify_language(docs, dictionaries).first()) == (None, *expected)


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(spark):
    rows = [(n, generate_text(n, 300), "a") for n in range(50)] + [
        (50, "x" + " 1" * 900, "b")
    ]
    rows += [(51, None, "c"), (52, "123", "d"), (53, "words", None)]
    dictionaries = learn_dictionaries(
        create_df(spark, "documents", rows), excerpts=4, excerpt_chars=100
    )
    assert (
        dictionaries["b"] == b"x"
        and set(dictionaries) == {"a", "b"}
        and len(dictionaries["a"]) <= 404
    )
    assert (
        learn_dictionaries(create_df(spark, "documents", rows[::-1] * 2), 4, 100)
        == dictionaries
    )


def test_max_languages_caps_dictionary_count_with_noisy_labels(spark):
    rows = [(n, generate_text(n, 60), "z") for n in range(3)]
    rows += [(n, generate_text(n, 60), f"stray {n}") for n in range(10, 40)]
    rows += [(n, "123", "numbers") for n in range(40, 50)]
    docs = create_df(spark, "documents", rows)
    dictionaries = learn_dictionaries(docs, max_languages=2)
    assert set(dictionaries) == {"z", "stray 10"}
    assert dictionaries["z"] == learn_dictionaries(docs)["z"]
    assert identify_language(docs, dictionaries).count() == len(rows)
