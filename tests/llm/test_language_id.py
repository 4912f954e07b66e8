"""Test language identification on held-out and edge-case texts."""

import random
import zlib
from statistics import mean

from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpora import create_documents_df, generate_text
from tests.tables import read_table_rows
from tilewright.llm import queries
from tilewright.llm.language_id import fit_filters, filter_identified_documents


def collect_predictions(spark, filters, texts) -> list:
    results = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", filters.predict(spark, "text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(results)]


def test_held_out_accuracy_on_stored_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.98
    )


def test_training_and_prediction_handle_edge_cases(spark):
    rng = random.Random(0)
    labelled = [
        (i, generate_text(rng, 200, lang), lang)
        for lang in ("aa", "bb")
        for i in range(20)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, generate_text(rng, 200, "cc"), None),
        *[labelled[0]] * 50,
    ]
    filters = fit_filters(create_documents_df(spark, labelled + edge_cases))
    texts = [
        None,
        "",
        "123 ?! ²",
        generate_text(rng, 3).upper(),
        generate_text(rng, 100_000, "bb"),
        generate_text(rng, 50, "cc"),
    ]
    *no_letter_preds, short_pred, long_pred, unknown_pred = collect_predictions(
        spark, filters, texts
    )
    assert no_letter_preds == [("und", 0.0)] * 3
    assert (short_pred[0], long_pred[0]) == ("aa", "bb") and min(
        short_pred[1], long_pred[1]
    ) > 0.9
    assert unknown_pred[0] in ("aa", "bb") and unknown_pred[1] < 0.05
    docs = create_documents_df(spark, enumerate(texts))
    identified_df = filter_identified_documents(docs, filters)
    assert identified_df.columns == docs.columns and values(
        identified_df, "doc_id"
    ) == {3: 1, 4: 1}


def test_sampling_ignores_order_and_duplicates_and_ties_break_alphabetically(spark):
    rng = random.Random(1)
    labelled = [
        (i, text, lang)
        for i in range(30)
        for text in [generate_text(rng, 20)]
        for lang in ("zz", "aa")
    ]
    filters = fit_filters(create_documents_df(spark, labelled, 1), texts_per_language=5)
    refitted_filters = fit_filters(
        create_documents_df(spark, labelled[::-1] + labelled[:9]), texts_per_language=5
    )
    assert (filters.masks == refitted_filters.masks).all()
    assert collect_predictions(spark, filters, ["takama"])[0][0] == "aa"


def test_saturated_filter_false_positives_do_not_bias_predictions_with_many_languages(
    spark,
):
    rng = random.Random(2)

    def generate_cjk_text(lang_index: int, n_letters: int) -> str:
        return "".join(
            chr(0x4E00 + 100 * lang_index + rng.randrange(3 if lang_index else 60))
            for _ in range(n_letters)
        )

    labelled = [
        (i, generate_cjk_text(i, 3000 if i else 1500), f"l{i:02}") for i in range(11)
    ]
    filters = fit_filters(create_documents_df(spark, labelled), slot_bits=12)
    assert filters.false_positive_rates[0] > 0.5
    *known_preds, unknown_pred = collect_predictions(
        spark, filters, [generate_cjk_text(i, 2000) for i in range(1, 12)]
    )
    assert [lang for lang, _ in known_preds] == [f"l{i:02}" for i in range(1, 11)]
    assert unknown_pred[1] < 0.4


def test_predicts_undetermined_without_training_labels(spark):
    filters = fit_filters(create_documents_df(spark, []))
    assert collect_predictions(spark, filters, ["takama", None]) == [("und", 0.0)] * 2
    assert (
        create_documents_df(spark, [])
        .select(filters.predict(spark, F.col("text")))
        .collect()
        == []
    )
