from collections import Counter

from tests.llm.support import table
from tillhouse.llm import labelled
from tillhouse.llm.labelled import prefilter_labelled

IDS = [*range(-1000, 1000), 10, 10, 1 << 40, None]
LABELLED_IDS = range(-1000, 1000, 10)
EXPECTED_ID_COUNTS = Counter(doc_id for doc_id in IDS if doc_id in LABELLED_IDS)


def count_prefiltered_ids(spark, labelled_ids) -> Counter:
    texts_df = table(
        spark, "id long, text string", ((doc_id, "some text") for doc_id in IDS)
    )
    labels_df = table(
        spark, "id int, label int", ((doc_id, 1) for doc_id in labelled_ids)
    )
    filtered_df = prefilter_labelled(texts_df, labels_df)
    assert filtered_df.columns == texts_df.columns
    return Counter(row.id for row in filtered_df.collect())


def test_keeps_labelled_rows_with_few_false_positives_across_id_types(spread_spark):
    id_counts = count_prefiltered_ids(spread_spark, LABELLED_IDS)
    assert (
        EXPECTED_ID_COUNTS <= id_counts
        and id_counts.total() < EXPECTED_ID_COUNTS.total() + 5
    )


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(labelled, "SIEVE_BITS", 128)
    assert (
        EXPECTED_ID_COUNTS < count_prefiltered_ids(spark, LABELLED_IDS) <= Counter(IDS)
    )


def test_returns_no_rows_without_labels(spark):
    assert not count_prefiltered_ids(spark, [])
