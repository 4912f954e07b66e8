"""Compare the prefix-table encoder and the decoder with the sentencepiece library."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.tables import read_table_rows, create_df
from tilewright.llm import queries
from tilewright.llm.sentence_pieces import Decoder, Encoder, decode, encode, round_trip


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return queries.load_tokenizer_model()


@pytest.fixture(scope="module")
def encoder(model) -> Encoder:
    return Encoder(model)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(st.text() | st.text(" ▁\n\t=-aeth0é😀"), max_size=8))
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encodes_vocabulary_repeated_characters_and_concatenated_pieces(
    encoder, library, model
):
    rng, pieces = random.Random(0), list(model.ids)
    char_runs = [
        f"{prefix}{character * n}x"
        for character in " a=-.*\r"
        for prefix in ("", "\n")
        for n in range(70)
    ]
    texts = (
        pieces
        + char_runs
        + ["".join(rng.choices(pieces, k=6)).replace(" ", "", 3) for _ in range(5000)]
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decoder_matches_sentencepiece_on_random_ids(library, model):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" the"],
        *(model.byte_ids[b] for b in " é€😀".encode()),
    ]
    id_lists = [
        rng.choices(edge_case_ids if i % 2 else range(400), k=rng.randint(0, 6))
        for i in range(5000)
    ]
    assert Decoder(model).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(library.decode, id_lists))


def test_decoder_rejects_out_of_vocabulary_id(model):
    with pytest.raises(ValueError, match="outside"):
        Decoder(model).decode(pa.array([[-1]]))


def test_spark_encode_and_decode_handle_edge_cases(spark, library, model):
    long_text = generate_text(random.Random(2), 60_000)
    records = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text[:50_000].replace(" ", "")]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = create_documents_df(spark, records).select(
        "doc_id", encode("text", model).alias("ids")
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in records]
    decoded_df = encoded_df.withColumn("text", decode("ids", model))
    assert rows(decoded_df) == Counter(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected
    )
    null_ids_df = create_df(
        spark, "ids array<int>", [(None,), ([None, model.ids[" the"]],)]
    )
    assert rows(null_ids_df.select(decode("ids", model))) == Counter([("",), ("the",)])
    assert (
        create_documents_df(spark, []).select(round_trip("text", model)).collect() == []
    )


def test_piece_digests_query_matches_sentencepiece(spark, small_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    assert rows(queries.piece_digests(spark, small_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    )
